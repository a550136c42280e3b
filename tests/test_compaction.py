"""Compacted landings: the rows kept, and the ad table they rebuild."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from adlens import schemas as S
from adlens.plans import jobs
from adlens.plans.compaction import compact_ad_reports
from adlens.sources.landed import Landed
from tests.conftest import rows_of

EARLY, LATE = (dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (3, 6))


@pytest.fixture(scope="module")
def landed(spark, odd):
    return Landed.open(spark, odd)


@pytest.fixture(scope="module")
def compacted(spark, landed, tmp_path_factory):
    """A landing compacted in one go, and again after an earlier compaction."""
    folder, found = tmp_path_factory.mktemp("compact"), {}
    for name, source, before in (("once", None, LATE), ("early", None, EARLY), ("twice", "early", LATE)):
        compact_ad_reports(found.get(source, landed), before, str(folder / name))
        found[name] = replace(landed, ad_reports=spark.read.schema(S.LANDED["ad_reports"]).parquet(str(folder / name)))
    return found


def places(rows):
    return sorted((r["fetch_id"], r["page"], r["pos"]) for r in rows)


def test_compacting_in_steps_gives_the_same_rows(compacted):
    assert places(compacted["twice"].ad_reports.collect()) == places(compacted["once"].ad_reports.collect())


@pytest.mark.parametrize("until", [LATE, LATE + dt.timedelta(days=9), None])
def test_compacted_landing_rebuilds_the_ad_table(landed, compacted, until):
    def table(source):
        reports = source.ad_reports
        rows = jobs.ad_table(replace(source, ad_reports=reports.where(reports.fetched_at < until) if until else reports))
        return rows_of(rows.collect(), rows.columns)

    assert table(compacted["once"]) == table(landed)


def test_nothing_landed_and_a_taken_folder(landed, tmp_path):
    none = replace(landed, ad_reports=landed.ad_reports.limit(0))
    compact_ad_reports(none, LATE, str(tmp_path / "none"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        compact_ad_reports(none, LATE, str(tmp_path / "none"))
