"""Values of reports that reference SQL doesn't state, against plain computations on the odd landing."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.operators.daily import AD_MEASURE_TYPES
from adlens.operators.monthly import summary_rows
from adlens.plans import jobs
from adlens.reports import core, rows
from adlens.sources.landed import Landed, accepted_ad_rows

AD_VALUES = [c for c in S.names(S.AD_INSIGHTS) if c not in ("id", "created_at", "updated_at")]
T0, T1 = dt.datetime(2025, 6, 10), dt.datetime(2025, 6, 28)


@pytest.fixture(scope="module")
def landed(spark, odd):
    return Landed.open(spark, odd)


@pytest.fixture(scope="module")
def pages(landed):
    """(page row, items or None) of every delivered page."""
    def items(body):
        try:
            parsed = json.loads(body, parse_float=str)
        except ValueError:
            return None
        return (parsed.get("data") or []) if isinstance(parsed, dict) else None
    return [(r, items(r["body"])) for r in landed.ad_report_pages.collect()]


def text(value):
    return None if value is None else str(value)


def test_full_records_round_to_the_daily_measures(spark, odd, landed):
    full = rows.normalize_ad_rows(spark, odd)
    daily = rows.daily_ad_metrics(spark, odd)
    rounded = full.withColumns({c: F.col(c).cast(kind) for c, kind in AD_MEASURE_TYPES.items()}).select(daily.columns)
    assert sorted(map(repr, rounded.collect())) == sorted(map(repr, daily.collect()))
    names = ["ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name", "account_id"]
    assert sorted(map(repr, full.select("fetch_id", "page", "pos", *names).collect())) == sorted(
        map(repr, accepted_ad_rows(landed).select("fetch_id", "page", "pos", *names).collect()))


def replayed(values, landed, level, key):
    """The stored rows after every fetch before the last backfill, latest delivery first, and then that backfill whole."""
    fetches = [r for r in landed.fetch_runs.where(F.col("level") == level).where("status = 'succeeded'").collect()]
    last = max(fetches, key=lambda r: (r["days_back"] > 7, r["started_at"], r["fetch_id"]))
    before = {r["fetch_id"] for r in fetches if (r["started_at"], r["fetch_id"]) < (last["started_at"], last["fetch_id"])}
    ordered = sorted(values, key=lambda r: tuple(r[c] for c in S.DELIVERY_ORDER))
    table = {}
    for chosen in (before, {last["fetch_id"]}):
        table |= {tuple(r[c] for c in key): r for r in ordered if r["fetch_id"] in chosen}
    return table


def test_months_of_the_dashboard(spark, sf001):
    everyone = [r.asDict() for r in core.champion_ads(spark, sf001).orderBy("position").collect()]
    ((month, n),) = Counter(r["month_year"] for r in everyone).most_common(1)
    as_of, champions = dt.date.fromisoformat(f"{month}-09"), [r for r in everyone if r["month_year"] == month]
    found = [r.asDict() for r in core.champions_for_month(spark, sf001, as_of).orderBy("position").collect()]
    assert n > 1 and found == [{**r, "position": i} for i, r in enumerate(champions, 1)]
    top = [r.asDict() for r in core.top_ads_by_roas(spark, sf001, as_of, k=2).orderBy("position").collect()]
    assert top == [{c: r[c] for c in top[0]} for r in found[:2]]
    assert core.summary_for_month(spark, sf001, as_of).drop("updated_at").collect() == core.refresh_monthly_summary(spark, sf001).where(
        F.col("month_year") == month).drop("updated_at").collect()
    assert core.summary_for_month(spark, sf001, dt.date(2019, 1, 1)).count() == 0


def test_tables_read_back_what_was_written(spark, odd, landed):
    want = Counter()
    for name, table in (("ad_insights", jobs.ad_table(landed)), ("account_frequency", jobs.account_table(landed))):
        want.update((name, r["month_year"]) for r in table.select("month_year").collect())
    want.update(("monthly_summary", month) for name, month in list(want) if name == "ad_insights")
    for name, month in want:
        want[name, month] = 1 if name == "monthly_summary" else want[name, month]
    assert {(r["table_name"], r["month_year"]): r["row_count"] for r in core.table_roundtrip(spark, odd).collect()} == dict(want)
