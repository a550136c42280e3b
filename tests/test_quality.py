"""Storage-rule counts: dropping re-sent copies after the checks counts the same as before them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.creators import roster_pairs
from adlens.operators import quality as Q
from adlens.operators.daily import raw_ad_metrics
from adlens.reports import rows as R
from adlens.sources.landed import Landed, accepted, typed_dates

MEASURED = ["spend", "purchase_value", "cpa", "cost_per_hook", "cvr", "roas", "hook_rate", "hold_rate",
            "outbound_ctr", "purchases"]


def _dedupe_first(spark, root):
    landed = Landed.open(spark, root)
    rows = accepted(landed.ad_reports, landed.fetch_runs, dedupe=True)
    text = rows.select(*[F.col(c) for c in S.names(S.AD_REPORTS)],
                       *[F.col(c).alias(f"t_{c}") for c in ("date_start", "date_stop", "impressions", "clicks",
                                                            "spend")])
    m = raw_ad_metrics(text, roster_pairs(landed.creator_roster), tolerant=True)
    return Q.conform_rules(m.select("ad_id", "t_date_start", "t_date_stop", "t_impressions", "t_clicks", "t_spend",
                                    *[F.col(c).alias(f"m_{c}") for c in MEASURED]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_counts_each_delivered_row_once(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.rule: r.violating_rows for r in R.conform_schema(spark, root).collect()}
    want = {r.rule: r.violating_rows for r in _dedupe_first(spark, root).collect()}
    assert got == want and set(got) == set(Q.RULES)


def test_conform_counts_on_invented_landing(spark):
    """Invented rows: each breaks one rule; the first is re-sent as a copy; a failed fetch's row is ignored."""
    import tempfile

    t0 = dt.datetime(2024, 2, 10, 9, 0, tzinfo=dt.timezone.utc)
    root = tempfile.mkdtemp(prefix="adlens-conform-")

    def ad(pos, fetch_id=1, **kw):
        r = {f.name: None for f in S.AD_REPORTS.fields}
        r.update(fetch_id=fetch_id, page=1, pos=pos, fetched_at=t0, ad_id=f"a{pos}", date_start="2024-02-10",
                 date_stop="2024-02-10", impressions="100", spend="10.00", clicks="1")
        r.update(kw)
        return r

    bad_int = ad(0, impressions="12x")
    rows = [bad_int, dict(bad_int),                                  # re-sent copy counts once
            ad(1, spend="1.2.3"),                                    # bad decimal
            ad(2, date_start="2024-02-30"),                          # bad date
            ad(3, spend="0.01", action_values=[{"action_type": "purchase", "value": "100"}]),  # ROAS overflow
            ad(4),                                                   # clean
            ad(5, ad_id=None),                                       # null key
            ad(0, fetch_id=2, clicks="x")]                           # failed fetch: not accepted
    runs = [(1, 1, "ad", "act_1", dt.date(2024, 2, 3), dt.date(2024, 2, 10), 7, t0, t0, "succeeded", None),
            (2, 2, "ad", "act_1", dt.date(2024, 2, 3), dt.date(2024, 2, 10), 7, t0, t0, "failed", None)]
    tables = {"ad_reports": rows, "fetch_runs": runs, "account_reports": [], "ad_report_pages": [],
              "creator_roster": [(1, "Lena", "Lena")]}
    for name, data in tables.items():
        spark.createDataFrame(data, S.LANDED[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    got = {r.rule: r.violating_rows for r in R.conform_schema(spark, root).collect()}
    assert got == {"null_key": 1, "bad_date": 1, "bad_integer": 1, "bad_decimal": 1, "overflow": 1}
    want = {r.rule: r.violating_rows for r in _dedupe_first(spark, root).collect()}
    assert got == want


def _ad_rows(spark, *changes):
    """Invented ad rows of one fetch, alike but for the given changes."""
    row = {f.name: None for f in S.AD_REPORTS.fields} | dict(
        fetch_id=1, page=1, pos=0, fetched_at=dt.datetime(2024, 2, 10, tzinfo=dt.timezone.utc), ad_id="a",
        date_start="2024-02-10", date_stop="2024-02-10", spend="1.00")
    return spark.createDataFrame([row | change for change in changes], S.AD_REPORTS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_a_row_are_compared_without_sorting_report_rows(spark):
    found = Q.duplicate_deliveries(_ad_rows(spark, {}, {}, {"pos": 1}, {"pos": 1, "ad_name": ""}, {"pos": 2}))
    assert "Sort" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 0, 2, True), (1, 1, 1, 2, False)}


def test_conflicts_in_a_fetch_are_found_without_sorting_report_rows(spark):
    rows = typed_dates(_ad_rows(spark, {}, {}, {"page": 2, "pos": 3}, {"page": 2, "pos": 1, "spend": "2.00"}, {"ad_id": "b"}, {"ad_id": "b"},
                                {"ad_id": "c", "page": 1, "pos": 7}, {"ad_id": "c", "page": 3, "pos": 0}))
    found = Q.conflicting_rows_in_fetch(rows).drop("date_start", "date_stop")
    assert "Sort" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {(1, "a", 3, 2, 3, True), (1, "c", 2, 3, 0, False)}


def test_fetches_are_summed_up_without_sorting_report_rows(spark):
    ads = _ad_rows(spark, {}, {}, {"pos": 1, "date_start": "2024-02-09"}, {"page": 2, "ad_id": "b"}, {"page": 2, "pos": 1, "ad_id": "b"})
    t0 = dt.datetime(2024, 2, 10, 9, tzinfo=dt.timezone.utc)
    day = dt.date(2024, 2, 10)
    runs = spark.createDataFrame([(n, 1, "ad", "act_1", day, day, 7, t0, t0 + dt.timedelta(seconds=90), "succeeded", None) for n in (1, 2)],
                                 S.FETCH_RUNS)
    found = Q.fetch_run_summary(runs, ads, spark.createDataFrame([], S.ACCOUNT_REPORTS))
    assert "SortAggregate" not in _plan(found)
    assert {tuple(r) for r in found.collect()} == {(1, "ad", "succeeded", 4, 2, 3, dt.date(2024, 2, 9), day, 90),
                                                  (2, "ad", "succeeded", 0, 0, 0, None, None, 90)}
