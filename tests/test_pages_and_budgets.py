"""Raw pages loaded into the ad table, budget pacing and champion positions, on made-up rows."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.operators.analysis import adset_creative_test, budget_pacing
from adlens.operators.monthly import with_positions
from adlens.plans import jobs
from adlens.plans.store import AD_INSIGHTS, TableStore
from adlens.sources.landed import Landed


def item(ad_id, **more):
    return {"ad_id": ad_id, "date_start": "2024-02-10", "date_stop": "2024-02-10", "impressions": "100", "clicks": 5, "spend": "10.50",
            "actions": [{"action_type": "purchase", "value": "2"}], **more}


def test_pages_load_and_bad_items_are_set_aside(spark, sf0001):
    first = [item("1"), item("2", impressions="many"), item("3", spend="12d"), item("4", spend="99999999999.00"), item(None),
             item("5", date_start="2024/02/10"), item("6", outbound_clicks_ctr="1.5"), item("7", clicks=10 ** 30)]
    later = [item("1", spend="11.00", actions=None), item("6", spend="NaN")]
    bodies = [(1, 1, json.dumps({"data": first})), (1, 1, json.dumps({"data": first})), (1, 2, json.dumps({"data": later})),
              (1, 3, '{"data": ['), (2, 1, json.dumps({"data": [item("8")]}))]
    pages = spark.createDataFrame([(f, p, dt.datetime(2024, 2, 11, 0, p), b) for f, p, b in bodies], S.AD_REPORT_PAGES)
    fetches = spark.createDataFrame([(1, "succeeded"), (2, "failed")], "fetch_id long, status string")
    landed = dataclasses.replace(Landed.open(spark, sf0001), ad_report_pages=pages, fetch_runs=fetches)
    store = TableStore(spark, tempfile.mkdtemp(prefix="adlens-pages-"))
    for _ in range(2):
        jobs.load_report_pages(landed, store)
        rows = {r["ad_id"]: r for r in store.read(AD_INSIGHTS).collect()}
        assert {i: (r["spend"], r["purchases"], r["outbound_ctr"]) for i, r in rows.items()} == {
            "1": (Decimal("11.00"), 0, None), "6": (Decimal("10.50"), 2, None)}
        aside = sorted((r["page"], -1 if r["pos"] is None else r["pos"], r["reason"]) for r in spark.read.parquet(f"{store.root}/quarantine").collect())
        assert aside == [(1, 1, "bad_count"), (1, 2, "bad_number"), (1, 3, "bad_number"), (1, 4, "missing_ad_id"), (1, 5, "bad_date"),
                         (1, 7, "bad_number"), (2, 1, "bad_number"), (3, -1, "bad_json")]


def test_budget_pacing(spark):
    ads = spark.createDataFrame([("7", dt.date(2024, 2, 1), Decimal(10)), ("7", dt.date(2024, 2, 3), Decimal(-4)), (None, dt.date(2024, 2, 3), Decimal(9)),
                                 ("8", dt.date(2024, 3, 2), Decimal(1))], "account_id string, date_start date, spend decimal(12,2)")
    budgets = spark.createDataFrame([(1, "act_7", "2024-02", Decimal(100)), (2, "act_7", "2024-02", Decimal(-20)), (3, "act_9", "2024-03", Decimal(5)),
                                     (4, "act_9", "2024-04", Decimal(5))], S.ACCOUNT_BUDGETS)
    rows = sorted(budget_pacing(ads, budgets).collect())
    assert len(rows) == 29 + 2
    assert tuple(rows[0]) == ("7", dt.date(2024, 2, 1), Decimal(80), Decimal(10), 290.0, True)
    assert tuple(rows[2]) == ("7", dt.date(2024, 2, 3), Decimal(80), Decimal(6), 58.0, False)
    assert tuple(rows[28]) == ("7", dt.date(2024, 2, 29), Decimal(80), Decimal(6), 6.0, False)
    assert tuple(rows[30]) == ("9", dt.date(2024, 3, 2), Decimal(5), Decimal(0), 0.0, False)


def test_positions_are_dense_and_need_no_single_task(spark):
    rows = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    found = with_positions(rows, [F.col("v").desc()])
    assert all(r["position"] == 5000 - r["v"] for r in found.collect()) and found.count() == 5000


def test_ads_against_the_rest_of_their_set(spark):
    rows = [("s", "a", 1000, 50, 0), ("s", "b", 600, 10, 0), ("s", "b", 400, 10, 0), ("s", "c", 0, 0, 0), ("t", "d", 10, 1, 0), (None, "e", 5, 1, 0)]
    ads = spark.createDataFrame(rows, "adset_id string, ad_id string, impressions long, clicks long, purchases int")
    found = {r["ad_id"]: r for r in adset_creative_test(ads).collect()}
    z = (0.05 - 0.02) / (0.035 * 0.965 * 2 / 1000) ** 0.5
    assert set(found) == {"a", "b"} and found["a"]["click_z"] == round(z, 6) == -found["b"]["click_z"]
    assert found["a"]["purchase_z"] is None and found["b"]["impressions"] == 1000
