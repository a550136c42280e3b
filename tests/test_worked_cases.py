"""Hand-worked cases: daily metrics, creator tags, the monthly case and keyed merges.

All rows here are invented for the tests; names and ids are made up.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from adlens import schemas as S
from adlens.operators import monthly as M
from adlens.operators.daily import stored_ad_metrics
from adlens.plans import jobs
from adlens.plans.store import ACCOUNT_FREQUENCY, AD_INSIGHTS, TableStore

T0 = dt.datetime(2024, 2, 10, 9, 0, tzinfo=dt.timezone.utc)
# Invented roster: two aliases collapse to one creator each.
ROSTER = [("Marina", "Marina"), ("Mari", "Marina"), ("Otto", "Otto"), ("Lena", "Lena"),
          ("André", "André"), ("Andre", "André")]


def _acts(*pairs):
    return [{"action_type": t, "value": v} for t, v in pairs]


def ad_row(**kw):
    base = {f.name: None for f in S.AD_REPORTS.fields}
    base.update(fetch_id=1, page=1, pos=0, fetched_at=T0, ad_id="1", date_start="2024-02-10",
                date_stop="2024-02-10")
    base.update(kw)
    return base


def metrics(spark, *rows):
    df = spark.createDataFrame([ad_row(pos=i, **r) for i, r in enumerate(rows)], S.AD_REPORTS)
    from adlens.sources.landed import typed_dates
    return stored_ad_metrics(typed_dates(df), ROSTER).orderBy("pos").collect()


def test_full_row(spark):
    (r,) = metrics(spark, dict(
        ad_name="spring", adset_id="10", adset_name="lena + otto", campaign_id="100", campaign_name="sale",
        account_id="7", created_time="2024-01-31T23:30:00-0300", impressions="10000", spend="250.00",
        clicks="150", actions=_acts(("video_view", "2500"), ("purchase", "5")),
        action_values=_acts(("purchase", "1500.00")), video_thruplay_watched_actions=_acts(("video_view", "400")),
        outbound_clicks_ctr=_acts(("outbound_click", "0.52"))))
    assert (r.cvr, r.cpa, r.roas) == (Decimal("1.5000"), Decimal("50.00"), Decimal("6.0000"))
    assert (r.hook_rate, r.hold_rate, r.cost_per_hook) == (Decimal("25.0000"), Decimal("4.0000"), Decimal("0.10"))
    assert r.outbound_ctr == Decimal("0.5200")
    assert r.ad_created_time == dt.date(2024, 1, 31)
    assert (r.creator_1, r.creator_2) == ("Otto", "Lena")


def test_empty_row_gives_zero_measures_and_null_ratios(spark):
    a, b = metrics(spark, {}, dict(impressions="", spend="", clicks="", actions=[], action_values=[],
                                   outbound_clicks_ctr=[], created_time="", adset_name=""))
    for r in (a, b):
        assert (r.impressions, r.clicks, r.purchases, r.video_view) == (0, 0, 0, 0)
        assert r.spend == Decimal("0.00") and r.purchase_value == Decimal("0.00")
        assert all(x is None for x in (r.cvr, r.cpa, r.roas, r.hook_rate, r.hold_rate, r.cost_per_hook,
                                       r.outbound_ctr, r.creator_1, r.creator_2, r.ad_created_time))


def test_first_exact_purchase_counts_and_truncates(spark):
    (r,) = metrics(spark, dict(spend="10.00", actions=_acts(("omni_purchase", "9"), ("purchase", "2.9"),
                                                             ("purchase", "7"))))
    assert (r.purchases, r.cpa, r.roas) == (2, Decimal("5.00"), Decimal("0.0000"))


def test_rounding_of_ratios(spark):
    d4, d5, d6 = metrics(spark,
                         dict(spend="5.35", actions=_acts(("purchase", "2"), ("video_view", "2"))),
                         dict(spend="0.25", actions=_acts(("video_view", "2"))),
                         dict(impressions="3", clicks="1"))
    # 5.35 / 2 rounds to 2.68 through six places, but to 2.67 when rounded once on the binary value.
    assert (d4.cpa, d4.cost_per_hook) == (Decimal("2.68"), Decimal("2.67"))
    assert d5.cost_per_hook == Decimal("0.12")
    assert d6.cvr == Decimal("33.3333")


def test_ctr_without_value_is_zero_and_refunds_divide(spark):
    d7, d9 = metrics(spark, dict(outbound_clicks_ctr=[{"action_type": "outbound_click", "value": None}]),
                     dict(spend="-10", actions=_acts(("purchase", "1")), action_values=_acts(("purchase", "50"))))
    assert d7.outbound_ctr == Decimal("0.0000")
    assert (d9.cpa, d9.roas) == (Decimal("-10.00"), None)


def test_overflow_and_bad_counts_fail(spark):
    with pytest.raises(Exception):
        metrics(spark, dict(spend="0.01", action_values=_acts(("purchase", "100"))))
    with pytest.raises(Exception):
        metrics(spark, dict(impressions="3.7"))


@pytest.mark.parametrize("name,c1,c2", [
    ("lena + otto", "Otto", "Lena"), ("MARINA promo", "Marina", None), ("andre_lena_mari", "Marina", "Lena"),
    ("Helena", "Lena", None), ("andre", "André", None), ("Ótto", None, None), ("", None, None), (None, None, None),
])
def test_creator_tags(spark, name, c1, c2):
    (r,) = metrics(spark, dict(adset_name=name))
    assert (r.creator_1, r.creator_2) == (c1, c2)


def _ads(spark):
    """The monthly case: a renamed ad, two ads on a threshold, a champion, an empty month."""
    rows = [
        ("a", "a", "2024-01-10", 1000, "600", 10, 2, "3600", 50, 200, "2.0"),
        ("a", "a v2", "2024-01-20", 3000, "600", 30, 4, "3600", 150, 600, None),
        ("b", "b", "2024-01-10", 1000, "1000", 10, 5, "9000", 50, 200, "1.0"),
        ("c", "c", "2024-01-10", 1000, "2000", 10, 5, "11000", 50, 200, "1.0"),
        ("d", "d", "2024-01-10", 1000, "500", 20, 2, "4000", 100, 300, "2.0"),
        ("d", "d", "2024-01-11", 3000, "700", 20, 2, "4400", 100, 500, None),
        ("e", "e", "2024-02-01", 0, "0", 0, 0, "0", 0, 0, None),
    ]
    out = []
    for ad, name, day, imp, spend, clicks, purch, value, thru, views, ctr in rows:
        d = dt.date.fromisoformat(day)
        rec = {c: None for c in S.names(S.AD_INSIGHTS)}
        rec.update(ad_id=ad, ad_name=name, date_start=d, date_stop=d, month_year=day[:7], impressions=imp,
                   spend=Decimal(spend), clicks=clicks, purchases=purch, purchase_value=Decimal(value),
                   video_thruplay_watched_actions=thru, video_watched_actions=views,
                   outbound_ctr=Decimal(ctr) if ctr else None)
        out.append(rec)
    return spark.createDataFrame(out, S.AD_INSIGHTS)


def _freq(spark):
    out = []
    for day, f, reach in [("2024-01-10", "1.2", 1000), ("2024-01-11", "1.8", 3000), ("2024-03-01", "2.0", 500)]:
        d = dt.date.fromisoformat(day)
        rec = {c: None for c in S.names(S.ACCOUNT_FREQUENCY)}
        rec.update(account_id="7", date_start=d, date_stop=d, month_year=day[:7], frequency=Decimal(f),
                   impressions=0, reach=reach)
        out.append(rec)
    return spark.createDataFrame(out, S.ACCOUNT_FREQUENCY)


def test_champion_view_splits_renamed_ads(spark):
    rows = M.champion_ads(_ads(spark)).collect()
    assert [r.ad_id for r in rows] == ["d"]
    d = rows[0]
    assert d.spend == Decimal("1200.00") and d.roas == pytest.approx(7.0)
    assert (d.cvr, d.cpa, d.hook_rate, d.hold_rate, d.cost_per_hook, d.outbound_ctr) == pytest.approx(
        (1.0, 300.0, 5.0, 20.0, 6.0, 0.5))


def test_monthly_summary_case(spark):
    rows = {r.month_year: r for r in M.summary_rows(_ads(spark), _freq(spark)).collect()}
    assert set(rows) == {"2024-01", "2024-02"}
    j = rows["2024-01"]
    assert (j.total_spend, j.total_impressions, j.total_purchases, j.total_purchase_value, j.total_clicks) == (
        Decimal("5400.00"), 10000, 20, Decimal("35600.00"), 100)
    assert (j.avg_reach, j.avg_roas, j.avg_cpa, j.avg_cvr) == (4000, Decimal("6.5926"), Decimal("270.00"),
                                                               Decimal("1.0000"))
    assert (j.avg_hook_rate, j.avg_hold_rate, j.avg_cost_per_hook, j.avg_outbound_ctr, j.avg_frequency) == (
        Decimal("5.0000"), Decimal("20.0000"), Decimal("10.80"), Decimal("0.6000"), Decimal("1.5000"))
    assert j.champion_ads_count == 2
    f = rows["2024-02"]
    assert (f.total_spend, f.avg_reach, f.avg_frequency, f.champion_ads_count) == (Decimal("0.00"), 0,
                                                                                   Decimal("0.0000"), 0)
    assert all(x is None for x in (f.avg_roas, f.avg_cpa, f.avg_cvr, f.avg_hook_rate, f.avg_outbound_ctr))


def test_keyed_merges(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="adlens-merge-"))
    base = [dict(ad_id="1", spend="10.00", ad_name="first", fetched_at=T0),
            dict(ad_id="2", spend="20.00", date_start="2024-02-11", date_stop="2024-02-11", fetched_at=T0)]
    later = T0 + dt.timedelta(days=1)
    from adlens.sources.landed import typed_dates

    def load(rows):
        df = spark.createDataFrame([ad_row(pos=i, **r) for i, r in enumerate(rows)], S.AD_REPORTS)
        return store.merge(AD_INSIGHTS, jobs.ad_batch(typed_dates(df), ROSTER), later)

    assert load(base) == ["2024-02"]
    # Matched key takes every column, the null name included; the other key stays; id and created_at stay.
    assert load([dict(ad_id="1", spend="15.00", fetch_id=2, fetched_at=later)]) == ["2024-02"]
    t = {r.ad_id + str(r.date_stop): r for r in store.read(AD_INSIGHTS).collect()}
    assert t["12024-02-10"].spend == Decimal("15.00") and t["12024-02-10"].ad_name is None
    assert t["12024-02-10"].created_at < t["12024-02-10"].updated_at
    assert t["22024-02-11"].spend == Decimal("20.00")
    # An empty batch writes nothing.
    assert load([]) == []
    # A new date_stop for a stored date_start is another key.
    load([dict(ad_id="1", date_stop="2024-02-12", fetch_id=3, fetched_at=later)])
    assert store.read(AD_INSIGHTS).count() == 3
    # The same key twice in one batch: the later delivery wins.
    load([dict(ad_id="2", spend="1.00", date_start="2024-02-11", date_stop="2024-02-11", fetch_id=4, page=1,
               fetched_at=later), dict(ad_id="2", spend="2.00", date_start="2024-02-11", date_stop="2024-02-11",
                                      fetch_id=4, page=2, fetched_at=later + dt.timedelta(seconds=5))])
    r = store.read(AD_INSIGHTS).filter("ad_id = '2'").collect()
    assert [x.spend for x in r] == [Decimal("2.00")]


def test_account_merge_overwrites_date_stop(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="adlens-acc-"))
    schema = T.StructType([*S.ACCOUNT_REPORTS.fields, T.StructField("configured_account", T.StringType())])

    def load(date_stop, reach, t):
        df = spark.createDataFrame([(1, 1, 0, t, None, "2024-02-10", date_stop, "1.5", "10", reach, "act_7")],
                                   schema)
        from adlens.sources.landed import typed_dates
        return store.merge(ACCOUNT_FREQUENCY, jobs.account_batch(typed_dates(df)), t)

    load("2024-02-10", "5", T0)
    load("2024-02-11", "6", T0 + dt.timedelta(days=1))
    (r,) = store.read(ACCOUNT_FREQUENCY).collect()
    assert (r.account_id, r.date_stop, r.reach) == ("act_7", dt.date(2024, 2, 11), 6)


def _files_by_day(root):
    import os
    out = {}
    for d, _, files in os.walk(root):
        if "date_start=" in d:
            out[d.rsplit("date_start=", 1)[1]] = sorted(
                (f, os.stat(os.path.join(d, f)).st_mtime_ns) for f in files if f.endswith(".parquet"))
    return out


def test_day_partitioned_store_matches_month_store(spark, sf0001):
    from pyspark.sql import functions as F

    from adlens.sources.landed import Landed, accepted_ad_rows
    from tests.conftest import same_rows
    landed = Landed.open(spark, sf0001)
    rows = accepted_ad_rows(landed, dedupe=False)
    cut = rows.agg(F.max("fetched_at")).first()[0] - dt.timedelta(days=5)
    first, second = rows.filter(F.col("fetched_at") <= cut), rows.filter(F.col("fetched_at") > cut)
    by_month = TableStore(spark, tempfile.mkdtemp(prefix="adlens-month-"))
    by_day = TableStore(spark, tempfile.mkdtemp(prefix="adlens-day-"), day_partitions=True)
    for store in (by_month, by_day):
        jobs.load_ad_insights(landed, store, T0, rows=first)
    before = _files_by_day(by_day.path(AD_INSIGHTS))
    months_m = jobs.load_ad_insights(landed, by_month, T0, rows=second)
    months_d = jobs.load_ad_insights(landed, by_day, T0, rows=second)
    assert months_m == months_d
    cols = S.names(S.AD_INSIGHTS)
    assert same_rows(by_day.read(AD_INSIGHTS).collect(), by_month.read(AD_INSIGHTS).collect(), cols)
    # Days the second batch does not touch keep their files untouched.
    touched = {str(r[0]) for r in second.select("date_start").distinct().collect()}
    after = _files_by_day(by_day.path(AD_INSIGHTS))
    untouched = set(before) - touched
    assert untouched and all(after[d] == before[d] for d in untouched)
