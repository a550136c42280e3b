"""Scheduled runs in any order of commits, merges that stop half-way, and refused values."""

from __future__ import annotations

import dataclasses
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from adlens.functions.numbers import count_text, decimal_text
from adlens.operators.quality import duplicate_deliveries
from adlens.plans import jobs
from adlens.plans.store import AD_INSIGHTS, TableStore
from adlens.reports import analysis
from adlens.reports.core import latest_until
from adlens.sources.landed import Landed, accepted_account_rows, accepted_ad_rows, typed_dates
from adlens.sources.pages import quarantine


def fresh(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="adlens-runs-"))


def summary(df):
    return sorted(map(repr, df.drop("updated_at").collect()))


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return Landed.open(spark, sf0001)


def test_a_fetch_that_commits_late_is_applied(spark, landed):
    until = latest_until(landed)
    want = summary(jobs.daily_run(landed, fresh(spark), until))
    # Every fifth fetch is still running at the time of the first run.
    early = dataclasses.replace(landed, fetch_runs=landed.fetch_runs.withColumn(
        "status", F.when(F.col("fetch_id") % 5 == 0, "running").otherwise(F.col("status"))))
    store = fresh(spark)
    assert summary(jobs.daily_run(early, store, until)) != want
    assert summary(jobs.daily_run(landed, store, until)) == want
    assert summary(jobs.daily_run(landed, store, until)) == want


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, landed, monkeypatch):
    rows = jobs.accepted_ad_rows(landed, dedupe=False)
    store, whole = fresh(spark), fresh(spark)
    jobs.load_ad_insights(landed, whole)
    jobs.load_ad_insights(landed, store, rows=rows.where("fetch_id % 2 = 0"))
    before = summary(store.read(AD_INSIGHTS))

    def stop(*_):
        raise RuntimeError("the job is stopped")

    with monkeypatch.context() as m:
        m.setattr(TableStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            jobs.load_ad_insights(landed, store)
    again = TableStore(spark, store.root)
    assert summary(again.read(AD_INSIGHTS)) == before
    jobs.load_ad_insights(landed, again)
    assert summary(again.read(AD_INSIGHTS)) == summary(whole.read(AD_INSIGHTS))


def test_readers_beside_a_writer(spark, landed):
    """A table read while merges replace its months is always whole, and reading changes nothing."""
    store = fresh(spark)
    jobs.load_ad_insights(landed, store)
    rows = store.read(AD_INSIGHTS).count()
    opened = store.read(AD_INSIGHTS)
    with ThreadPoolExecutor(1) as other:
        writing = other.submit(lambda: [jobs.load_ad_insights(landed, TableStore(spark, store.root)) for _ in range(3)])
        while not writing.done():
            assert TableStore(spark, store.root).read(AD_INSIGHTS).count() == rows
        writing.result()
    assert opened.count() == rows
    used = set(store.read(AD_INSIGHTS).inputFiles())
    assert store.unused(AD_INSIGHTS) and not any(folder in file for folder in store.unused(AD_INSIGHTS) for file in used)


def test_two_writers_of_one_table_do_not_overwrite_each_other(spark, landed):
    store = fresh(spark)
    jobs.load_ad_insights(landed, store)
    number, folders = store._current(AD_INSIGHTS)
    store._publish(AD_INSIGHTS, number, folders)
    with pytest.raises(Exception, match="exists"):
        store._publish(AD_INSIGHTS, number, folders)


def test_a_run_can_look_back_fewer_days(spark, landed):
    until = latest_until(landed)
    store = fresh(spark)
    jobs.daily_run(landed, store, until, days_back=0)
    same_day = landed.fetch_runs.where("status = 'succeeded'").select("fetch_id", "until")
    rows = jobs.accepted_ad_rows(landed).join(same_day, "fetch_id").where("date_start = until")
    assert store.read(AD_INSIGHTS).count() == rows.select("ad_id", "date_start", "date_stop").distinct().count() > 0


def test_failed_fetches_cannot_stop_a_load(spark, landed):
    """Rows made up for the test: without keys or with another date, in a failed and in a succeeded fetch."""
    fetch = {status: landed.fetch_runs.where(F.col("status") == status).first()["fetch_id"] for status in ("failed", "succeeded")}
    for table, read, load in (("ad_reports", accepted_ad_rows, jobs.load_ad_insights),
                              ("account_reports", accepted_account_rows, jobs.load_account_frequency)):
        good = getattr(landed, table)
        bad = good.limit(1).withColumns({"date_start": F.lit(None).cast("string"), "page": F.lit(999)})
        other = good.limit(1).withColumns({"date_start": F.lit("1/2/2024"), "page": F.lit(998)})
        rows = read(landed).count()
        for status in fetch:
            broken = dataclasses.replace(landed, **{table: good.union(bad.union(other).withColumn("fetch_id", F.lit(fetch[status])))})
            if status == "failed":
                assert read(broken).where("date_start > '2000-01-01'").count() == rows
                load(broken, fresh(spark))
            else:
                with pytest.raises(Exception, match="without a required key|unreadable text"):
                    read(broken).where("date_start > '2000-01-01'").count()


@pytest.mark.parametrize("read, text", [(count_text, "+12"), (count_text, " 12 "), (count_text, "1.5"), (decimal_text, "12d"),
                                        (decimal_text, "NaN"), (decimal_text, "1e3")])
def test_a_load_refuses_unreadable_numbers(spark, read, text):
    with pytest.raises(Exception, match="unreadable text"):
        spark.createDataFrame([(text,)], "v string").select(read("v")).collect()


@pytest.mark.parametrize("text", ["2024-2-10", "2024-02", "2024-02-10 "])
def test_a_load_refuses_other_dates(spark, text):
    with pytest.raises(Exception, match="unreadable text"):
        typed_dates(spark.createDataFrame([(text, text)], "date_start string, date_stop string")).collect()


def test_unusable_page_bodies_are_set_aside(spark):
    bodies = ["", None, "{}", '{"data": []} tail', '{"data": []}{}', '{"data": [', '{"data": []}', "[]"]
    pages = spark.createDataFrame([(1, i, b) for i, b in enumerate(bodies)], "fetch_id long, page int, body string").withColumn(
        "fetched_at", F.lit("2024-01-01").cast("timestamp"))
    assert {r["page"] for r in quarantine(pages).where("reason = 'bad_json'").collect()} == {0, 1, 3, 4, 5, 7}


def test_copies_microseconds_apart_differ(landed):
    row = landed.ad_reports.limit(1)
    assert [r["identical"] for r in duplicate_deliveries(row.union(row)).collect()] == [True]
    later = row.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 5 microseconds"))
    assert [r["identical"] for r in duplicate_deliveries(row.union(later)).collect()] == [False]


@pytest.mark.parametrize("report, columns", [
    (analysis.creator_monthly_performance, ("spend", "purchase_value")),
    (analysis.campaign_monthly_performance, ("spend", "purchase_value")),
    (analysis.account_monthly_performance, ("spend", "purchase_value")),
    (analysis.rolling_7day_roas, ("spend_7d", "value_7d"))])
def test_money_sums_keep_their_type(spark, sf0001, report, columns):
    kinds = dict(report(spark, sf0001).dtypes)
    assert all(kinds[c] == "decimal(22,2)" for c in columns)
