"""Load, summary and dashboard reports over a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.numbers import stable_id
from adlens.operators import monthly as M
from adlens.plans import jobs
from adlens.plans.store import ACCOUNT_FREQUENCY, AD_INSIGHTS, MONTHLY_SUMMARY, TableStore
from adlens.session import apply_job_settings, workspace
from adlens.sources.landed import Landed, accepted, accepted_ad_rows


def _open(spark: SparkSession, root: str) -> Landed:
    apply_job_settings(spark)
    return Landed.open(spark, root)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, workspace(spark, purpose))


def latest_report_date(landed: Landed) -> dt.date:
    """Latest report date among accepted ad rows: the dashboard's 'current' day."""
    d = accepted_ad_rows(landed, dedupe=False).agg(F.max("date_start")).first()[0]
    return d or dt.date.today()


def latest_until(landed: Landed) -> dt.date:
    """Latest run date among committed fetches."""
    return landed.fetch_runs.filter(F.col("status") == "succeeded").agg(F.max("until")).first()[0]


# -- stored tables ---------------------------------------------------------

def load_ad_insights(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed ad report into a fresh month-partitioned ad table and read it back."""
    landed = _open(spark, root)
    store = _store(spark, "ad_insights")
    jobs.load_ad_insights(landed, store)
    return store.read(AD_INSIGHTS)


def load_account_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed account report into a fresh account frequency table and read it back."""
    landed = _open(spark, root)
    store = _store(spark, "account_frequency")
    jobs.load_account_frequency(landed, store)
    return store.read(ACCOUNT_FREQUENCY)


def _loaded_store(spark: SparkSession, landed: Landed, purpose: str) -> TableStore:
    store = _store(spark, purpose)
    jobs.load_ad_insights(landed, store)
    jobs.load_account_frequency(landed, store)
    return store


def refresh_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load both daily tables, refresh the summary over all months, read it back.

    The refresh clock is the landing's last delivery time (read back from the
    loaded tables), so a replay of the same landing gives the same rows.
    """
    landed = _open(spark, root)
    store = _loaded_store(spark, landed, "summary")
    jobs.refresh_monthly_summary(store, jobs.store_clock(store))
    return store.read(MONTHLY_SUMMARY)


def table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Create the three tables, write them, read them back; row counts per table and month."""
    landed = _open(spark, root)
    store = _store(spark, "roundtrip")
    store.create_missing()
    jobs.load_ad_insights(landed, store)
    jobs.load_account_frequency(landed, store)
    jobs.refresh_monthly_summary(store, jobs.store_clock(store))
    parts = [store.read(spec).groupBy("month_year").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(spec.name).alias("table_name"), "month_year", "row_count")
             for spec in (AD_INSIGHTS, ACCOUNT_FREQUENCY, MONTHLY_SUMMARY)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_run(spark: SparkSession, root: str, as_of: dt.date | None = None, days_back: int | None = None) -> DataFrame:
    """Scheduled run as of ``as_of`` (default: the latest run date) into a fresh store."""
    landed = _open(spark, root)
    store = _store(spark, "daily_run")
    return jobs.daily_run(landed, store, as_of or latest_until(landed), days_back=days_back)


# -- monthly views -----------------------------------------------------------

def _ads(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ad_table(_open(spark, root))


def monthly_by_ad(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_by_ad(_ads(spark, root))


def champion_ads(spark: SparkSession, root: str) -> DataFrame:
    """Monthly champion groups; also registered as the temp view ``champion_ads``."""
    df = M.champion_ads(_ads(spark, root))
    df.createOrReplaceTempView("champion_ads")
    return df


def ad_month_roas(spark: SparkSession, root: str) -> DataFrame:
    return M.ad_month_roas(_ads(spark, root))


def champions_per_month(spark: SparkSession, root: str) -> DataFrame:
    return M.champions_per_month(_ads(spark, root))


def ads_per_month(spark: SparkSession, root: str) -> DataFrame:
    return M.ads_per_month(_ads(spark, root)).drop("_ctr_weighted")


def frequency_per_month(spark: SparkSession, root: str) -> DataFrame:
    return M.frequency_per_month(jobs.account_table(_open(spark, root)))


def monthly_summary_daily_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hook / hold / cost per hook with the daily definitions."""
    return M.video_metrics_daily_formulas(_ads(spark, root))


# -- dashboard reads ---------------------------------------------------------

def champions_for_month(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Champion rows of the month of ``as_of`` (default: the latest report date)."""
    landed = _open(spark, root)
    as_of = as_of or latest_report_date(landed)
    return M.champions_for_month(jobs.ad_table(landed.of_month(as_of.strftime("%Y-%m"))), as_of)


def summary_for_month(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Summary row of the month of ``as_of`` (default: the latest report date)."""
    landed = _open(spark, root)
    as_of = as_of or latest_report_date(landed)
    times = [accepted(reports, landed.fetch_runs, dedupe=False).agg(F.max("fetched_at").alias("t"))
             for reports in (landed.ad_reports, landed.account_reports)]
    clock = times[0].union(times[1]).agg(F.max("t")).first()[0]
    month = landed.of_month(as_of.strftime("%Y-%m"))
    row = M.summary_rows(jobs.ad_table(month), jobs.account_table(month))
    return row.withColumns({"id": stable_id("month_year"), "updated_at": F.lit(clock)}).select(*S.names(S.MONTHLY_SUMMARY))


def top_ads_by_roas(spark: SparkSession, root: str, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    """The month's top ``k`` champion groups by ROAS."""
    landed = _open(spark, root)
    as_of = as_of or latest_report_date(landed)
    return M.top_ads_by_roas(jobs.ad_table(landed.of_month(as_of.strftime("%Y-%m"))), as_of, k)
