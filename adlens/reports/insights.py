"""Reports that learn from the daily ad table: names, levels, waiting times, rates, response and missing fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens import schemas as S
from adlens.operators import names, rates, response
from adlens.operators.analysis import ad_dimension
from adlens.operators.monthly import ad_month_roas, is_champion
from adlens.plans import jobs
from adlens.reports.core import _ads, _open
from adlens.session import workspace
from adlens.sources.landed import accepted_ad_rows
from adlens.streaming.fetch_alerts import ALERTS, start_missing_fetch_alerts
from adlens.streaming.tables import read_landed_stream


def ad_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ad's names with the dates they were valid and the money of that time."""
    return names.name_history(_ads(spark, root))


def creative_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names of copied and renamed ads with the one that stands for all of a creative."""
    landed = _open(spark, root)
    return names.creative_variants(jobs.ad_table(landed), ad_dimension(accepted_ad_rows(landed, dedupe=False)))


def champion_name_terms(spark: SparkSession, root: str, min_ads: int = 20) -> DataFrame:
    """Words and word pairs in names that go with champion ads more often than usual."""
    ads = _ads(spark, root)
    return names.champion_terms(ads, ad_month_roas(ads).where(is_champion()), min_ads)


def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals at every level from all accounts down to the single ad."""
    return rates.hierarchy_rollup(_ads(spark, root))


def time_to_champion(spark: SparkSession, root: str) -> DataFrame:
    """How many days ads take to become champions, counting those that haven't."""
    return rates.time_to_champion(_ads(spark, root))


def shrunk_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Conversion rate per ad, drawn towards its ad set's where clicks are few."""
    return rates.shrunk_conversion_rates(_ads(spark, root))


def roas_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a campaign's ROAS moved to a new lasting level."""
    return response.roas_change_points(_ads(spark, root))


def spend_response(spark: SparkSession, root: str, month: str = "2025-06") -> DataFrame:
    """Each account's budget for ``month`` split over its campaigns by what spend on each has brought."""
    ads = _ads(spark, root)
    budgets = spark.read.schema(S.ACCOUNT_BUDGETS).parquet(f"{root.rstrip('/')}/account_budgets.parquet")
    return response.spend_response(ads, budgets, month)


def missing_fetch_alerts(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """One alert for each time that an account's ad reports stopped for longer than the lookback."""
    _open(spark, root)
    base = workspace(spark, "fetch-alerts")
    start_missing_fetch_alerts(read_landed_stream(spark, root, "fetch_runs"), f"{base}/alerts", f"{base}/progress", days).awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{base}/alerts")
