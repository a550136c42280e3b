"""Analysis reports over the daily tables a load of the landing folder stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adlens import schemas as S
from adlens.functions.creators import roster_pairs
from adlens.operators import analysis as A
from adlens.operators import forecast
from adlens.operators import trends as T
from adlens.operators.monthly import summary_rows
from adlens.plans import jobs
from adlens.reports.core import _open
from adlens.reports.rows import delivered_metrics
from adlens.sources.landed import accepted_account_rows, accepted_ad_rows


def _tables(spark: SparkSession, root: str, accounts: bool = False):
    landed = _open(spark, root)
    ads = jobs.ad_table(landed)
    return (landed, ads, jobs.account_table(landed)) if accounts else (landed, ads)


def measure_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.measure_anomalies(_tables(spark, root)[1])


def ad_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return A.ad_name_changes(_tables(spark, root)[1])


def ad_dimension(spark: SparkSession, root: str) -> DataFrame:
    return A.ad_dimension(accepted_ad_rows(_open(spark, root), dedupe=False))


def unmatched_adset_names(spark: SparkSession, root: str) -> DataFrame:
    landed, ads = _tables(spark, root)
    return A.unmatched_adset_names(ads, roster_pairs(landed.creator_roster))


def creator_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return A.creator_monthly_performance(_tables(spark, root)[1])


def campaign_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return A.campaign_monthly_performance(_tables(spark, root)[1])


def account_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    _, ads, freq = _tables(spark, root, accounts=True)
    return A.account_monthly_performance(ads, freq)


def month_over_month_summary(spark: SparkSession, root: str) -> DataFrame:
    _, ads, freq = _tables(spark, root, accounts=True)
    return A.month_over_month(summary_rows(ads, freq))


def champion_streaks(spark: SparkSession, root: str) -> DataFrame:
    return A.champion_streaks(_tables(spark, root)[1])


def rolling_7day_roas(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_7day_roas(_tables(spark, root)[1])


def ad_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.ad_lifetime_totals(_tables(spark, root)[1])


def performance_by_ad_age(spark: SparkSession, root: str) -> DataFrame:
    return A.performance_by_ad_age(_tables(spark, root)[1])


def daily_account_kpis(spark: SparkSession, root: str) -> DataFrame:
    _, ads, freq = _tables(spark, root, accounts=True)
    return A.daily_account_kpis(ads, freq)


def account_impression_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    _, ads, freq = _tables(spark, root, accounts=True)
    return A.account_impression_reconciliation(ads, freq)


def _delivered_metrics(spark: SparkSession, root: str) -> DataFrame:
    return delivered_metrics(spark, root, ["fetched_at", *S.AD_KEY, "impressions", "spend", "purchases", "purchase_value"])


def restatement_deltas(spark: SparkSession, root: str) -> DataFrame:
    return A.restatement_deltas(_delivered_metrics(spark, root))


def attribution_lag_curve(spark: SparkSession, root: str) -> DataFrame:
    return A.attribution_lag_curve(_delivered_metrics(spark, root))


def champion_grain_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Ad-months where the ad-grain champion count and the named champion list disagree."""
    return A.champion_grain_mismatch(_tables(spark, root)[1])


def spend_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Account-days whose spend or ROAS departs from the account's trailing 28-day normal."""
    from adlens.operators.forecast import spend_anomalies
    return spend_anomalies(_tables(spark, root)[1])


def champion_early_prediction(spark: SparkSession, root: str) -> DataFrame:
    """First-week champion predictions per ad-month, the last three months held out of the fit."""
    from adlens.operators.forecast import champion_predictions
    return champion_predictions(_tables(spark, root)[1])


def champion_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each advertiser account's monthly spend that went to champion ads."""
    return A.champion_spend_share(_tables(spark, root)[1])


def budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date spend per account against its monthly budget, projected to the month's end."""
    budgets = spark.read.schema(S.ACCOUNT_BUDGETS).parquet(f"{root.rstrip('/')}/account_budgets.parquet")
    return A.budget_pacing(_tables(spark, root)[1], budgets)


def adset_creative_test(spark: SparkSession, root: str) -> DataFrame:
    """Which ads beat the other ads of their ad set by more than chance."""
    return A.adset_creative_test(_tables(spark, root)[1])


def creative_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """How each ad's click-through rate and ROAS fall as its impressions add up."""
    return T.creative_fatigue(_tables(spark, root)[1])


def recent_roas_nowcast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Expected final spend, revenue and ROAS per account of the days up to ``as_of``."""
    rows = delivered_metrics(spark, root, ["fetched_at", *S.AD_KEY, "account_id", "spend", "purchase_value"])
    return T.recent_roas_nowcast(rows, as_of)


def account_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Expected spend and revenue of each account for the four weeks after ``as_of``."""
    return forecast.account_forecast(_tables(spark, root)[1], as_of)


def month_settledness(spark: SparkSession, root: str) -> DataFrame:
    """When each month's summary last changed, and by which fetch."""
    landed = _open(spark, root)
    ads = jobs.ad_day_values(accepted_ad_rows(landed, dedupe=False), [])
    return T.month_settledness(ads, jobs.account_values(accepted_account_rows(landed, dedupe=False)))
