"""Declared schemas of the landed reports and of the stored tables.

Nothing is ever inferred: a batch without video ads must still carry the
video columns, and a stored table must read back with its declared types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTION_LIST = T.ArrayType(T.StructType([
    T.StructField("action_type", T.StringType()),
    T.StructField("value", T.StringType()),
]))

FETCH_RUNS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("since", T.DateType()),
    T.StructField("until", T.DateType()),
    T.StructField("days_back", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("retry_of", T.LongType()),
])

#: Delivery envelope shared by every landed report row.
ENVELOPE = [
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
]

#: The 18 report fields of an ad x day row, as the ads API sends them.
AD_REPORT_FIELDS = [
    T.StructField("ad_id", T.StringType()),
    T.StructField("ad_name", T.StringType()),
    T.StructField("adset_id", T.StringType()),
    T.StructField("adset_name", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("date_start", T.StringType()),
    T.StructField("date_stop", T.StringType()),
    T.StructField("impressions", T.StringType()),
    T.StructField("spend", T.StringType()),
    T.StructField("clicks", T.StringType()),
    T.StructField("actions", ACTION_LIST),
    T.StructField("action_values", ACTION_LIST),
    T.StructField("video_thruplay_watched_actions", ACTION_LIST),
    T.StructField("video_30_sec_watched_actions", ACTION_LIST),
    T.StructField("outbound_clicks_ctr", ACTION_LIST),
    T.StructField("created_time", T.StringType()),
]

AD_REPORTS = T.StructType(ENVELOPE + AD_REPORT_FIELDS)

ACCOUNT_REPORTS = T.StructType(ENVELOPE + [
    T.StructField("account_id", T.StringType()),
    T.StructField("date_start", T.StringType()),
    T.StructField("date_stop", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("impressions", T.StringType()),
    T.StructField("reach", T.StringType()),
])

AD_REPORT_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CREATOR_ROSTER = T.StructType([
    T.StructField("roster_pos", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("creator", T.StringType()),
])

ACCOUNT_BUDGETS = T.StructType([
    T.StructField("budget_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("month_year", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
])

LANDED = {
    "fetch_runs": FETCH_RUNS,
    "ad_reports": AD_REPORTS,
    "account_reports": ACCOUNT_REPORTS,
    "ad_report_pages": AD_REPORT_PAGES,
    "creator_roster": CREATOR_ROSTER,
}


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


MONEY = _dec(12, 2)
RATE = _dec(8, 4)

#: Measures and ratios of one stored ad-day, in stored order.
AD_MEASURES = [
    T.StructField("impressions", T.LongType()),
    T.StructField("spend", MONEY),
    T.StructField("clicks", T.LongType()),
    T.StructField("purchases", T.IntegerType()),
    T.StructField("purchase_value", MONEY),
    T.StructField("video_thruplay_watched_actions", T.LongType()),
    T.StructField("video_watched_actions", T.LongType()),
    T.StructField("video_view", T.LongType()),
    T.StructField("cvr", RATE),
    T.StructField("cpa", MONEY),
    T.StructField("roas", RATE),
    T.StructField("hook_rate", RATE),
    T.StructField("hold_rate", RATE),
    T.StructField("cost_per_hook", MONEY),
    T.StructField("outbound_ctr", RATE),
    T.StructField("creator_1", T.StringType()),
    T.StructField("creator_2", T.StringType()),
    T.StructField("ad_created_time", T.DateType()),
]

AD_INSIGHTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("ad_name", T.StringType()),
    T.StructField("adset_id", T.StringType()),
    T.StructField("adset_name", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("date_start", T.DateType()),
    T.StructField("date_stop", T.DateType()),
    T.StructField("month_year", T.StringType()),
] + AD_MEASURES + [
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ACCOUNT_FREQUENCY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("date_start", T.DateType()),
    T.StructField("date_stop", T.DateType()),
    T.StructField("month_year", T.StringType()),
    T.StructField("frequency", RATE),
    T.StructField("impressions", T.LongType()),
    T.StructField("reach", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

MONTHLY_SUMMARY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("month_year", T.StringType()),
    T.StructField("total_spend", MONEY),
    T.StructField("total_impressions", T.LongType()),
    T.StructField("total_purchases", T.IntegerType()),
    T.StructField("total_purchase_value", MONEY),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("avg_reach", T.LongType()),
    T.StructField("avg_roas", RATE),
    T.StructField("avg_cpa", MONEY),
    T.StructField("avg_cvr", RATE),
    T.StructField("avg_hook_rate", RATE),
    T.StructField("avg_hold_rate", RATE),
    T.StructField("avg_cost_per_hook", MONEY),
    T.StructField("avg_outbound_ctr", RATE),
    T.StructField("avg_frequency", RATE),
    T.StructField("champion_ads_count", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

AD_KEY = ["ad_id", "date_start", "date_stop"]
ACCOUNT_KEY = ["account_id", "date_start"]
SUMMARY_KEY = ["month_year"]
DELIVERY_ORDER = ["fetched_at", "fetch_id", "page", "pos"]

#: Group columns of the monthly per-ad view; names are part of the grain.
MONTHLY_AD_GROUP = ["month_year", "ad_id", "ad_name", "adset_id", "adset_name",
                    "campaign_id", "campaign_name", "account_id"]


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
