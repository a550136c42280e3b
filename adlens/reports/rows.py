"""Per-row and data-quality reports over a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.creators import creator_columns, roster_pairs, with_creators
from adlens.operators import quality as Q
from adlens.operators.daily import (created_date, normalized_account_rows, raw_ad_metrics, stored_ad_metrics, with_measures,
                                    with_ratios)
from adlens.reports.core import _open, latest_until
from adlens.sources.landed import accepted, accepted_account_rows, accepted_ad_rows


def scan_ad_reports(spark: SparkSession, root: str) -> DataFrame:
    """Accepted ad rows (committed fetches, re-sent copies once) with typed dates and fetch level."""
    rows = accepted_ad_rows(_open(spark, root), dedupe=True, fetch_columns={"level": "level"})
    return rows.select("fetch_id", "page", "pos", "fetched_at", "ad_id", "account_id", "date_start", "date_stop",
                       "level")


def scan_account_reports(spark: SparkSession, root: str) -> DataFrame:
    """Accepted account rows with typed dates and the fetch's configured account."""
    rows = accepted_account_rows(_open(spark, root), dedupe=True)
    return rows.select("fetch_id", "page", "pos", "fetched_at", "account_id", "configured_account",
                       "date_start", "date_stop")


def normalize_account_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed frequency, impressions and reach per accepted account row, with account fallback."""
    rows = normalized_account_rows(accepted_account_rows(_open(spark, root), dedupe=True))
    return rows.select("fetch_id", "page", "pos", "account_id", "date_start", "date_stop", "frequency",
                       "impressions", "reach")


def delivered_metrics(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The named stored measures of every accepted ad row, re-sent copies once.

    Copies are dropped after the measures are taken, so the shuffle carries
    these columns and not the action lists they come from.
    """
    landed = _open(spark, root)
    rows = stored_ad_metrics(accepted_ad_rows(landed, dedupe=False), roster_pairs(landed.creator_roster))
    return rows.select("fetch_id", "page", "pos", *columns).dropDuplicates(["fetch_id", "page", "pos"])


def daily_ad_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily measures and ratios of every accepted ad row."""
    return delivered_metrics(spark, root, [
        "ad_id", "date_start", "impressions", "spend", "clicks", "purchases",
        "purchase_value", "video_thruplay_watched_actions", "video_watched_actions", "video_view", "cvr", "cpa",
        "roas", "hook_rate", "hold_rate", "cost_per_hook", "outbound_ctr", "creator_1", "creator_2",
        "ad_created_time"])


def normalize_ad_rows(spark: SparkSession, root: str) -> DataFrame:
    """The full record of every accepted ad row as it is built for loading, before its numbers take their stored scales.

    Copies are dropped between the measures and what follows from them, so the
    shuffle carries neither the action lists nor ratios and creators.
    """
    landed = _open(spark, root)
    place = ["fetch_id", "page", "pos"]
    names = ["ad_id", "ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name", "account_id"]
    dates = ["date_start", "date_stop", "ad_created_time"]
    measures = ["impressions", "spend", "clicks", "purchases", "purchase_value", "video_thruplay_watched_actions", "video_view"]
    rows = (with_measures(accepted_ad_rows(landed, dedupe=False))
            .select(*place, *names, *dates, *measures, "outbound_ctr").dropDuplicates(place))
    records = with_ratios(with_creators(rows, "adset_name", roster_pairs(landed.creator_roster)))
    return records.select(
        *place, *names, *dates, *measures[:-1], F.col("video_view").alias("video_watched_actions"), "video_view",
        "cvr", "cpa", "roas", "hook_rate", "hold_rate", "cost_per_hook", "outbound_ctr", "creator_1", "creator_2")


def action_measures(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, purchase value, views and thruplays picked from the ordered action lists."""
    return delivered_metrics(spark, root, ["purchases", "purchase_value", "video_view",
                                           "video_watched_actions", "video_thruplay_watched_actions"])


def outbound_ctr_daily(spark: SparkSession, root: str) -> DataFrame:
    """Outbound CTR from element 0 of the source's list."""
    return delivered_metrics(spark, root, ["outbound_ctr"])


def creator_tags(spark: SparkSession, root: str) -> DataFrame:
    """Creator tags of every distinct ad-set name (null name included once)."""
    landed = _open(spark, root)
    c1, c2 = creator_columns("adset_name", roster_pairs(landed.creator_roster))
    return landed.ad_reports.select("adset_name").distinct().select(
        "adset_name", c1.alias("creator_1"), c2.alias("creator_2"))


def ad_created_date(spark: SparkSession, root: str) -> DataFrame:
    """Creation date of every distinct creation-time text, without a zone shift."""
    landed = _open(spark, root)
    return (landed.ad_reports.select("created_time").filter(F.col("created_time").isNotNull()).distinct()
            .select("created_time", created_date("created_time").alias("ad_created_time")))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_deliveries(_open(spark, root).ad_reports)


def conflicting_rows_in_fetch(spark: SparkSession, root: str) -> DataFrame:
    return Q.conflicting_rows_in_fetch(accepted_ad_rows(_open(spark, root), dedupe=False))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    rows = accepted_ad_rows(_open(spark, root), dedupe=True, fetch_columns={"days_back": "days_back"})
    return Q.late_arrivals(rows)


def window_violations(spark: SparkSession, root: str) -> DataFrame:
    landed = _open(spark, root)
    return Q.window_violations(landed.ad_reports, landed.account_reports, landed.fetch_runs)


def fetch_run_summary(spark: SparkSession, root: str) -> DataFrame:
    landed = _open(spark, root)
    return Q.fetch_run_summary(landed.fetch_runs, landed.ad_reports, landed.account_reports)


def recover_failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    landed = _open(spark, root)
    return Q.recover_failed_fetches(landed.fetch_runs, landed.ad_reports, landed.account_reports)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Storage-rule violations among accepted ad rows (the load commits only when all are 0)."""
    landed = _open(spark, root)
    rows = accepted(landed.ad_reports, landed.fetch_runs, dedupe=False)
    text = rows.select(*[F.col(c) for c in S.names(S.AD_REPORTS)],
                       *[F.col(c).alias(f"t_{c}") for c in ("date_start", "date_stop", "impressions", "clicks",
                                                            "spend")])
    m = raw_ad_metrics(text, roster_pairs(landed.creator_roster), tolerant=True)
    measured = ["spend", "purchase_value", "cpa", "cost_per_hook", "cvr", "roas", "hook_rate", "hold_rate",
                "outbound_ctr", "purchases"]
    return Q.conform_rules(m.select("fetch_id", "page", "pos", "ad_id", "t_date_start", "t_date_stop",
                                    "t_impressions", "t_clicks", "t_spend",
                                    *[F.col(c).alias(f"m_{c}") for c in measured]),
                           identity=["fetch_id", "page", "pos"])


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per ad-day: first and last accepted delivery time and number of deliveries written."""
    rows = accepted_ad_rows(_open(spark, root), dedupe=True)
    return rows.groupBy(*S.AD_KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("writes"))


def lookback_window(spark: SparkSession, root: str, as_of: dt.date | None = None, days_back: int = 7) -> DataFrame:
    """Ad-days a run at ``as_of`` writes: date_start within days_back of as_of, both ends inclusive."""
    landed = _open(spark, root)
    as_of = as_of or latest_until(landed)
    rows = accepted_ad_rows(landed, dedupe=True, fetch_columns={"_until": "until"})
    lo = as_of - dt.timedelta(days=days_back)
    return (rows.filter((F.col("_until") <= F.lit(as_of)) & F.col("date_start").between(F.lit(lo), F.lit(as_of)))
            .groupBy(*S.AD_KEY).agg(F.count(F.lit(1)).alias("deliveries")))
