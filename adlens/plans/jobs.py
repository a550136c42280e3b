"""Load, merge and refresh jobs over landed reports and the stored tables.

The daily ad table holds, per (ad_id, date_start, date_stop), the values of
the key's last accepted delivery; the account table likewise per
(account_id, date_start); the monthly summary is recomputed from both and
merged by month. Every job takes its clock (``now``) and run date as
arguments, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.functions.creators import roster_pairs
from adlens.functions.numbers import DECIMAL_TEXT, month_key, stable_id
from adlens.operators.daily import AD_MEASURE_TYPES, normalized_account_rows, raw_ad_metrics, stored_ad_metrics
from adlens.operators.latest import latest_rows, latest_with_first_seen
from adlens.operators.monthly import summary_rows
from adlens.plans.store import (ACCOUNT_FREQUENCY, AD_INSIGHTS, MONTHLY_SUMMARY,
                                TableStore, _exists)
from adlens.session import workspace
from adlens.sources import pages
from adlens.sources.landed import Landed, accepted_account_rows, accepted_ad_rows, succeeded_fetches, typed_dates

AD_VALUE_COLUMNS = [c for c in S.names(S.AD_INSIGHTS) if c not in ("id", "month_year", "created_at", "updated_at")]
ACCOUNT_VALUE_COLUMNS = ["account_id", "date_start", "date_stop", "frequency", "impressions", "reach"]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ad_day_values(rows: DataFrame, roster: list[tuple[str, str]]) -> DataFrame:
    """Stored values of every accepted ad row, with its delivery order columns."""
    return stored_ad_metrics(rows, roster).select(*S.DELIVERY_ORDER, *AD_VALUE_COLUMNS)


def ad_batch(rows: DataFrame, roster: list[tuple[str, str]]) -> DataFrame:
    """One row per ad key from accepted rows: the latest delivery's stored values.

    Metrics are computed before the key shuffle so only narrow typed rows,
    not the action lists, cross the network. A row's write time is its
    delivery time: ``created_at`` is the key's first accepted delivery in
    the batch and ``updated_at`` the winning one.
    """
    values = [c for c in AD_VALUE_COLUMNS if c not in S.AD_KEY]
    latest = latest_with_first_seen(ad_day_values(rows, roster), S.AD_KEY, values)
    return latest.select(
        stable_id("ad_id", "date_start", "date_stop").alias("id"),
        *AD_VALUE_COLUMNS[:9], month_key("date_start").alias("month_year"), *AD_VALUE_COLUMNS[9:],
        F.col("first_fetched_at").alias("created_at"), F.col("last_fetched_at").alias("updated_at"))


def account_values(rows: DataFrame) -> DataFrame:
    """Stored values of every accepted account row, with its delivery order columns."""
    n = normalized_account_rows(rows).withColumn("frequency", F.col("frequency").cast("decimal(8,4)"))
    return n.select(*S.DELIVERY_ORDER, *ACCOUNT_VALUE_COLUMNS)


def account_batch(rows: DataFrame) -> DataFrame:
    """One row per (account_id, date_start): the latest delivery; date_stop is overwritten."""
    latest = latest_with_first_seen(account_values(rows), S.ACCOUNT_KEY,
                                    ["date_stop", "frequency", "impressions", "reach"])
    return latest.select(
        stable_id("account_id", "date_start").alias("id"), "account_id", "date_start", "date_stop",
        month_key("date_start").alias("month_year"), "frequency", "impressions", "reach",
        F.col("last_fetched_at").alias("updated_at"))


def ad_table(landed: Landed, rows: DataFrame | None = None) -> DataFrame:
    """The daily ad table a fresh load would store, as a lazy DataFrame.

    Same rows as :func:`ad_batch`, reduced with a window instead of an
    aggregate so that reports reading a few columns compute only those.
    """
    rows = accepted_ad_rows(landed, dedupe=False) if rows is None else rows
    latest = latest_rows(ad_day_values(rows, roster_pairs(landed.creator_roster)), S.AD_KEY)
    return latest.select(
        stable_id("ad_id", "date_start", "date_stop").alias("id"),
        *AD_VALUE_COLUMNS[:9], month_key("date_start").alias("month_year"), *AD_VALUE_COLUMNS[9:],
        F.col("first_fetched_at").alias("created_at"), F.col("fetched_at").alias("updated_at"))


def account_table(landed: Landed, rows: DataFrame | None = None) -> DataFrame:
    """The account frequency table a fresh load would store, as a lazy DataFrame."""
    rows = accepted_account_rows(landed, dedupe=False) if rows is None else rows
    return account_batch(rows).select(*S.names(S.ACCOUNT_FREQUENCY))


def store_clock(store: TableStore) -> dt.datetime:
    """Latest delivery time among the stored daily rows.

    A stored row's ``updated_at`` is its winning delivery time, and the
    latest accepted delivery always wins its key, so after a full load this
    is the latest delivery time of the landing.
    """
    ts = [store.read(spec).agg(F.max("updated_at")).first()[0] for spec in (AD_INSIGHTS, ACCOUNT_FREQUENCY)]
    return max([t for t in ts if t is not None], default=utc_now())


def load_ad_insights(landed: Landed, store: TableStore, now: dt.datetime | None = None,
                     rows: DataFrame | None = None, latest_wins: bool = True) -> list[str]:
    """Merge the latest accepted delivery of every ad-day into the ad table; returns touched months.

    Without ``latest_wins`` the rows replace stored ones of later deliveries too, as when fetches apply one by one.
    """
    rows = accepted_ad_rows(landed, dedupe=False) if rows is None else rows
    batch = ad_batch(rows, roster_pairs(landed.creator_roster))
    return store.merge(AD_INSIGHTS, batch, now or utc_now(), dated=rows, latest_wins=latest_wins)


def load_account_frequency(landed: Landed, store: TableStore, now: dt.datetime | None = None,
                           rows: DataFrame | None = None, latest_wins: bool = True) -> list[str]:
    """Merge the latest accepted delivery of every account-day into the account table; see :func:`load_ad_insights`."""
    rows = accepted_account_rows(landed, dedupe=False) if rows is None else rows
    return store.merge(ACCOUNT_FREQUENCY, account_batch(rows), now or utc_now(), dated=rows, latest_wins=latest_wins)


def refresh_monthly_summary(store: TableStore, now: dt.datetime | None = None,
                            months: list[str] | None = None, swap_video: bool = False) -> list[str]:
    """Recompute summary rows (all months, or only ``months``) and merge them by month.

    All summary inputs are per-month, so recomputing only touched months
    gives the same rows as a full refresh. Months are never deleted.
    """
    ads = store.read(AD_INSIGHTS, months)
    freq = store.read(ACCOUNT_FREQUENCY, months)
    rows = summary_rows(ads, freq, swap_video=swap_video).withColumn("id", stable_id("month_year"))
    return store.merge(MONTHLY_SUMMARY, rows, now or utc_now())


def page_items(landed: Landed) -> DataFrame:
    """Items of the raw pages of succeeded fetches in the report layout, each with why it can't be stored, or null."""
    fetches = succeeded_fetches(landed.fetch_runs).select("fetch_id")
    parsed = pages.parse_pages(pages.distinct_pages(landed.ad_report_pages.join(fetches, "fetch_id", "left_semi")))
    items = pages.typed_lists(pages.items(parsed).withColumn("reason", pages.item_reason()))
    ready = items.withColumn("_item", F.struct(*S.names(S.AD_REPORTS)))

    def unreadable(actions: str) -> Column:
        used = F.filter(actions, lambda a: a["action_type"].isin("purchase", "video_view"))
        return F.coalesce(F.exists(used, lambda a: a["value"].isNotNull() & a["value"].try_cast("double").isNull()), F.lit(False))

    first_ctr = F.get("outbound_clicks_ctr", F.lit(0))["value"]
    bad = (~F.coalesce(F.nullif("spend", F.lit("")), F.lit("0")).rlike(DECIMAL_TEXT)
           | unreadable("actions") | unreadable("action_values") | unreadable("video_thruplay_watched_actions")
           | F.coalesce(first_ctr.isNotNull() & first_ctr.try_cast("double").isNull(), F.lit(False)))
    measured = raw_ad_metrics(ready.withColumn("_bad", bad), [], tolerant=True)
    for column, kind in AD_MEASURE_TYPES.items():
        value = F.col(column)
        missing = value.isNull() if column in ("impressions", "clicks", "purchases", "video_view") else F.lit(False)
        measured = measured.withColumn("_bad", F.col("_bad") | missing | (value.isNotNull() & value.try_cast(kind).isNull()))
    return measured.select("_item.*", F.coalesce("reason", F.when(F.col("_bad"), F.lit("bad_number"))).alias("reason"))


def set_aside(store: TableStore, rejected: DataFrame) -> DataFrame:
    """Add rejected pages and items to the quarantine table, each once; returns the table."""
    path = f"{store.root}/quarantine"
    rejected = rejected.select("fetch_id", "page", "pos", "ad_id", "reason")
    if _exists(store.spark, path):
        known = store.spark.read.schema(rejected.schema).parquet(path).select(
            *(F.col(c).alias(f"_{c}") for c in ("fetch_id", "page", "pos")))
        rejected = rejected.join(known, (F.col("fetch_id") == F.col("_fetch_id")) & (F.col("page") == F.col("_page"))
                                 & F.col("pos").eqNullSafe(F.col("_pos")), "left_anti")
    rejected.write.mode("append").parquet(path)
    return store.spark.read.schema(rejected.schema).parquet(path)


def load_report_pages(landed: Landed, store: TableStore, now: dt.datetime | None = None) -> list[str]:
    """Merge raw report pages into the ad table; pages and items that can't be stored go to the quarantine table."""
    path = workspace(store.spark, "page-items")
    items = page_items(landed)
    items.write.parquet(path)
    items = store.spark.read.schema(items.schema).parquet(path)
    fetches = succeeded_fetches(landed.fetch_runs).select("fetch_id")
    bad_pages = pages.quarantine(landed.ad_report_pages.join(fetches, "fetch_id", "left_semi")).where("reason = 'bad_json'")
    set_aside(store, bad_pages.unionByName(items.where("reason is not null").select(*bad_pages.columns)))
    return load_ad_insights(landed, store, now, rows=typed_dates(items.where("reason is null").drop("reason")))


def pending_fetches(landed: Landed, store: TableStore, as_of: dt.date) -> DataFrame:
    """Succeeded fetches up to ``as_of`` that the store has not applied: fetch_id, since, until.

    The list is written out, so a fetch that commits during a run waits for the next one.
    """
    fetches = (landed.fetch_runs.filter(F.col("status") == "succeeded").filter(F.col("until") <= F.lit(as_of))
               .select("fetch_id", "since", "until"))
    if _exists(store.spark, _ledger_path(store)):
        fetches = fetches.join(store.spark.read.parquet(_ledger_path(store)), "fetch_id", "left_anti")
    path = workspace(store.spark, "pending-fetches")
    fetches.write.parquet(path)
    return store.spark.read.schema(fetches.schema).parquet(path)


def window_rows(rows: DataFrame, fetches: DataFrame, days_back: int | None = None) -> DataFrame:
    """Rows of ``fetches`` that lie inside their fetch's window, or only in its last days from ``until - days_back``."""
    since = F.col("since") if days_back is None else F.greatest("since", F.date_sub("until", days_back))
    f = fetches.select("fetch_id", since.alias("_since"), F.col("until").alias("_until"))
    return (rows.join(f, "fetch_id", "inner")
            .filter((F.col("date_start") >= F.col("_since")) & (F.col("date_start") <= F.col("_until")))
            .drop("_since", "_until"))


def _ledger_path(store: TableStore) -> str:
    return f"{store.root}/_applied_fetches"


def daily_run(landed: Landed, store: TableStore, as_of: dt.date, now: dt.datetime | None = None,
              days_back: int | None = None) -> DataFrame:
    """The scheduled run for date ``as_of``: ads, then accounts, then the summary.

    Applies every fetch up to ``as_of`` that has not been applied yet, however
    late it committed, each restricted to rows inside its own since..until
    window: 7 days back for a scheduled fetch, more for a backfill. ``days_back``
    narrows every window to so many days before its end, which it includes. Later deliveries win whatever the order of runs, so running
    successive dates equals running only the last. Fetches are recorded as
    applied only after the summary is written: a run that stops part-way
    applies the same fetches when rerun, and merges are idempotent. ``now``
    stamps the summary; by default it is the latest delivery time.
    """
    pending = pending_fetches(landed, store, as_of)
    ad_months = load_ad_insights(landed, store, now, rows=window_rows(accepted_ad_rows(landed, dedupe=False), pending, days_back))
    acc_months = load_account_frequency(landed, store, now,
                                        rows=window_rows(accepted_account_rows(landed, dedupe=False), pending, days_back))
    touched = sorted(set(ad_months) | set(acc_months))
    if touched or not store.exists(MONTHLY_SUMMARY):
        refresh_monthly_summary(store, now or store_clock(store), months=touched)
    pending.select("fetch_id").coalesce(1).write.mode("append").parquet(_ledger_path(store))
    return store.read(MONTHLY_SUMMARY)


def apply_deliveries(landed: Landed, store: TableStore, rows: DataFrame, now: dt.datetime | None = None,
                     refresh_summary: bool = True) -> list[str]:
    """Apply newly landed ad rows as upserts (latest delivery per key wins).

    Only months holding keys of the new rows are rewritten, and the summary
    is refreshed for those months.
    """
    now = now or utc_now()
    months = load_ad_insights(landed, store, now, rows=rows)
    if refresh_summary and months:
        refresh_monthly_summary(store, now, months=months)
    return months
