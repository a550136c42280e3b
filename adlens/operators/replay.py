"""Fetch-by-fetch history of the ad table without replaying it serially.

Applying fetches whole, in (started_at, fetch_id) order, the stored row of a
key after fetch F is F's own last row for that key (by page, pos). So the
row a key held just before F is the previous fetch's winner for that key:
a ``lag`` over per-(key, fetch) winners, computed in one key-partitioned
pass instead of one merge per fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import schemas as S

VALUE_COLUMNS = ["ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name", "account_id",
                 "month_year", "impressions", "spend", "clicks", "purchases", "purchase_value",
                 "video_thruplay_watched_actions", "video_watched_actions", "video_view", "cvr", "cpa", "roas",
                 "hook_rate", "hold_rate", "cost_per_hook", "outbound_ctr", "creator_1", "creator_2",
                 "ad_created_time"]


def fetch_winners(values: DataFrame) -> DataFrame:
    """Per (key, fetch): the fetch's last row by (page, pos). Needs ``started_at`` on each row.

    Rows are ordered per key by (started_at, fetch_id, page, pos), so each
    fetch's rows are contiguous and its winner is the row after which the
    fetch changes. Later per-key windows in the same order reuse this
    partitioning and sort instead of shuffling again.
    """
    w = Window.partitionBy(*S.AD_KEY).orderBy("started_at", "fetch_id", "page", "pos")
    nxt = F.lead("fetch_id").over(w)
    return (values.withColumn("_last", nxt.isNull() | (nxt != F.col("fetch_id")))
            .filter(F.col("_last")).drop("_last"))


def backfill_impact(values: DataFrame, backfills: DataFrame) -> DataFrame:
    """For each backfill fetch: its keys, keys new to the table, keys whose stored values changed, months.

    ``values`` are stored per-row values with ``started_at`` and ``month_year``;
    ``backfills`` lists (fetch_id, account_id) of the fetches to report.
    One shuffle on the report key serves both the per-fetch winner and the
    previous fetch's value (``lag``).
    """
    win = fetch_winners(values)
    w = Window.partitionBy(*S.AD_KEY).orderBy("started_at", "fetch_id")
    vals = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    hist = win.select("fetch_id", "started_at", *S.AD_KEY, "month_year", vals.alias("_v"))
    hist = hist.withColumn("_prev", F.lag("_v").over(w))
    mine = hist.join(backfills.select("fetch_id"), "fetch_id", "left_semi")
    g = mine.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_prev").isNull(), F.lit(1))).alias("new_keys"),
        F.count(F.when(F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_v")), F.lit(1)))
        .alias("changed_keys"),
        F.countDistinct("month_year").alias("months"))
    out = backfills.join(g, "fetch_id", "left")
    return out.select("fetch_id", "account_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("keys", "new_keys", "changed_keys", "months")])


def schedule_gaps(fetch_runs: DataFrame) -> DataFrame:
    """Dates inside an account's ad-fetch span that no succeeded ad fetch covered."""
    ad = fetch_runs.filter(F.col("level") == "ad")
    span = ad.groupBy("account_id").agg(F.min("since").alias("_lo"), F.max("until").alias("_hi"))
    days = span.select("account_id", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    covered = (ad.filter(F.col("status") == "succeeded")
               .select("account_id", F.explode(F.sequence("since", "until")).alias("date")).distinct())
    return days.join(covered, ["account_id", "date"], "left_anti")
