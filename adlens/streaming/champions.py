"""Alert when an ad-month first qualifies as a champion while reports stream in.

Each micro-batch adds its accepted deliveries, a few numbers each, to a table
partitioned by month. The ad-months it touched are then judged again over all
their deliveries: every delivery replaces its ad-day's spend and revenue, and
the running month totals are tested after each one. The first delivery at which
the ad-month passes the champion test gives ``first_fetched_at``, so the answer
does not depend on where batch boundaries fall. Money is kept in integer cents,
so the strict test (spend > 1000 and revenue > 5.5 x spend) is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.numbers import decimal_text, month_key
from adlens.operators.daily import action_measures
from adlens.plans.store import TableSpec, TableStore
from adlens.sources.landed import typed_dates

OUTPUT = T.StructType([
    T.StructField("month_year", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("champion_now", T.BooleanType()),
])

#: Stored first-seen table, one row per ad-month that ever qualified.
FIRST_SEEN = TableSpec("first_seen", OUTPUT, ["month_year", "ad_id"], sort_within=["ad_id"])

#: Champion thresholds in cents: spend above 1000.00, revenue above 5.5 x spend.
MIN_SPEND_CENTS = 100_000
ROAS_NUM, ROAS_DEN = 11, 2


def delivery_cents(rows: DataFrame) -> DataFrame:
    """Per accepted delivery: order columns, its ad-day, and spend / revenue in integer cents."""
    m = action_measures()
    spend = decimal_text("spend").cast("decimal(12,2)")
    value = m["purchase_value"].cast("decimal(12,2)")
    return typed_dates(rows).select(
        month_key(F.col("date_start").cast("date")).alias("month_year"), "ad_id",
        F.unix_micros("fetched_at").alias("t"), "fetch_id", "page", "pos",
        F.col("date_start").cast("string").alias("d0"), F.col("date_stop").cast("string").alias("d1"),
        (spend * 100).cast("long").alias("s"), (value * 100).cast("long").alias("v"))


def first_qualified(deliveries: DataFrame) -> DataFrame:
    """Per ad-month that ever was a champion: when it first was, and whether it is after all deliveries.

    Takes rows of :func:`delivery_cents`; re-sent copies change nothing, since
    they repeat the values before them.
    """
    order = ["t", "fetch_id", "page", "pos"]
    ad_day = Window.partitionBy("month_year", "ad_id", "d0", "d1").orderBy(*order)
    so_far = Window.partitionBy("month_year", "ad_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(c: str) -> Column:
        return F.sum(f"_{c}").over(so_far)

    changes = deliveries.withColumns({f"_{c}": F.col(c) - F.coalesce(F.lag(c).over(ad_day), F.lit(0)) for c in ("s", "v")})
    passes = (running("s") > MIN_SPEND_CENTS) & (running("v") * ROAS_DEN > running("s") * ROAS_NUM)
    # Copies tie in the order; the larger place is the later of them.
    judged = changes.select("month_year", "ad_id", "t", F.row_number().over(so_far).alias("_place"), passes.alias("_passes"))
    return (judged.groupBy("month_year", "ad_id")
            .agg(F.timestamp_micros(F.min(F.when(F.col("_passes"), F.col("t")))).alias("first_fetched_at"),
                 F.max_by("_passes", "_place").alias("champion_now"))
            .where("first_fetched_at is not null"))


def first_seen_stream(rows: DataFrame, fetch_runs: DataFrame, out_path: str, checkpoint: str,
                      trigger: str = "available_now") -> StreamingQuery:
    """Start the stream maintaining the first-seen table and appending alerts for new champions.

    ``out_path/first_seen`` (month-partitioned) holds one row per ad-month
    that ever qualified; ``out_path/alerts`` gets a row the first time each
    ad-month qualifies. Alerts are at-least-once: a batch re-run after a
    crash may repeat its alerts, which carry the epoch to drop repeats.
    """
    ok = fetch_runs.filter(F.col("status") == "succeeded").select("fetch_id")
    cents = delivery_cents(rows.join(ok, "fetch_id", "left_semi"))
    spark = rows.sparkSession
    store = TableStore(spark, out_path)
    root = out_path.rstrip("/")
    alerts, deliveries = f"{root}/alerts", f"{root}/deliveries"

    def publish(batch: DataFrame, epoch: int) -> None:
        # A batch that runs again writes the same rows into its own partitions.
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_year", "epoch").parquet(deliveries))
        kept = spark.read.schema(T.StructType([*cents.schema.fields, T.StructField("epoch", T.LongType())])).parquet(deliveries)
        touched = kept.where(F.col("epoch") == epoch).select("month_year", "ad_id").distinct()
        months = [r[0] for r in touched.select("month_year").distinct().collect()]
        history = kept.where(F.col("month_year").isin(months)).join(touched, ["month_year", "ad_id"], "left_semi")
        found = first_qualified(history).persist()
        try:
            known = store.read(FIRST_SEEN).select("month_year", "ad_id")
            fresh = found.join(known, ["month_year", "ad_id"], "left_anti")
            fresh.withColumn("alert_epoch", F.lit(epoch)).write.mode("append").parquet(alerts)
            store.merge(FIRST_SEEN, found, F.current_timestamp())
        finally:
            found.unpersist()

    w = (cents.writeStream.outputMode("append").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).queryName("champion_first_seen"))
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return w.start()
