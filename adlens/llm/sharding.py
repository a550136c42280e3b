"""Shards of nearly equal size from ranges of a key.

A size-weighted sample of keys gives the quantile boundaries of many small
ranges. Their exact sizes are then counted, ranges that turn out overfull (a key
that many rows share, or a poor draw) are subdivided by a hash of the row, and
runs of neighbouring pieces make up the shards.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import row_hash, stored

#: Ranges to each shard; a shard misses its size by about one piece at most.
RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 16


def unit(value: Column) -> Column:
    """A hash of ``value`` as a number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(value), 11) / F.lit(float(1 << 53))


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, and eight for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def splitters(keyed: DataFrame, total: int, ranges: int) -> list[float]:
    """Boundaries of about equal size, by quantiles of a sample that draws rows in proportion to their size."""
    chance = F.col("__size") * F.lit(SAMPLES_PER_RANGE * ranges / max(total, 1))
    drawn = keyed.where(unit(F.struct("__row", F.lit("sample"))) < chance)
    at = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("__key", at, 10 * ranges)).first()[0]
    return sorted(set(found or []))


def sharded(docs: DataFrame, shards: int = 24, key: Column | None = None) -> DataFrame:
    """The documents with ``shard`` from 0 and ``slot``, gapless from 0 within each shard.

    ``key`` is what neighbouring records share, by default a hash of the text,
    so equal texts lie together unless they overfill a range. Null texts are
    records of eight bytes. Rows equal in both doc_id and text each get a slot,
    but share a shard, however many they are. Columns already named shard or slot
    are replaced.
    """
    key = unit(F.coalesce(F.col("text"), F.lit(""))) if key is None else key
    rows = docs.drop("shard", "slot").withColumns(
        {"__key": key.cast("double"), "__size": record_size(F.col("text")), "__row": row_hash(F.col("doc_id"), F.col("text"))})
    keyed = stored(rows.select("__key", "__size", "__row"), "shard-keys")
    total = keyed.agg(F.sum("__size")).first()[0] or 0
    bounds = splitters(keyed, total, shards * RANGES_PER_SHARD)
    bucket = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="__key", outputCol="__range") if bounds else None
    ranged = (lambda df: bucket.transform(df)) if bucket else (lambda df: df.withColumn("__range", F.lit(0.0)))

    # Both tables have at most two rows for each range, as every subdivision holds the size of an average range.
    most = total / (shards * RANGES_PER_SHARD)
    parts = ranged(keyed).groupBy("__range").agg(
        F.when(F.sum("__size") > 2 * most, F.ceil(F.sum("__size") / F.lit(max(most, 1.0)))).otherwise(F.lit(1)).alias("__parts"))

    def divided(df: DataFrame) -> DataFrame:
        return (ranged(df).join(F.broadcast(parts), "__range")
                .withColumn("__part", F.pmod(F.xxhash64("__row"), F.col("__parts"))))

    order = Window.orderBy("__range", "__part")
    pieces = stored(divided(keyed).groupBy("__range", "__part").agg(F.sum("__size").alias("size"), F.count("*").alias("rows")), "shard-pieces")
    middle = F.sum("size").over(order) - F.col("size") / 2
    pieces = pieces.withColumn("shard", F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("__range", "__part")) - F.col("rows")
    pieces = pieces.select("__range", "__part", "shard", first.alias("__first"))
    within = F.row_number().over(Window.partitionBy("__range", "__part").orderBy("__key", "__row"))
    return (divided(rows).join(F.broadcast(pieces), ["__range", "__part"])
            .withColumn("slot", (F.col("__first") + within - 1).cast("long"))
            .drop("__range", "__part", "__parts", "__key", "__row", "__size", "__first"))
