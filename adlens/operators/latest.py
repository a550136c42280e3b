"""Latest delivery per report key.

Every fetch whose window covers a day re-delivers it, so a key has many rows.
The stored value is the key's last row in delivery order (fetched_at, then
fetch_id, page, pos). The reduction is a window ``row_number() = 1`` per
key, which Spark plans with a partial per-group limit before the shuffle,
so only one candidate per key and map task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.schemas import DELIVERY_ORDER


def latest_with_first_seen(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key with the latest delivery's ``values`` plus first/last delivery times.

    A single hash-partitioned aggregate: ``max_by`` over the delivery order
    picks the winner and ``min(fetched_at)`` the first write, both combined
    map-side before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    g = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_w"),
                             F.min("fetched_at").alias("first_fetched_at"),
                             F.max("fetched_at").alias("last_fetched_at"))
    return g.select(*key, *[F.col(f"_w.{c}").alias(c) for c in values], "first_fetched_at", "last_fetched_at")


def latest_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key, the last in delivery order, with ``first_fetched_at``, as a window.

    Gives the same rows as :func:`latest_with_first_seen`, but keeps every
    column a plain column of the winning row instead of a field packed into
    a struct. Catalyst can then prune what a reader never uses: the values
    (and the per-row work behind them) are not computed or scanned, and when
    ``first_fetched_at`` is unused its window disappears too. The ``= 1``
    filter on ``row_number`` is planned with a partial per-group limit
    before the shuffle, as an aggregate would be.
    """
    first = F.min("fetched_at").over(Window.partitionBy(*key))
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in DELIVERY_ORDER])
    return (df.withColumn("first_fetched_at", first).withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))
