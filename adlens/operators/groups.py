"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import workspace


def group_of_linked(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every linked value of columns ``a`` and ``b``: the smallest one reachable from it, as ``group``.

    In each round a value takes the smallest group among its neighbours, and
    then that group's own group, so distances halve. Rounds are written out.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = workspace(spark, "groups")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    both = stored(links.select(F.col(a).alias("at"), F.col(b).alias("to")).union(links.select(b, a)).distinct())
    groups = stored(both.groupBy("at").agg(F.least("at", F.min("to")).alias("group")))
    while True:
        near = both.join(groups.withColumnRenamed("at", "to"), "to").groupBy("at").agg(F.min("group").alias("near"))
        nearer = groups.join(near, "at").select("at", F.least("group", "near").alias("nearer"), F.col("group").alias("before"))
        own = groups.select(F.col("at").alias("nearer"), F.col("group").alias("next"))
        new = stored(nearer.join(own, "nearer").select("at", F.least("nearer", "next").alias("group"), "before"))
        groups = new.select("at", "group")
        if new.where(F.col("group") != F.col("before")).isEmpty():
            return groups.withColumnRenamed("at", a)
