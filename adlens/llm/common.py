"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint root and read it back.

    Later steps then start from the written files: nothing before them is
    computed twice, and a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = workspace(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def row_hash(doc_id: Column, text: Column) -> Column:
    """Identity of a row for joins back to its text; null ids and texts count as values."""
    return F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("\0")), F.coalesce(text, F.lit("\0")))
