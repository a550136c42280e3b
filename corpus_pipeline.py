"""Prepares documents for training: drops toxic, duplicate and leaked ones, hides personal data, packs the rest.

``run(spark, folder)`` applies STAGES in order to the documents of a folder of
tables. Each stage takes (spark, docs, folder); its result is written as Parquet
and read again as the next one's documents. All but the last return the columns
of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import near_dup, packing, pii, templates, toxicity
from adlens.llm.common import stored
from adlens.llm.tokens import default_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a toxic sentence. The model learns from all labelled documents."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), folds=1, held_out=-1)
    return docs.where(toxicity.toxicity(docs["text"], model)["score"] < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dup.one_per_group(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return templates.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; n_chars follows the new text."""
    hidden = docs.withColumn("text", pii.redacted(docs["text"]))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in sequences of 4096."""
    return packing.pack(docs, default_tokenizer(), end_id=2, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
