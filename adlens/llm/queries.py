"""The corpus operators over a folder of tables, each as ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (byte_pairs, cross_entropy, filter_audit, near_dup, neighbour_quality, packing, pii, quality_rules,
                        sharding, templates, token_store, toxicity)
from adlens.llm.common import fold, stored
from adlens.llm.tokens import default_tokenizer
from adlens.session import workspace

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it passes the rules of its language and source."""
    measures = stored(quality_rules.measured(table(spark, folder, "documents")), "measures")
    return quality_rules.judged(measures, quality_rules.thresholds(measures)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the fixed kinds, all spans."""
    found = table(spark, folder, "documents").select("doc_id", pii.find_spans(F.col("text")).alias("found"))

    def only(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in pii.FIXED_KINDS),
        F.sha2(pii.joined(only(*pii.FIXED_KINDS)), 256).alias("base_sha256"), pii.joined(F.col("found")).alias("spans"))


def neighbour_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = neighbour_quality.train(docs, table(spark, folder, "labels"), folds=5, held_out=0)
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         neighbour_quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, also with other numbers, names or units."""
    return templates.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row")


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Resemblance of every document to those labelled good, against the whole corpus."""
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return cross_entropy.scores(table(spark, folder, "documents"), good, default_tokenizer(), END_ID)


def token_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as directly addressable token codes and read back: place, length and checksum of each."""
    path = workspace(spark, "token-store")
    token_store.write_store(table(spark, folder, "documents"), path, default_tokenizer(), END_ID)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_dup.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def range_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, in 24 shards of nearly equal bytes."""
    return sharding.sharded(table(spark, folder, "documents"), shards=24).select(
        "doc_id", sharding.record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document and its place in sequences of 4096 tokens."""
    pieces = packing.cut_documents(table(spark, folder, "documents"), default_tokenizer(), END_ID, 4096)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(digests, 4096).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document with the sentences to blame, learned outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), folds=4, held_out=2)
    judged = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("verdict"))
    return judged.select("doc_id", "held_out", "verdict.score", (F.col("verdict.score") >= 0.3).cast("int").alias("predicted"),
                         "verdict.sentences")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each order they can run in, by language."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again: length and digests."""
    vocabulary = byte_pairs.default_vocabulary()
    documents = byte_pairs.decoded(byte_pairs.encoded(table(spark, folder, "documents"), vocabulary), vocabulary)
    return documents.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
