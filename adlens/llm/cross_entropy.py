"""How much more a document resembles a target corpus than the whole: cross-entropy difference.

Two models of token pairs are counted over one shared vocabulary of subwords:
one from the target documents, one from all. Both expect a token after the one
before it; where such pairs are rare they lean on how common the token is by
itself. A document's score is the mean over its tokens of background loss minus
target loss.

Counts live in tables, never whole on one machine. Documents are dealt into
blocks; a block brings its distinct pairs, and gets back exactly the loss
differences of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.tokens import encoder

#: How many sightings of a context the token's own frequency weighs as much as.
PRIOR = 10.0
BLOCK_TOKENS = 4_000_000
#: Texts are joined to about so many tokens before their pairs are counted.
CHUNK_TOKENS = 1_000_000


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and the stored ids of every whole text, ``end_id`` last, as little-endian unsigned 32-bit integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(tokenizer, end_id).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array([ids(t.as_py()) for t in some.column("text")], pa.binary())],
                                                 names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(encode, "doc_id bigint, ids binary"), "token-ids")


def pairs(ids: bytes) -> np.ndarray:
    """Each token of a document with the one before it in the upper 32 bits; the end id leads the first."""
    found = np.frombuffer(ids, "<u4").astype(np.int64)
    return np.roll(found, 1)[:-1] << 32 | found[:-1]


def distinct_pairs(documents: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct pairs of documents and their counts, built up in chunks."""
    keys, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def merged():
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        both, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)

    for ids in documents:
        waiting.append(pairs(ids))
        size += len(waiting[-1])
        if size > CHUNK_TOKENS:
            keys, counts = merged()
            waiting, size = [], 0
    return merged() if waiting else (keys, counts)


def blocks(documents: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents and target ids, dealt into the same blocks by id; null ids by their tokens."""
    size = documents.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    n = size // (4 * BLOCK_TOKENS) + 1

    def block(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(n)).alias("block")

    return (documents.select("*", F.when(F.col("doc_id").isNull(), block("ids")).otherwise(block("doc_id")).alias("block")),
            target.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().select("doc_id", block("doc_id")))


def pair_counts(dealt: DataFrame, target: DataFrame) -> DataFrame:
    """``block, pair, everywhere, in_target``: what each block's documents hold."""
    def count(docs: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        keys, n = distinct_pairs(docs["ids"])
        own, m = distinct_pairs(docs["ids"][docs["doc_id"].isin(wanted["doc_id"])])
        in_target = np.zeros(len(keys), np.int64)
        in_target[np.searchsorted(keys, own)] = m
        return pd.DataFrame({"block": docs["block"].iloc[0] if len(docs) else 0, "pair": keys, "everywhere": n, "in_target": in_target})

    return dealt.groupBy("block").cogroup(target.groupBy("block")).applyInPandas(
        count, "block bigint, pair bigint, everywhere bigint, in_target bigint")


def loss_differences(counts: DataFrame, vocabulary: int) -> DataFrame:
    """Background loss minus target loss of every pair, in nats."""
    models = ("everywhere", "in_target")
    token = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("token")
    # One row for each token of the vocabulary.
    single = counts.groupBy(token).agg(*(F.sum(m).alias(m) for m in models))
    whole = Window.partitionBy(F.lit(0))
    single = single.select("token", *(((F.col(m) + 1) / (F.sum(m).over(whole) + vocabulary)).alias(f"alone_{m}") for m in models))
    # Blocks are added up by pair first, so a common context has at most one row for each token of the vocabulary.
    totals = counts.groupBy("pair").agg(*(F.sum(m).alias(m) for m in models)).select("*", token)
    same = Window.partitionBy(F.shiftright("pair", 32))

    def log_chance(m: str) -> Column:
        return F.log((F.col(m) + PRIOR * F.col(f"alone_{m}")) / (F.col(f"context_{m}") + PRIOR))

    placed = totals.select("*", *(F.sum(m).over(same).alias(f"context_{m}") for m in models)).join(F.broadcast(single), "token")
    return placed.select("pair", (log_chance("in_target") - log_chance("everywhere")).alias("difference"))


def scores(docs: DataFrame, target: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and score per document, higher the more it resembles the ``target`` ids' documents.

    Null and empty texts have no tokens and score zero. Without any target
    document all scores only tell how common a text is. Repeated rows each get
    a row.
    """
    from tokenizers import Tokenizer

    dealt, wanted = blocks(token_ids(docs, tokenizer, end_id), target)
    counts = stored(pair_counts(dealt, wanted), "pair-counts")
    slices = counts.select("block", "pair").join(loss_differences(counts, Tokenizer.from_file(tokenizer).get_vocab_size()), "pair")

    def score(docs: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        model = model.sort_values("pair")
        keys, difference = model["pair"].to_numpy(), model["difference"].to_numpy()
        n, means = [], []
        for ids in docs["ids"]:
            found = pairs(ids)
            n.append(len(found))
            means.append(difference[np.searchsorted(keys, found)].mean() if len(found) else 0.0)
        return pd.DataFrame({"doc_id": docs["doc_id"].astype("Int64"), "n_tokens": n, "score": means})

    return dealt.groupBy("block").cogroup(slices.groupBy("block")).applyInPandas(
        score, "doc_id bigint, n_tokens bigint, score double")
