"""Document quality by the votes of the nearest labelled documents in a latent-semantic space.

Terms are hashed words and, for scripts written without blanks, pairs of characters.
Pairs of neighbouring character kinds and immediate word repetitions are added, which
show damaged texts in any language. Their counts over a labelled sample, weighted by
document frequency, are reduced to latent dimensions, and every document is compared
with every labelled vector by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import fold

#: At most so many labelled documents vote; with DIMENSIONS this bounds what is broadcast.
VOTERS = 8000
DIMENSIONS = 48
NEIGHBOURS = 11
BLOCK = 256
#: Passes over the labelled counts that turn the axes towards the leading ones.
PASSES = 6


def character_kinds() -> np.ndarray:
    """A kind below 64 for every byte: lower and upper letters, digits, blanks, ends of line, each ASCII mark."""
    kinds = np.zeros(256, dtype=np.int64)
    kinds[128:] = kinds[97:123] = 1
    kinds[65:91], kinds[48:58], kinds[32], kinds[10] = 2, 3, 4, 5
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[marks] = np.arange(6, 6 + len(marks))
    return kinds


KINDS = character_kinds()
#: Hashed words come first among the terms, then pairs of kinds, then words that repeat the one before and those that don't.
WORDS = 1 << 13
REPEATS = WORDS + 64 * 64
N_TERMS = REPEATS + 2
#: ASCII characters other than letters separate words.
BLANKED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: From this character on, most scripts write words without blanks between them.
UNSPACED = 0x0E00


def term_counts(text: str | None) -> np.ndarray:
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    hashes = np.array(list(map(crc32, text.casefold().encode("utf-8", "surrogatepass").translate(BLANKED).split())), np.int64)
    if not text.isascii():
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        pairs = (chars[:-1] >= UNSPACED) & (chars[1:] >= UNSPACED)
        hashes = np.r_[hashes, (chars[:-1][pairs] * 1_000_003 + chars[1:][pairs]) * 2_654_435_761 >> 16]
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    words = data.split()
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return np.r_[np.bincount(hashes & (WORDS - 1), minlength=WORDS), np.bincount(kinds[:-1] * 64 + kinds[1:], minlength=64 * 64),
                 repeats, len(words) - repeats]


def sparse(counts: np.ndarray) -> bytes:
    """The terms that occur, then their counts, as unsigned 32-bit integers."""
    terms = np.flatnonzero(counts)
    return np.stack([terms, counts[terms]]).astype("<u4").tobytes()


class Counts:
    """Term counts of documents, kept without zeros and given out in dense blocks."""

    def __init__(self, rows: list[np.ndarray]):
        self.rows = rows

    def __getitem__(self, some: slice) -> np.ndarray:
        block = np.zeros((len(self.rows[some]), N_TERMS), np.float32)
        for line, (terms, counts) in zip(block, self.rows[some]):
            line[terms] = counts
        return block


def shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each term's share among the words, the pairs of kinds or the repetitions, which weigh the same."""
    out = counts.astype(np.float32)
    for part in (out[:, :WORDS], out[:, WORDS:REPEATS], out[:, REPEATS:]):
        part /= np.maximum(part.sum(1, keepdims=True), 1)
    return np.sqrt(out, out=out)


@dataclass
class LatentVoters:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of rows of term counts; a text without known terms is the zero vector."""
        latent = shares(counts) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest voters."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(texts), prior)
        k = min(neighbours, len(self.labels))
        for first in range(0, len(texts) if k else 0, BLOCK):
            near = self.embed(np.stack([term_counts(t) for t in texts[first:first + BLOCK]])) @ self.vectors.T
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 8
            total = weight.sum(1)
            votes = (weight * self.labels[top]).sum(1)
            out[first:first + len(near)] = np.where(total > 0, votes / np.maximum(total, 1e-30), prior)
        return np.clip(out, 0, 1)


def fit(counts: np.ndarray | Counts, labels: np.ndarray, dimensions: int = DIMENSIONS) -> LatentVoters:
    """Latent space of labelled term counts: the leading axes of the terms' weighted co-occurrence, by subspace iteration."""
    n = len(labels)
    if not n:
        return LatentVoters(np.zeros((N_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))

    def blocks() -> Iterator[np.ndarray]:
        return (counts[first:first + BLOCK] for first in range(0, n, BLOCK))

    frequency = sum((block > 0).sum(0) for block in blocks())
    rarity = np.where(frequency >= min(2, n), 1 + np.log((1 + n) / (1 + frequency)), 0).astype(np.float32)[:, None]
    axes = np.random.default_rng(0).standard_normal((N_TERMS, dimensions + 16))
    for _ in range(PASSES):
        axes = np.linalg.qr(axes)[0].astype(np.float32)
        images = np.concatenate([shares(block) @ (rarity * axes) for block in blocks()])
        within = images.T @ images
        moved = np.zeros_like(axes)
        for k, block in enumerate(blocks()):
            moved += shares(block).T @ images[k * BLOCK:(k + 1) * BLOCK]
        last, axes = axes, rarity * moved
    leading = np.linalg.eigh(within)[1][:, ::-1][:, :dimensions]
    model = LatentVoters((rarity * (last @ leading)).astype(np.float32), np.zeros((0, 1), np.float32), labels.astype(float))
    model.vectors = np.concatenate([model.embed(block) for block in blocks()])
    return model


def train(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most: int = VOTERS) -> LatentVoters:
    """Fit on at most ``most`` labelled documents outside the held-out fold, drawn by a hash of their id.

    Only term counts leave the workers. Null ids, labels and texts are left out.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sparse(term_counts(t)))

    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.min("quality").alias("quality"))
            .select("doc_id", counted("text").alias("counts"), "quality").orderBy("doc_id").toLocalIterator())
    counts, good = [], []
    for r in rows:
        counts.append(np.frombuffer(r["counts"], "<u4").reshape(2, -1))
        good.append(r["quality"])
    return fit(Counts(counts), np.array(good))


def quality(text: Column, model: LatentVoters) -> Column:
    """Score from 0 to 1 of a text column, higher for texts like those labelled good; empty texts too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(text)
