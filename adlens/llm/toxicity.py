"""Toxic documents by multiple-instance learning: sentences are scored, only documents are labelled.

A document is toxic if at least one of its sentences is, so its probability is
the noisy-or of its sentences'. Training fits the sentence weights through that
combination, which also tells which sentences are to blame.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import fold, stored

#: At most so many labelled documents are fitted.
TRAINING_DOCUMENTS = 8000
SENTENCE = re.compile(r"[^.!?。！？\n]+")
WORD = re.compile(r"\w+")
#: Word beginnings are terms of their own, so inflected forms share evidence.
PREFIXES = (4, 5, 7)
#: A term is learned from this many toxic documents on, if it is so many times as frequent in them as elsewhere.
LEAST_TOXIC, LEAST_LIFT = 3, 4
#: From this character on, most scripts write words without blanks; pairs of characters are terms there.
UNSPACED = "\u0e00"
VERDICT_TYPE = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"


def terms(word: str) -> list[str]:
    found = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    if not word.isascii() and max(word) >= UNSPACED:
        found += {f"*{a}{b}*" for a, b in zip(word, word[1:])}
    return found


@dataclass
class SentenceModel:
    """Weights of terms; a sentence without any known term is never toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    known: dict[str, float | None] = field(default_factory=dict)

    def word_weight(self, word: str) -> float | None:
        found = [self.weights[t] for t in terms(word) if t in self.weights]
        return sum(found) if found else None

    def verdict(self, text: str | None, least: float = 0.3) -> dict:
        """Document score and the code-point spans of sentences that score at least ``least``."""
        clean, blamed, known = 0.0, [], self.known
        if len(known) > 500_000:
            known.clear()
        lowered = text.lower() if text else ""
        if text and len(lowered) != len(text):  # offsets must stay those of the text
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for sentence in SENTENCE.finditer(lowered):
            evidence = []
            for word in set(WORD.findall(sentence.group())):
                if word not in known:
                    known[word] = self.word_weight(word)
                if known[word] is not None:
                    evidence.append(known[word])
            if evidence:
                z = min(self.bias + math.fsum(evidence), 30.0)
                clean -= math.log1p(math.exp(z))
                if (p := 1 / (1 + math.exp(-z))) >= least:
                    blamed.append({"start": sentence.start(), "end": sentence.end(), "score": p})
        return {"score": max(0.0, -math.expm1(clean)), "sentences": blamed}


def sentence_words(text: str | None) -> list[set[str]]:
    return [set(WORD.findall(s)) for s in SENTENCE.findall((text or "").lower())]


def telling_terms(sample: DataFrame) -> list[str]:
    """Terms that are clearly more frequent in the toxic documents of ``sample`` (text, toxic)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {False: Counter(), True: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic > 0].update({t for w in set().union(*sentence_words(text.as_py())) for t in terms(w)})
            both = list(seen[False].keys() | seen[True].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string()), *(pa.array([seen[kind][t] for t in both], pa.int64()) for kind in (True, False))],
                names=["term", "toxic", "clean"])

    n = sample.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") <= 0).alias("clean")).first()
    lift = (n["clean"] + 1) / max(n["toxic"], 1)
    rows = (sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TOXIC)
            .where(F.col("toxic") * lift >= LEAST_LIFT * (F.col("clean") + 0.5)).select("term").collect())
    return sorted(r["term"] for r in rows)


def fit(chosen: list[str], evidence: list[list[list[int]]], labels: list[int], steps: int = 300,
        shrink: float = 2e-4) -> SentenceModel:
    """Fit term weights to document labels by gradient ascent on the noisy-or likelihood.

    ``evidence`` has, for each document, the places in ``chosen`` of the terms of every sentence that has any.
    """
    sentences = [(d, s) for d, found in enumerate(evidence) for s in found]
    if not sentences:
        return SentenceModel()
    owner, y = np.array([d for d, _ in sentences]), np.array(labels, dtype=float)
    term, at = np.concatenate([s for _, s in sentences]), np.repeat(np.arange(len(owner)), [len(s) for _, s in sentences])
    # The last parameter is the bias.
    theta, mean, spread = np.r_[np.zeros(len(chosen)), -2.0], np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(at, theta[term], len(owner))
        p = 1 / (1 + np.exp(-z))
        document = -np.expm1(np.bincount(owner, -np.logaddexp(0, z), len(y)))
        slope = p * (y[owner] - document[owner]) / np.maximum(document[owner], 1e-9)
        gradient = np.r_[np.bincount(term, slope[at], len(chosen)), slope.sum()] / len(y) - shrink * np.r_[theta[:-1], 0]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(dict(zip(chosen, theta.tolist())), float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
          most: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Learn from at most ``most`` labelled documents outside the held-out fold.

    The rows of ``labels`` (doc_id, toxic) are drawn by a hash of their id. Null
    ids, labels and texts are left out; without labels the model finds nothing.
    Texts stay on the workers, which send the driver only what the telling terms
    have in them.
    """
    drawn = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
                    .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").cast("int").alias("toxic")), "toxicity-sample")
    chosen = telling_terms(sample)
    places = {t: i for i, t in enumerate(chosen)}

    @F.pandas_udf("array<array<int>>")
    def evidence(texts: pd.Series) -> pd.Series:
        found = ([[places[t] for w in words for t in terms(w) if t in places] for words in sentence_words(text)] for text in texts)
        return pd.Series([[s for s in sentences if s] for sentences in found])

    rows = sample.select("doc_id", "toxic", evidence("text").alias("evidence")).orderBy("doc_id").collect()
    return fit(chosen, [r["evidence"] for r in rows], [r["toxic"] for r in rows])


def toxicity(text: Column, model: SentenceModel) -> Column:
    """Score and offending sentences of a text column; null and empty texts score zero."""
    sentences = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))
    kind = pa.struct({"score": pa.float64(), "sentences": sentences})

    @F.arrow_udf(VERDICT_TYPE)
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array((model.verdict(t.as_py()) for t in texts), kind)

    return judge(text)
