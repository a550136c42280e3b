"""How filters on documents overlap: what each removes in every order they can run in.

Each document gets one bit for each filter it fails. The filter on repeated texts
needs the whole table. A counting Bloom sketch goes first: every text counts in
two of a fixed number of cells, and the counts of all tasks are added up. A text
with a cell of its own is unique for certain. Only the others are shuffled, for
the smallest id of each text. Counts of each combination of bits then give every
order's figures by addition.

A null text counts as empty, a null language as the empty string. A document
without an id is a repeat if another with an id has its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored

#: The filters in the order of their bits: few words, few different words, many capitals, marks of markup, repeated texts.
FILTERS = "ABCDE"
SHORT, MONOTONE, SHOUTING, MARKED, REPEATED = (1 << i for i in range(5))
#: Cells of the sketch, which takes a bit for each (8 MB) on every worker. More texts than cells cost time, not correctness.
CELLS = 1 << 26
#: Cells in one of Spark's bitmaps.
BITMAP = 32_768
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that continue a character.
CONTINUING = bytes(range(0x80, 0xC0))
MARKS = b"#$%&*|"


def failed_alone(text: bytes) -> int:
    """Bits of the filters that a text fails whatever the others hold."""
    words = text.split()
    return (SHORT * (len(words) < 200) | MONOTONE * (100 * len(set(words)) < 50 * len(words))
            | SHOUTING * (100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * len(text.translate(None, CONTINUING)))
            | MARKED * (len(text.translate(None, MARKS)) < len(text)))


def checked(docs: DataFrame) -> DataFrame:
    """Each document's part, hash and the bits of the filters that judge it alone, stored."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([failed_alone(t.as_py()) for t in batch.column("text")], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "part", "hash")] + [bits],
                                             names=["doc_id", "part", "hash", "failed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"))
    return stored(rows.mapInArrow(check, "doc_id bigint, part string, hash bigint, failed int"), "checked-documents")


def cells_of(text_hash: Column) -> list[Column]:
    """The two cells that a text counts in, one in each half of the sketch."""
    half = CELLS // 2
    return [F.pmod(text_hash, F.lit(half)), half + F.pmod(F.shiftright(text_hash, 32), F.lit(half))]


def shared_cells(hashes: DataFrame) -> np.ndarray:
    """The merged sketch as a bit for each cell: whether more than one text counts in it."""
    # Partial aggregation makes each task's own sketch; the shuffle adds them up.
    counts = hashes.select(F.explode(F.array(*cells_of(F.col("hash")))).alias("cell")).groupBy("cell").count()
    cell = F.col("cell") + 1  # Spark numbers the places of its bitmaps from 1
    bitmaps = counts.where("count > 1").groupBy(F.bitmap_bucket_number(cell).alias("nth")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    shared = np.zeros(CELLS // 8, np.uint8)
    for nth, bits in bitmaps.toLocalIterator():
        shared[(nth - 1) * BITMAP // 8:nth * BITMAP // 8] = np.frombuffer(bits, np.uint8)
    return shared


def repeated_texts(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """``documents`` (from :func:`checked`) with the bit of repeated texts: a smaller doc_id has the identical text."""
    sketch = docs.sparkSession.sparkContext.broadcast(shared_cells(documents))

    @F.pandas_udf("boolean")
    def all_shared(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and(*((sketch.value[c >> 3] >> (c & 7) & 1).astype(bool) for c in (first.to_numpy(), second.to_numpy()))))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doubtful = docs.select(F.col("doc_id").cast("long"), text.alias("text")).where(all_shared(*cells_of(F.xxhash64(text))))
    firsts = doubtful.groupBy("text").agg(F.min("doc_id").alias("first")).select("first", F.xxhash64("text").alias("first_hash"))
    found = documents.withColumn("doubtful", all_shared(*cells_of(F.col("hash")))).join(
        firsts, (F.col("hash") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    repeated = F.col("doubtful") & F.col("first_hash").isNull()
    return found.select("doc_id", "part", F.col("failed").bitwiseOR(F.when(repeated, REPEATED).otherwise(0)).alias("failed"))


def every_order(counts: pd.DataFrame) -> pd.DataFrame:
    """The figures of all orders and steps for one part, from its counts by failed filters."""
    totals = np.zeros((1 << len(FILTERS), 3), np.int64)  # documents, good ones, toxic ones
    totals[counts["failed"]] = counts[["documents", "good", "toxic"]]
    failed = np.arange(len(totals))
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, nth in enumerate(order, 1):
            bit = 1 << nth
            fails, gone = failed & bit > 0, failed & before > 0
            removed, good, toxic = totals[fails & ~gone].sum(axis=0)
            rows.append((counts["part"].iloc[0], "".join(FILTERS[i] for i in order), step, totals[~fails & ~gone, 0].sum(), removed,
                         totals[fails & gone, 0].sum(), totals[bit, 0], good, toxic, FILTERS[nth]))
            before |= bit
    found = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost", "filter"])
    found["shapley"] = found.groupby("filter")["removed"].transform("sum")
    return found.drop(columns="filter")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for every part (language), order of the filters and step; an empty table gives none.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those that
    fail its filter but went before, ``unique_fails`` those that fail no other. ``good_lost``
    and ``toxic_lost`` are the labelled ones among the removed. ``shapley`` is what the
    filter removes, summed over all orders.
    """
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    documents = repeated_texts(docs, checked(docs)).join(known, "doc_id", "left")
    counts = documents.groupBy("part", "failed").agg(F.count("*").alias("documents"), *(
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    # At most 32 rows for each part.
    return counts.groupBy("part").applyInPandas(every_order, (
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
        "good_lost bigint, toxic_lost bigint, shapley bigint"))
