"""Harmonic packing of documents into token sequences of one length.

A piece of length L belongs to the class of ``capacity // L``: so many pieces of
that class share a sequence. Every worker sorts its own pieces into classes, and
only the counts per worker and class are brought together, so sequences fill
without comparing documents. A piece that would leave much of its share empty is
cut to the next smaller class first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.tokens import encoder

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
                "part int, share int, nth bigint")


def cut_lengths(tokens: int, capacity: int, waste: float = 1 / 64) -> list[int]:
    """Lengths of the pieces of a document, each at most ``capacity``.

    ``waste`` is the part of a sequence that a class may leave empty. It bounds
    the pieces of one document too: each cut leaves less than the square of the
    share before it.
    """
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        if capacity - share * rest > waste * capacity:
            pieces.append(capacity // (share + 1))
        else:
            pieces.append(rest)
        rest -= pieces[-1]
    return pieces


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Stored pieces of every whole text's ids (little-endian unsigned 32-bit integers).

    ``share`` is the number of such pieces in a sequence; ``part`` and ``nth``
    number the pieces of a share within the task that cut them. A null text
    counts as empty: it has the end id alone.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, counts = encoder(tokenizer, end_id).encode, TaskContext.get().partitionId(), {}
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(first, 500)
                for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text")):
                    ids, start = encode(text.as_py()), 0
                    for length in cut_lengths(len(ids) // 4, capacity):
                        share = capacity // length
                        nth = counts.get(share, 0)
                        counts[share] = nth + 1
                        rows.append((doc_id, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)],
                                     part, share, nth))
                        start += length
                kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids", "part", "share", "nth"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(pieces, PIECE_SCHEMA), "pieces")


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; other columns are carried along.

    Full sequences hold exactly ``share`` pieces of their class. What is left
    over, less than one sequence of each class, is packed together largest first.
    """
    counts = pieces.groupBy("part", "share").agg(F.count("*").alias("n"))
    by_part = Window.partitionBy("share").orderBy("part")
    before = counts.select("part", "share", (F.sum("n").over(by_part) - F.col("n")).alias("before"))
    shares = counts.groupBy("share").agg(F.floor(F.sum("n") / F.col("share")).alias("full"))
    base = F.sum("full").over(Window.orderBy("share")) - F.col("full")
    # One row for each share, and there are at most 2 * sqrt(capacity) values of capacity // length.
    shares = shares.select("share", "full", base.alias("base"), F.sum("full").over(Window.partitionBy(F.lit(0))).alias("all_full"))
    numbered = (pieces.join(before, ["part", "share"]).join(F.broadcast(shares), "share")
                .withColumn("rank", F.col("before") + F.col("nth")))
    in_full = F.col("rank") < F.col("full") * F.col("share")

    def largest_first(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "share", "rank"], ascending=[False, True, True])
        room: list[int] = []
        bins = []
        first = {}  # by length: no earlier sequence has room for it, as room only shrinks
        for length in group["length"]:
            i = first.get(length, 0)
            while i < len(room) and room[i] < length:
                i += 1
            if i == len(room):
                room.append(capacity)
            room[i] -= length
            first[length] = i
            bins.append(i)
        return pd.DataFrame({"share": group["share"], "rank": group["rank"], "bin": bins})

    # Fewer than share pieces are left of each class, so this group has a size bound by the capacity alone.
    left = numbered.where(~in_full).select("share", "rank", "length", F.lit(0).alias("all")).groupBy("all").applyInPandas(
        largest_first, "share int, rank bigint, bin bigint")
    sequence = F.when(in_full, F.col("base") + F.floor(F.col("rank") / F.col("share"))).otherwise(F.col("all_full") + F.col("bin"))
    placed = numbered.join(F.broadcast(left), ["share", "rank"], "left").withColumn("sequence_id", sequence.cast("long"))
    inside = Window.partitionBy("sequence_id").orderBy("share", "rank")
    return (placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
            .drop("part", "share", "nth", "before", "full", "base", "all_full", "rank", "bin"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pieces of all documents with their ids and places; an empty table gives no pieces."""
    return place_pieces(cut_documents(docs, tokenizer, end_id, capacity), capacity)
