"""Token ids in directly addressable codes: any token can be read without decoding its neighbours.

A store is a Parquet table of segments. Each segment holds the ids of some
consecutive documents, split into levels of eight bits: the first level has the
lowest eight bits of every id, and a bitmap says which ids go on in the next
level. A rank directory counts the set bits before every block of the bitmap,
so the place of an id in the next level takes one lookup and one partial count.

``codes`` of a segment, integers little-endian::

    uint32 n_levels, then per level
    uint32 n, uint8[n] chunks,
    uint8[ceil(n / 8)] continuation bitmap (lowest bit first),
    uint32[ceil(n / 4096)] set bits before each block of 4096
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.tokens import encoder

BLOCK = 4096
#: A segment is closed at the first document end after so many tokens.
SEGMENT_TOKENS = 1 << 18

#: ``before`` is the number of tokens that the writing task stored before the segment.
SEGMENT_SCHEMA = ("part int, before bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
                  "n_tokens bigint, codes binary")


def encode_levels(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK)))[:-1]]) if len(more) else []
        levels.append(np.uint32(len(rest)).tobytes() + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes()
                      + np.asarray(ranks, dtype="<u4").tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return np.uint32(len(levels)).tobytes() + b"".join(levels)


class Segment:
    """Reads a segment's codes."""

    def __init__(self, codes: bytes):
        self.levels, at = [], 4
        for _ in range(int(np.frombuffer(codes, "<u4", 1)[0])):
            n = int(np.frombuffer(codes, "<u4", 1, at)[0])
            chunks = np.frombuffer(codes, np.uint8, n, at + 4)
            bits = np.frombuffer(codes, np.uint8, -(-n // 8), at + 4 + n)
            ranks = np.frombuffer(codes, "<u4", -(-n // BLOCK), at + 4 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + len(bits) + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def token(self, i: int) -> int:
        """The id at position ``i``, by one lookup and one rank for each of its levels."""
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            before = np.unpackbits(bits[block * BLOCK // 8:(i >> 3) + 1], bitorder="little")[:i - block * BLOCK]
            i = int(ranks[block]) + int(before.sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, dtype="<u4")
        for chunks, bits, _ in reversed(self.levels):
            own = chunks.astype("<u4")
            own[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= values << 8
            values = own
        return values


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write its ids, ``end_id`` after each, in ascending doc_id order.

    A null text counts as empty. Null doc_ids come first. Documents are range
    partitioned by id; a doc_id that many rows repeat is divided by its texts.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part = encoder(tokenizer, end_id).encode, TaskContext.get().partitionId()
        ids, counts, codes, size, before = [], [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = encode(text.as_py())
                ids.append(doc_id)
                counts.append(len(found) // 4)
                codes.append(found)
                size += counts[-1]
                if size >= SEGMENT_TOKENS:
                    yield segment(part, before, ids, counts, codes)
                    ids, counts, codes, size, before = [], [], [], 0, before + size
        if ids:
            yield segment(part, before, ids, counts, codes)

    def segment(part: int, before: int, ids: list, counts: list, codes: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
            pa.array([counts], pa.list_(pa.int64())), pa.array([sum(counts)], pa.int64()),
            pa.array([encode_levels(np.frombuffer(b"".join(codes), "<u4"))], pa.binary())],
            names=["part", "before", "doc_ids", "doc_tokens", "n_tokens", "codes"])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(*order)
     .sortWithinPartitions(*order).mapInArrow(segments, SEGMENT_SCHEMA)
     .write.option("compression", "none").parquet(path))  # a token would else need its page unpacked


def part_starts(store: DataFrame) -> DataFrame:
    """``part`` and ``start``: the number of tokens in the store before each writing task's segments."""
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    return parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))


def placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of tokens before each."""
    store = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # There is one row for each task of the job that wrote the store.
    return store.join(F.broadcast(part_starts(store)), "part").withColumn("start", F.col("start") + F.col("before"))


def read_tokens(spark: SparkSession, path: str, positions: list[int]) -> DataFrame:
    """``position, id`` of single tokens, counted from the store's first; positions outside it give no row.

    Codes are looked up in place: no other token is decoded.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, start, wanted in zip(*(batch.column(c) for c in ("codes", "start", "wanted"))):
                segment, first = Segment(codes.as_buffer()), start.as_py()
                found = wanted.as_py()
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array([segment.token(p - first) for p in found], pa.int64())],
                                                 names=["position", "id"])

    inside = F.filter(F.array(*map(F.lit, sorted(set(positions)))).cast("array<bigint>"),
                      lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))
    return (placed_segments(spark, path).select("codes", "start", inside.alias("wanted")).where(F.size("wanted") > 0)
            .mapInArrow(look_up, "position bigint, id bigint"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("doc_ids", "doc_tokens", "codes", "start")}
                ends = np.cumsum(row["doc_tokens"])
                data = Segment(row["codes"]).tokens().tobytes()
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return placed_segments(spark, path).select("doc_ids", "doc_tokens", "codes", "start").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
