"""Near-duplicate documents by SimHash fingerprints and an inverted index on their bytes."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import row_hash, stored

#: The eight byte positions of a fingerprint, in the groups that index lists are keyed by.
BYTE_GROUPS = ((0, 1), (2, 3), (4, 5), (6, 7))


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit integer; zero for a text without words.

    ASCII capitals are lowered and ASCII white space separates words. A bit is
    set if it is set in over half of the XXH64 values (seed 42) of all runs of
    ``shingle`` words, repeats included; fewer words make one run.
    """
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    runs = zip(starts, ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``low < high`` of the distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Such fingerprints share at least ``8 - max_bits`` of their eight positional
    bytes. A list for one byte value would hold a 256th of the corpus, so lists
    are keyed by several positions at once: the byte groups are chosen so that
    every pair reaching the guaranteed minimum meets in at least one list. Each
    pair met has its shared bytes tallied, must reach the minimum, and is then
    verified bit by bit.
    """
    if not 0 <= max_bits < len(BYTE_GROUPS):
        raise ValueError(f"max_bits must be from 0 to {len(BYTE_GROUPS) - 1}")
    masks = []
    for groups in combinations(BYTE_GROUPS, len(BYTE_GROUPS) - max_bits):
        mask = sum(0xFF << 8 * position for group in groups for position in group)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    lists = F.array(*(F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                      for i, m in enumerate(masks)))
    index = prints.select("fingerprint", F.explode(lists).alias("key"))
    low = index.select("key.list", "key.bytes", F.col("fingerprint").alias("low"))
    high = index.select("key.list", "key.bytes", F.col("fingerprint").alias("high"))
    differing = F.col("low").bitwiseXOR(F.col("high"))
    shared = sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) == 0).cast("int") for i in range(8))
    return (low.join(high, ["list", "bytes"]).where("low < high")
            .where(shared >= 8 - max_bits)
            .where(F.bit_count(differing) <= max_bits)
            .select("low", "high").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable ``root`` of every ``node`` that a link joins to a smaller one.

    Alternates two steps until nothing changes: neighbours above a node are
    linked to its smallest neighbour, then the smaller neighbours of a node are
    linked to the smallest of them. Each round is written out before the next.
    """
    edges = stored(links.select(F.col("high").alias("node"), F.col("low").alias("root")), "links")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == seen:
            return edges
        seen = mark
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        above = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.col("least").alias("root")).distinct())
        least = above.groupBy("node").agg(F.min("root").alias("least"))
        edges = stored(above.join(least, "node").where("root > least").select("root", "least")
                       .union(least).toDF("node", "root").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, row (hash of id and text), fingerprint, component_id.

    Fingerprints link at ``max_bits`` or fewer differing bits, and component_id
    is the smallest doc_id reachable over links. Texts that are null or have no
    words share the fingerprint zero and link like any other. Repeated rows keep
    their own result rows; a null doc_id is never a component's smallest unless
    the component has no other. An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", row_hash(F.col("doc_id"), F.col("text")).alias("row"),
                                simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least_id")
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = rooted.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "row", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one row left of each near-duplicate group: that with the smallest doc_id."""
    found = near_duplicates(docs, shingle, max_bits)
    kept = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    rows = kept.select(F.col("first.row").alias("__row"))
    from pyspark.sql import Window
    once = Window.partitionBy("__row").orderBy(F.lit(0))
    return (docs.withColumn("__row", row_hash(docs["doc_id"], docs["text"])).join(rows, "__row", "left_semi")
            .withColumn("__copy", F.row_number().over(once)).where("__copy = 1").drop("__row", "__copy"))
