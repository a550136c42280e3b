from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from adlens.llm import near_dup


def brute_fingerprint(text, n=3):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    runs = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, prints):
    root = dict.fromkeys(set(prints))
    root = {p: p for p in root}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(root, 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    least = {}
    for i, p in zip(ids, prints):
        if i is not None:
            least[find(p)] = min(i, least.get(find(p), i))
    return [least.get(find(p)) for p in prints]


def test_groups_equal_brute_force(clashing):
    rows = clashing.select("doc_id", "text").collect()
    prints = [brute_fingerprint(r["text"]) for r in rows]
    want = sorted(zip([r["doc_id"] for r in rows], prints, brute_components([r["doc_id"] for r in rows], prints)), key=repr)
    got = [(r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_dup.near_duplicates(clashing).collect()]
    assert sorted(got, key=repr) == want


def test_links_over_chains_of_flipped_bits(spark):
    # A chain of fingerprints two bits apart, far from its ends, beside values three bits apart.
    chain = [0]
    for i in range(0, 40, 2):
        chain.append(chain[-1] ^ (3 << i))
    far = [chain[-1] ^ (7 << 50)]
    values = [v - (1 << 64) if v >> 63 else v for v in chain + far + [1 << 63]]
    links = near_dup.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    want = {tuple(sorted((a, b))) for a, b in combinations(values, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(r["low"], r["high"]) for r in links.collect()} == want
    found = {r["node"]: r["root"] for r in near_dup.components(links).collect()}
    linked = sorted({v for pair in want for v in pair})
    assert found == {v: min(linked) for v in linked if v != min(linked)}


def test_one_document_of_each_group_stays(clashing, docs):
    groups = near_dup.near_duplicates(docs).select("component_id").distinct().count()
    kept = near_dup.one_per_group(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == groups
    assert [r["doc_id"] for r in kept.where("doc_id >= 1000").select("doc_id").collect()] == [1000]


def test_empty_table_and_bad_distance(empty):
    assert near_dup.near_duplicates(empty).count() == 0 and near_dup.one_per_group(empty).count() == 0
    with pytest.raises(ValueError):
        near_dup.linked_fingerprints(empty.select(F.col("doc_id").alias("fingerprint")), 4)
