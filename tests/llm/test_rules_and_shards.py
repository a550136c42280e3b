import re
from collections import Counter

from pyspark.sql import functions as F

from adlens.llm import quality_rules, sharding


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_equal_brute_force(spark, clashing):
    more = ["a b c d e a b c d e f", "a a a a a a", "a b c d e", "l one\nl one\n\n \nl one", "#*$ %&|<> é x", "a b c d e x a b c d e b c d e x"]
    docs = clashing.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame([(9000 + i, t, "en", "s1") for i, t in enumerate(more)], "doc_id long, text string, lang string, source string"))
    got = sorted((repr(r["doc_id"]), *(r[n] for n in NAMES)) for r in quality_rules.measured(docs).collect())
    assert got == sorted((repr(r["doc_id"]), *brute_counts(r["text"])) for r in docs.select("doc_id", "text").collect())


def test_rules_keep_prose_and_drop_junk(spark):
    # Made-up prose and symbol-ridden junk in two sources, one of them small.
    from tests.llm.conftest import prose
    rows = [(i, prose(i, 120), "en", "big" if i % 10 else "small") for i in range(400)]
    rows += [(1000 + i, prose(i, 120).replace(" ", "%%% "), "en", "big" if i % 2 else "small") for i in range(40)]
    measures = quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(measures, quality_rules.thresholds(measures)).collect()}
    assert len(kept) == len(rows) and all(kept[i] == (i < 1000) for i in kept)


def test_rules_keep_every_row(clashing, empty):
    measures = quality_rules.measured(clashing)
    found = quality_rules.judged(measures, quality_rules.thresholds(measures))
    assert found.count() == clashing.count()
    assert found.where("n_words < 10 and kept").count() == 0
    none = quality_rules.measured(empty)
    assert quality_rules.judged(none, quality_rules.thresholds(none)).count() == 0


def test_shards_are_even_and_gapless(clashing, docs):
    found = sharding.sharded(clashing, shards=4)
    assert set(clashing.columns) | {"shard", "slot"} == set(found.columns)
    rows = found.withColumn("size", sharding.record_size(F.col("text"))).select("doc_id", "shard", "slot", "size").collect()
    assert len(rows) == docs.count()
    size = Counter()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    for r in rows:
        size[r["shard"]] += r["size"]
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)


def test_a_text_that_most_rows_share_is_divided(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("the same text again"))
                                    .otherwise(F.concat(F.lit("text number "), F.col("id").cast("string"))).alias("text"))
    sizes = [r["n"] for r in sharding.sharded(rows, shards=8).groupBy("shard").agg(
        F.sum(sharding.record_size(F.col("text"))).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_no_documents_no_shards(empty):
    assert sharding.sharded(empty, shards=4).count() == 0
