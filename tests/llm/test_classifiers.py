"""Learned scores on made-up documents: held-out accuracy, offending sentences, odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F
from tests.llm.conftest import prose, words

from adlens.llm import neighbour_quality, toxicity
from adlens.llm.common import fold

BAD = ("zorgling", "plunkard", "vexnit")  # stand-ins for insults


def labelled(spark, spoil):
    rows = []
    for i in range(600):
        text, bad = prose(i, 60 + i % 90), i % 4 == 0
        rows.append((i, spoil(text, random.Random(i)) if bad else text, int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, bad int")


def insult(text, rnd):
    parts = text.split(". ")
    parts.insert(rnd.randrange(len(parts)), " ".join(words(rnd, 3) + [rnd.choice(BAD)] + words(rnd, 3)))
    return ". ".join(parts)


def test_toxic_documents_and_their_sentences(spark):
    docs = labelled(spark, insult)
    model = toxicity.train(docs, docs.select("doc_id", F.col("bad").alias("toxic")))
    judged = docs.where(fold(F.col("doc_id"), 4) == 2).select("text", "bad", toxicity.toxicity(F.col("text"), model).alias("v")).collect()
    assert np.mean([(r["v"]["score"] >= 0.3) == r["bad"] for r in judged]) > 0.97
    for r in judged:
        if r["bad"]:
            assert any(b in r["text"][s["start"]:s["end"]] for s in r["v"]["sentences"] for b in BAD)


def test_toxic_documents_without_blanks(spark):
    """Made-up strings of characters stand in for Chinese sentences, one pair of characters for an insult."""
    def sentences(i):
        rnd = random.Random(i)
        return ["".join(chr(0x4E00 + rnd.randrange(400)) for _ in range(rnd.randint(6, 20))) for _ in range(12)]
    rows = []
    for i in range(600):
        own, bad = sentences(i), i % 4 == 0
        if bad:
            own[i % 12] = own[i % 12][:4] + "龘龖" + own[i % 12][4:]
        rows.append((i, "。".join(own) + "。", int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    model = toxicity.train(docs, docs.select("doc_id", F.col("bad").alias("toxic")))
    judged = docs.where(fold(F.col("doc_id"), 4) == 2).select("text", "bad", toxicity.toxicity(F.col("text"), model).alias("v")).collect()
    assert np.mean([(r["v"]["score"] >= 0.3) == r["bad"] for r in judged]) > 0.97
    assert all(len(r["v"]["sentences"]) == 1 for r in judged if r["v"]["score"] >= 0.9)


def test_quality_of_texts_that_repeat_a_word(spark):
    docs = labelled(spark, lambda text, rnd: " ".join(text.split()[:rnd.randrange(12)] + [w for w in text.split()[20:23] for _ in range(rnd.randint(7, 30))]))
    model = neighbour_quality.train(docs, docs.select("doc_id", (1 - F.col("bad")).alias("quality")))
    judged = docs.where(fold(F.col("doc_id"), 5) == 0).select("bad", neighbour_quality.quality(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] < 0.3) == r["bad"] for r in judged)


def test_quality_of_held_out_documents(spark):
    docs = labelled(spark, lambda text, rnd: text.replace(" ", rnd.choice(["## ", " | ", "!! "])))
    model = neighbour_quality.train(docs, docs.select("doc_id", (1 - F.col("bad")).alias("quality")))
    judged = docs.where(fold(F.col("doc_id"), 5) == 0).select("bad", neighbour_quality.quality(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] < 0.3) == r["bad"] for r in judged]) > 0.97


def test_quality_of_ordinary_sentences_with_other_words(spark):
    offers = "bonus casino jackpot winner voucher lottery prize cheap pills credit".split()  # made-up spam
    docs = labelled(spark, lambda text, rnd: " ".join(rnd.choice(offers) + "." * w.endswith(".") if rnd.random() < 0.4 else w for w in text.split()))
    model = neighbour_quality.train(docs, docs.select("doc_id", (1 - F.col("bad")).alias("quality")))
    judged = docs.where(fold(F.col("doc_id"), 5) == 0).select("bad", neighbour_quality.quality(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] < 0.3) == r["bad"] for r in judged]) > 0.97
    assert (neighbour_quality.term_counts("河水流向大海") != neighbour_quality.term_counts("今天天气很好")).any()


def test_very_long_labelled_texts_match_themselves(spark):
    texts = ["lalalala la " * 30_000, "la lala la " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = neighbour_quality.train(docs, docs.selectExpr("doc_id", "int(doc_id) as quality"), held_out=-1)
    own = model.embed(np.stack([neighbour_quality.term_counts(t) for t in texts]))
    assert np.abs((own * model.vectors).sum(1) - 1).max() < 1e-5


def test_votes_equal_brute_force_cosines():
    texts = [prose(i, 50) if i % 3 else prose(i, 50).upper() for i in range(40)]
    labels = np.array([int(i % 3 > 0) for i in range(40)])
    model = neighbour_quality.fit(np.stack([neighbour_quality.term_counts(t) for t in texts]), labels)
    for text, score in zip(texts, model.scores(texts, neighbours=5)):
        own = model.embed(neighbour_quality.term_counts(text)[None])[0]
        near = sorted(((float(own @ v), y) for v, y in zip(model.vectors, labels)), reverse=True)[:5]
        assert abs(sum(max(c, 0) ** 8 * y for c, y in near) / sum(max(c, 0) ** 8 for c, _ in near) - score) < 1e-3


def test_odd_rows_and_missing_labels(spark, clashing, empty):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    odd = spark.createDataFrame([(None, 1, 1), (1, 1, 0), (2, 0, 1), (5, None, None), (5, 1, 0), (5, 0, 1)], none.schema)
    for labels in (none, odd):
        scores = clashing.select(neighbour_quality.quality(F.col("text"), neighbour_quality.train(clashing, labels)).alias("a"),
                                 toxicity.toxicity(F.col("text"), toxicity.train(clashing, labels))["score"].alias("b"))
        assert scores.where("a between 0 and 1 and b between 0 and 1").count() == clashing.count()
    assert empty.select(toxicity.toxicity(F.col("text"), toxicity.SentenceModel())).count() == 0
    assert neighbour_quality.train(empty, odd).scores([None, "x"]).tolist() == [0.5, 0.5]
