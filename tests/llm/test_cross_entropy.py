import math
from collections import Counter

import pytest

from adlens.llm import cross_entropy
from adlens.llm.tokens import default_tokenizer

END = 2


def brute_scores(rows, target):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    size = tokenizer.get_vocab_size()
    texts = [[END, *tokenizer.encode(text or "", add_special_tokens=False).ids] for _, text in rows]
    models = []
    for chosen in ([t for t, (i, _) in zip(texts, rows) if i in target], texts):
        pairs = Counter(p for t in chosen for p in zip(t, t[1:]))
        context, alone = Counter(), Counter()
        for (a, b), n in pairs.items():
            context[a] += n
            alone[b] += n
        models.append((pairs, context, alone, sum(alone.values())))

    def loss(model, p):
        pairs, context, alone, total = model
        return -math.log((pairs[p] + 10 * (alone[p[1]] + 1) / (total + size)) / (context[p[0]] + 10))

    return [(i, len(t) - 1, sum(loss(models[1], p) - loss(models[0], p) for p in zip(t, t[1:])) / max(len(t) - 1, 1))
            for t, (i, _) in zip(texts, rows)]


def test_scores_equal_brute_force(spark, clashing, monkeypatch):
    monkeypatch.setattr(cross_entropy, "BLOCK_TOKENS", 20_000)  # several blocks
    monkeypatch.setattr(cross_entropy, "CHUNK_TOKENS", 3_000)
    rows = [(r["doc_id"], r["text"]) for r in clashing.select("doc_id", "text").collect()]
    target = spark.createDataFrame([(i,) for i in (None, 5, 8, 103, 120, 121, 77777)] * 2, "doc_id long")

    def key(r):
        return repr(r[0]), r[1], round(r[2], 6)

    got = sorted(map(tuple, cross_entropy.scores(clashing, target, default_tokenizer(), END).collect()), key=key)
    want = sorted(brute_scores(rows, {5, 8, 103, 120, 121}), key=key)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], abs=1e-6)


def test_word_order_tells_texts_apart(spark):
    """Made-up sentences of the same words: only their order differs between target and rest."""
    words = "the old house stands near a quiet river under tall trees".split()
    there, back = " ".join(words), " ".join(reversed(words))
    rows = [(i, there if i % 2 else back) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in cross_entropy.scores(docs, docs.where("doc_id % 2 = 1 and doc_id < 100"), default_tokenizer(), END).collect()}
    assert min(found[i] for i in found if i % 2) > 0 > max(found[i] for i in found if i % 2 == 0)


def test_no_documents_or_no_target(clashing, empty):
    assert cross_entropy.scores(empty, empty, default_tokenizer(), END).count() == 0
    assert cross_entropy.scores(clashing, empty, default_tokenizer(), END).count() == clashing.count()
