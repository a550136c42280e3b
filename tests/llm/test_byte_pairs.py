"""Ids and texts equal those of the tokenizers library."""

import random
import time

import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import ODD

from adlens.llm import byte_pairs
from adlens.llm.byte_pairs import BytePairs, decoded, default_vocabulary, encoded


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_vocabulary())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_texts_encode_as_the_library_does(library, monkeypatch):
    rnd = random.Random(4)
    pairs = BytePairs(default_vocabulary())
    made = ["".join(rnd.choices(["a", "b", "the", "'", "ll", "s", " ", " ", "  ", "\n", "\t", "\x1c", "　", "é́", "1", "23", ".", "🙂", "中文", "<|endoftext|>"],
                                [9, 9, 5, 2, 2, 3, 9, 9, 1, 2, 1, 1, 1, 1, 2, 2, 3, 1, 2, .1], k=40)) for _ in range(4000)]
    for text in [t for _, t in ODD] + made:
        assert memoryview(pairs.encode(text)).cast("I").tolist() == ids_of(library, text), text


def test_words_take_no_threads_beside_the_task(monkeypatch):
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    rnd = random.Random(5)
    pairs = BytePairs(default_vocabulary())
    texts = [" ".join("".join(rnd.choices("etaoin-1", k=7)) for _ in range(60)) for _ in range(2000)]
    everywhere, here = time.process_time(), time.thread_time()
    for text in texts:
        pairs.encode(text)
    everywhere, here = time.process_time() - everywhere, time.thread_time() - here
    assert everywhere < 1.2 * here


@pytest.mark.parametrize("leaf, reach", [(3, 1), (16, 2), (1024, 8)])
def test_trees_of_unsplit_text(library, monkeypatch, leaf, reach):
    monkeypatch.setattr(byte_pairs, "LEAF", leaf)
    monkeypatch.setattr(byte_pairs, "REACH", reach)
    monkeypatch.setattr(byte_pairs, "LONG_WORD", 2 * leaf)
    rnd = random.Random(leaf)
    pairs = BytePairs(default_vocabulary())
    for kind in ("y", "ab", "etaoin", "theandingion", "0123456789", "=-_", "中文字é", "aZ9.'s\n"):
        for n in (2 * leaf + 1, 5 * leaf, 40 * leaf + 7):
            text = "".join(rnd.choices(kind, k=n))
            assert memoryview(pairs.encode("x " + text)).cast("I").tolist() == ids_of(library, "x " + text)


def test_documents_round_trip(clashing, library):
    rows = decoded(encoded(clashing.withColumn("ids", F.lit("taken")), default_vocabulary()), default_vocabulary()).collect()
    want = clashing.select("doc_id", "text").collect()
    assert sorted((repr(r["doc_id"]), r["text"], r["ids"]) for r in rows) == sorted(
        (repr(r["doc_id"]), r["text"] or "", ids_of(library, r["text"])) for r in want)


def test_broken_characters(spark, library):
    ids = ids_of(library, "é🙂中")[::-1] + ids_of(library, "🙂")[:1]
    rows = spark.createDataFrame([(ids,), ([],)], "ids array<int>")
    assert [r["text"] for r in decoded(rows, default_vocabulary()).collect()] == [library.decode(ids, skip_special_tokens=False), ""]


def test_no_documents(empty):
    assert encoded(empty, default_vocabulary()).count() == 0
