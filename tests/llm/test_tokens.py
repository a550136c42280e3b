"""Token stores and packed sequences give back the ids of the tokenizer itself."""

import random
import zlib

import numpy as np
import pytest
from tests.llm.conftest import ODD

from adlens.llm import packing, token_store
from adlens.llm.tokens import WordEncoder, default_tokenizer


@pytest.fixture(scope="module")
def direct():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()


def test_words_encode_like_whole_texts(direct):
    rnd = random.Random(5)
    made = ["".join(rnd.choice("ab'sStT \n\té́.,1<|>가Σ!") for _ in range(40)) for _ in range(500)]
    encode = WordEncoder(default_tokenizer(), 2).encode
    for text in [t for _, t in ODD] + made:
        assert encode(text) == direct(text)


def test_letters_that_normalise_to_marks(direct):
    """Turkish, Bengali, Hindi, Hebrew and Vietnamese letters before punctuation."""
    rnd = random.Random(6)
    letters = "İIiışĞ" "\u09df\u09dc\u09b9ক" "\u095c\u0958लक" "\ufb1f\ufb2aאש" "ệưỡẤđ" "ßΣs" "\u0130\u0344\u0958"
    encode = WordEncoder(default_tokenizer(), 2).encode
    for text in ["BELEDİYESİ. x", "হ\u09df,", "ल\u095c."] + ["".join(rnd.choices(letters + ".,! ", k=30)) for _ in range(3000)]:
        assert encode(text) == direct(text), text


def test_store_round_trip(spark, clashing, direct, tmp_path):
    token_store.write_store(clashing, str(tmp_path / "store"), default_tokenizer(), 2)
    found = sorted(token_store.read_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r["start"])
    assert [bytes(r["ids"]) for r in found if r["doc_id"] == 8] == [direct(ODD[11][1])]
    assert sorted((repr(r["doc_id"]), zlib.crc32(r["ids"])) for r in found) == sorted(
        (repr(r["doc_id"]), zlib.crc32(direct(r["text"]))) for r in clashing.select("doc_id", "text").collect())
    at = 0
    for r in found:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"]) // 4
        at += r["n_tokens"]
    every = np.frombuffer(b"".join(bytes(r["ids"]) for r in found), "<u4")
    wanted = [0, 1, at // 2, at - 1, at, -1]
    single = {r["position"]: r["id"] for r in token_store.read_tokens(spark, str(tmp_path / "store"), wanted).collect()}
    assert single == {i: every[i] for i in wanted[:4]}
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_any_token_is_read_alone():
    rnd = np.random.default_rng(3)
    ids = np.concatenate([rnd.integers(0, high, 9000) for high in (200, 60_000, 2 ** 32)]).astype("<u4")
    rnd.shuffle(ids)
    segment = token_store.Segment(token_store.encode_levels(ids))
    assert len(segment) == len(ids) and (segment.tokens() == ids).all()
    assert all(segment.token(int(i)) == ids[i] for i in rnd.integers(0, len(ids), 500))
    assert len(token_store.Segment(token_store.encode_levels(ids[:0])).tokens()) == 0


def test_packing_places_every_id_once(clashing, direct):
    capacity = 256
    pieces = packing.pack(clashing, default_tokenizer(), 2, capacity).collect()
    texts = clashing.select("doc_id", "text").collect()
    assert sum(r["length"] for r in pieces) == sum(len(direct(r["text"])) // 4 for r in texts)
    own = sorted((r for r in pieces if r["doc_id"] == 8), key=lambda r: r["start"])
    assert b"".join(bytes(r["ids"]) for r in own) == direct(ODD[11][1])
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(r["length"] for r in pieces) > 0.97 * capacity * len(sequences)


def test_cut_lengths_add_up():
    for n in range(1, 9000, 7):
        lengths = packing.cut_lengths(n, 4096)
        assert sum(lengths) == n and max(lengths) <= 4096 and len(lengths) <= n // 4096 + 6


def test_empty_tables(spark, empty, tmp_path):
    assert packing.pack(empty, default_tokenizer(), 2).count() == 0
    token_store.write_store(empty, str(tmp_path / "none"), default_tokenizer(), 2)
    assert token_store.read_store(spark, str(tmp_path / "none")).count() == 0
