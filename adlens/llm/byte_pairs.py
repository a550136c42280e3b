"""Byte-level BPE ids of whole texts, and the texts back from ids, as the ``tokenizers`` library gives them.

Texts are cut where the tokenizer always cuts them, before a blank or line feed, and
the ids of words are remembered. A long stretch that the tokenizer doesn't cut is a tree: its
halves are encoded in parallel, and at each join a window of tokens is encoded
again. It grows until its outermost tokens are the old ones. Every pair of
neighbours is then what the merges make of its text, so the whole is too.

Words are encoded in the task's own thread. The library's threads, which cost more than a few
short words gain from them, are for the trees.

The tokenizer must be of the kind of the default vocabulary: byte level, no
normaliser, words cut with their leading blank. A null text counts as empty; an
empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words a worker remembers before it starts afresh; bounds its memory, never its results.
CACHED_WORDS = 500_000
#: Longer words are encoded each time they occur.
CACHED_LENGTH = 64
#: Letters below this one were assigned before any vocabulary was made, so every library agrees what they are.
NEWER_LETTERS = "\u0530"
#: The name of the vocabulary file looked for in the folder that TOKENIZER_DIR names.
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
#: Longer words are looked through for stretches that are encoded as trees.
LONG_WORD = 2048
#: The setting by which the tokenizers library uses threads of its own; it is looked up at each call.
THREADS = "TOKENIZERS_PARALLELISM"
#: Characters in a leaf of a tree at most, and tokens on each side of a join to begin with.
LEAF, REACH = 1024, 8
#: White space in a row isn't always cut where a single one is.
UNSURE = re.compile(r"\s\s")
SURE_CUT = re.compile(r"(?<=\S) | (?=\S)")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: its own if it shows, else the next from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ[THREADS] = "false"
        self.whole = Tokenizer.from_file(path)
        #: The merges alone, for stretches in the letters of bytes.
        self.merges = Tokenizer(self.whole.model)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.letters = str.maketrans({b: letter for letter, b in byte_letters().items()})
        self.blank = " ".translate(self.letters)
        self.marks = {mark: array("I", self._batch(self.whole, [mark])[0]).tobytes() for mark in ".,!?\n"}
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _batch(tokenizer, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _in_threads(self, stretches: list[str]) -> list[list[int]]:
        """Ids of the parts of a tree, encoded in the library's threads."""
        os.environ[THREADS] = "true"
        try:
            return self._batch(self.merges, stretches)
        finally:
            os.environ[THREADS] = "false"

    def _lettered(self, run: str) -> str:
        """A run of letters, perhaps after a blank, in the letters of bytes. Those of ASCII stand for themselves."""
        return run.replace(" ", self.blank) if run.isascii() else run.encode().decode("latin-1").translate(self.letters)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(special in text for special in self.special):
            return array("I", self._batch(self.whole, [text])[0]).tobytes()
        if UNSURE.search(text):
            first, *words = SURE_CUT.split(text)
            return b"".join(self._encoded([first, *(" " + word for word in words)]))
        # A line feed alone is a token of its own, so a word that begins with one had no blank before it.
        first, *words = text.replace("\n", " \n").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known
        new = set(words).difference(known)
        self._remember(new)
        found = self._encoded([first])[0] + b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return found

    def _remember(self, words: set[str]) -> None:
        """Add the ids of words to the known ones."""
        known, marks, marked, plain, other = self.known, self.marks, [], set(), []
        for word in words:
            stem = word[:-1] if word[-1:] in marks else word
            letters = stem[1:] if stem[:1] == "\n" else stem
            if letters.isalpha() and (letters.isascii() or max(letters) < NEWER_LETTERS) and len(letters) < CACHED_LENGTH:
                if stem is not word:
                    marked.append(word)
                if stem not in known:
                    plain.add(stem)
            else:
                other.append(word)
        known.update(zip(other, self._encoded([word if word[:1] == "\n" else " " + word for word in other])))
        # A run of letters is never split and needs the merges alone.
        feed, merge, lettered = self.marks["\n"], self.merges.model.tokenize, self._lettered
        for stem in plain:
            if stem[0] == "\n":
                known[stem] = feed + array("I", [t.id for t in merge(lettered(stem[1:]))]).tobytes()
            else:
                known[stem] = array("I", [t.id for t in merge(lettered(" " + stem))]).tobytes()
        for word in marked:
            known[word] = known[word[:-1]] + marks[word[-1]]

    def _encoded(self, words: list[str]) -> list[bytes]:
        short = iter(self._batch(self.whole, [w for w in words if len(w) <= LONG_WORD]))
        return [array("I", next(short) if len(w) <= LONG_WORD else self.encode_long(w)).tobytes() for w in words]

    def encode_long(self, word: str) -> list[int]:
        """Ids of a long word: its unsplit stretches one by one, long ones as trees."""
        stretches = [letters for letters, _ in self.whole.pre_tokenizer.pre_tokenize_str(word)]
        short = iter(self._batch(self.merges, [s for s in stretches if len(s) <= LEAF]))
        return [i for s in stretches for i in (next(short) if len(s) <= LEAF else self.encode_tree(s))]

    def encode_tree(self, letters: str) -> list[int]:
        """Ids of one unsplit stretch in the letters of bytes, from those of its halves."""
        leaves = [letters]
        while len(leaves[0]) > LEAF:
            leaves = [half for s in leaves for half in (s[:(len(s) + 1) // 2], s[(len(s) + 1) // 2:])]
        parts = self._in_threads(leaves)
        while len(parts) > 1:
            parts = self.join(list(zip(parts[::2], parts[1::2])))
        return parts[0]

    def join(self, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
        """Ids of each pair's joined text."""
        found: list[list[int]] = [[]] * len(pairs)
        apart, reach = range(len(pairs)), REACH
        while apart:
            windows = self._in_threads(["".join(map(self.whole.id_to_token, pairs[i][0][-reach:] + pairs[i][1][:reach]))
                                        for i in apart])
            left_over = []
            for i, window in zip(apart, windows):
                left, right = pairs[i]
                if (reach >= len(left) or window[0] == left[-reach]) and (reach >= len(right) or window[-1] == right[reach - 1]):
                    found[i] = left[:-reach] + window + right[reach:]
                else:
                    left_over.append(i)
            apart, reach = left_over, 2 * reach
        return found

    @property
    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        letters, special = byte_letters(), set(self.special)
        tokens = [self.whole.id_to_token(i) or "" for i in range(self.whole.get_vocab_size())]
        return [t.encode() if t in special else bytes(map(letters.__getitem__, t)) for t in tokens]


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of this process, shared by the tasks that a worker runs one after another."""
    return BytePairs(path)


@lru_cache(maxsize=2)
def bytes_by_id(path: str) -> list[bytes]:
    return byte_pairs(path).token_bytes


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(tokenizer).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                ids = [encode(t.as_py()) for t in some.column("text")]
                ends = [0]
                for own in ids:
                    ends.append(ends[-1] + len(own) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with the ``text`` that their ``ids`` stand for; broken characters become U+FFFD."""
    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        token = bytes_by_id(tokenizer).__getitem__
        return pa.array([b"".join(map(token, own.values.to_numpy().tolist())).decode("utf-8", "replace") for own in ids], pa.string())

    return documents.withColumn("text", text_of("ids"))
