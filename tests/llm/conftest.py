"""Small corpora made up for these tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka to mi ren sol va dur pel ne gor ish am lu".split()


def words(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    text, line = "", words(rnd, n)
    for i, word in enumerate(line):
        text += word + ("." if i % 9 == 8 else "") + ("\n" if i % 40 == 39 else " ")
    return text.strip()


#: Rows that no operator may stumble over: nulls, empties, blanks, unusual characters, a very long text, repeats.
ODD = [(None, None), (None, "a null id"), (1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, "word"), (5, "word"), (5, "another word"),
       (6, "é́ Σ. ΑΣ 🙂‍ <|endoftext|> a\x1cb　c"), (7, "y" * 50_000), (8, prose(8, 30_000)), (9, "ab cd ef gh ij " * 400)]


def rows() -> list[tuple]:
    plain = [(100 + i, prose(i % 50, 20 + 7 * i)) for i in range(60)]
    copies = [(1000 + i, prose(3, 80)) for i in range(40)]
    return [(i, t, ("en", "de", None)[k % 3], f"s{k % 2}" if k % 7 else None, len(t or "")) for k, (i, t) in enumerate(ODD + plain + copies)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def clashing(spark, docs):
    """The same documents with columns named like those that operators make for themselves."""
    from pyspark.sql import functions as F
    names = ("row hash key shard slot fingerprint component_id block part share nth score spans verdict list bytes ids start "
             "n_tokens position coverage limit n words size").split()
    return docs.withColumns({n: F.lit("taken") for n in names})


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
