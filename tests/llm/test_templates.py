"""Leaked benchmark questions, also re-parameterised ones. All questions are made up."""

import pytest
from tests.llm.conftest import prose

from adlens.llm import templates

QUESTION = "A farmer named Tom has 12 sheep and sells 5 sheep to Tom's brother for 30 dollars. How many of the 12 sheep does he keep?"
PLAIN = "which of these rivers flows north through the old capital before it meets the western sea near the harbour"


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, QUESTION), (2, PLAIN), (3, None), (4, ""), (5, "too short"), (6, "seven words stand here and no more")],
                                 "item_id long, text string")


def found(spark, benchmark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["exchanged"] for r in templates.contaminated(docs, benchmark).collect()}


def test_leaks_are_found_whatever_the_parameters(spark, benchmark):
    other = QUESTION.replace("Tom", "Ann").replace("12", "90").replace("5", "41").replace("dollars", "euros")
    inconsistent = QUESTION.replace("Tom has 12", "Ann has 90").replace("the 12", "the 77")
    around = prose(1, 300), prose(2, 5000)
    texts = [f"{around[0]} {QUESTION} {around[1]}", f"{around[1]} {other}", PLAIN.upper().replace(" ", "!! "), around[0], around[1], None, "",
             PLAIN[:40], f"{inconsistent}", "Well: seven words stand here and no more."]
    got = found(spark, benchmark, texts)
    assert got == {(0, 1): False, (1, 1): True, (2, 2): False, (9, 6): False}


def test_documents_without_leaks_stay(spark, benchmark, clashing, empty):
    assert templates.without_passages(clashing, benchmark).count() == clashing.count()
    leaked = clashing.limit(1).selectExpr(*(f"'{PLAIN}' as text" if c == "text" else c for c in clashing.columns))
    kept = templates.without_passages(clashing.union(leaked), benchmark)
    assert kept.columns == clashing.columns and kept.count() == clashing.count()
    assert templates.contaminated(empty, benchmark).count() == 0
    assert templates.contaminated(clashing, benchmark.limit(0)).count() == 0


def test_names_that_begin_sentences_and_copies_in_other_capitals(spark):
    apples = "Anna has 5 apples. Anna gives 2 to Tom. How many are left?"
    german = "Der Bauer bringt am Morgen Milch, Käse und Brot über die Straße zum Markt im Dorf."
    short = "Rivers carry sand towards the sea"
    benchmark = spark.createDataFrame([(1, apples), (2, german), (3, short)], "item_id long, text string")
    texts = [apples.replace("Anna", "Ben"), german.upper(), german.lower(), f"About water\n{short}", apples.lower(), prose(4, 400)]
    assert found(spark, benchmark, texts) == {(0, 1): True, (1, 2): False, (2, 2): False, (3, 3): False, (4, 1): False}


def test_passages_of_numbers_or_names_and_short_ones(spark):
    items = ["What is 12 + 7 - 3 + 9?", "1990 14 22 1991 17 25 1992 19 31 1993 20 38", "The Old Man Of Grey Harbour And His Silver Boat",
             "Solve 3x = 12"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(i, 60)} {item} {prose(i + 9, 60)}" for i, item in enumerate(items)]
    others = ["What is 11 + 8 - 2 + 6?", "1890 15 21 1891 18 24 1892 10 30 1893 21 39", "Solve 4x = 12"]
    assert found(spark, benchmark, texts + others) == {(i, i): False for i in range(len(items))}


def test_one_changed_number_spoils_only_its_windows(spark):
    passage = " ".join(f"{prose(k, 7)} 12 {prose(k + 50, 6)}" for k in range(6))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    exchanged = passage.replace("12", "90")
    texts = [passage.replace("12", "13", 1), exchanged.replace("90", "77", 1), exchanged]
    assert found(spark, benchmark, texts) == {(0, 1): False, (1, 1): True, (2, 1): True}
    run = [{"position": k, "open": True, "places": [k], "slots": ["12"], "fills": [fill]} for k, fill in enumerate(["90", "77", "90"])]
    assert templates.consistent(run) == ([0, 2], [0, 2], True)
    assert templates.consistent(run[:2]) == ([], [], False)
