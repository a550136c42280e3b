"""Cheapest edits against a search over all of them; repaired texts of made-up conversations."""

import heapq
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adlens.llm.conversation_repair import audits, cheapest_edits, digests, repaired

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(messages: str) -> tuple[int, str]:
    """Least (cost, letters) over every way to edit the messages."""
    todo = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(todo)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        ways = [(2, "I", 0, role) for role in "ua"]
        if at < len(messages):
            cut = messages[at].isupper() or messages[at] == "!"
            ways.append((3, "D", 1, ""))
            if messages[at] != "-":
                ways += [(cut, "K", 1, messages[at].lower()), *((2 + cut, "R", 1, role) for role in "ua")]
        for more, letter, step, role in ways:
            if re.fullmatch("s|s?(ua)*u?", roles + role):
                heapq.heappush(todo, (cost + more, letters + letter, at + step, roles + role))


def test_edits_are_the_cheapest_and_first():
    rnd = random.Random(1)
    for _ in range(400):
        messages = "".join(rnd.choices("suaSUA-?!uaua", k=rnd.randint(0, 6)))
        assert cheapest_edits(messages) == searched(messages), messages


@pytest.fixture(scope="module")
def chats(spark):
    # These turns are made up for the test.
    return spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 2, "assistant", "and then"), (2, 5, "assistant", "Two."),
        (3, None, None, None), (4, 0, "tool", "Result 7."), (None, 0, "user", "No id."),
        *((5, i, "ua"[i % 2] + "x", f"Turn {i % 9}.") for i in range(300))], SCHEMA).withColumn("place", F.lit("taken")).repartition(3)


def test_faults_and_edits(chats):
    found = {r["conv_id"]: tuple(r)[1:] for r in audits(chats).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (3, 0, 1, 1, 2, 6, "KDDK")
    assert found[3] == (0, 1, 0, 0, 0, 3, "D")
    assert found[4] == (0, 0, 0, 0, 0, 3, "D")
    assert found[None] == (0, 0, 0, 0, 0, 2, "KI")
    assert found[5][:2] == (0, 0) and found[5][2] == 282


def test_repaired_messages_and_digests(chats):
    rows = repaired(chats, audits(chats))
    assert [(r["role"], r["text"], r["edit"]) for r in sorted(rows.where("conv_id = 2").collect(), key=lambda r: r["place"])] == [
        ("user", "One.", "K"), ("assistant", "Two.", "K")]
    assert [(r["role"], r["text"], r["edit"]) for r in sorted(rows.where("conv_id is null").collect(), key=lambda r: r["place"])] == [
        ("user", "No id.", "K"), ("assistant", "", "I")]
    found = {r["conv_id"]: r["repaired_sha256"] for r in digests(rows).collect()}
    assert found[2] == sha256(b"user:One.\nassistant:Two.").hexdigest()
    assert found.keys() == {1, 2, 5, None}


def test_no_messages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audits(none).count() == 0 and digests(repaired(none, audits(none))).count() == 0
