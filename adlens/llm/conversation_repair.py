"""Faults of conversations, and the cheapest edits that make them alternate again.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system
message, then user and assistant in turn. Keeping a message costs 0, giving it
another role 2, deleting it 3, inserting an empty one 2. Blank and repeated
messages must go; one whose text breaks off costs 1 more if it stays.

The cheapest edits are found backwards over a conversation's messages, with one
cost for each state that a repaired conversation can be in. Only every
sqrt(n)-th vector of costs is stored. Walking forward, the vectors between two
of them are computed again, and the first letter in ASCII order that stays
cheapest is taken.

Messages pass through sorted partitions one at a time: of a conversation only
one byte for each message and its letters of edits are held. Order within a
conversation is by turn, null turns first; messages of the same turn are
ordered by a digest, so that copies are neighbours. A null role or text counts
as empty, and an empty role as none of the three. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLANKS = " \t\n\x0b\x0c\r"
#: States of a repaired conversation, by its last role: none yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted message or one that got a new role.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What a message may be kept as, by state before it.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NEVER = 1 << 60
REROLE, DELETE, INSERT = 2, 3, 2

#: A message is one letter: its role's initial, a capital if the text breaks off; "-" if it must go; "?" or "!" for other roles.
MUST_GO, OTHER, OTHER_CUT = "-", "?", "!"


def with_inserts(costs: list[int]) -> list[int]:
    """Costs when messages may also be inserted before going on."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


#: Nothing and an assistant's answer are sound ends.
AT_END = with_inserts([0, NEVER, NEVER, 0])


def edits(message: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Possible edits at a message in ASCII order: letter, cost, state after it. An insert leaves the message for later."""
    cut = message.isupper() or message == OTHER_CUT
    yield "D", DELETE, state
    yield "I", INSERT, FOLLOWING[state]
    if message != MUST_GO:
        if message.lower() in KEPT[state]:
            yield "K", cut, KEPT[state][message.lower()]
        yield "R", REROLE + cut, FOLLOWING[state]


EDITS = {m: [list(edits(m, state)) for state in range(4)] for m in [*"suaSUA", MUST_GO, OTHER, OTHER_CUT]}


def costs_before(message: str, after: list[int]) -> list[int]:
    """Least cost from before a message, by state, given those from after it."""
    return with_inserts([min(cost + after[then] for letter, cost, then in EDITS[message][state] if letter != "I")
                         for state in range(4)])


def cheapest_edits(messages: str) -> tuple[int, str]:
    """Cost and letters (D, I, K, R) of the ASCII-least cheapest edits of a conversation."""
    width = isqrt(len(messages)) + 1
    costs, checkpoints = AT_END, []
    for at in range(len(messages) - 1, -1, -1):
        if (at + 1) % width == 0:
            checkpoints.append(costs)
        costs = costs_before(messages[at], costs)
    state, letters = NOTHING, []
    for first in range(0, len(messages), width):
        block = messages[first:first + width]
        vectors = [checkpoints.pop() if len(block) == width else AT_END]
        for message in reversed(block):
            vectors.append(costs_before(message, vectors[-1]))
        for message in block:
            here, letter = vectors.pop(), "I"
            while letter == "I":
                letter, state = next((letter, then) for letter, cost, then in EDITS[message][state]
                                     if here[state] == cost + (here if letter == "I" else vectors[-1])[then])
                letters.append(letter)
    while AT_END[state]:
        letters.append("I")
        state = FOLLOWING[state]
    return costs[NOTHING], "".join(letters)


def marked(messages: DataFrame) -> DataFrame:
    """Messages with what their faults are judged by; other columns are dropped."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    last = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    return messages.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.substring(role, 1, 1).alias("initial"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"))


AUDIT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def audits(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and cost and letters of its cheapest edits.

    A message's first fault counts: ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (ends without ``.``, ``!`` or ``?``). ``gaps`` are turn
    numbers missing between the first and the last, ``illegal`` neighbours whose
    roles may not follow each other.
    """
    marks = marked(messages).drop("role", "text")
    seen = marks.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min(F.struct("turn")).alias("_first"))
    # Both sides can be split where one text makes up most of a conversation.
    known = marks.join(seen, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")))
    rows = known.select("conv_id", "turn", "digest", "initial", "blank", "cut",
                        F.col("turn").eqNullSafe(F.col("_first.turn")).alias("first"))

    def judged(conversation: object, messages: Iterator[tuple]) -> Iterator[tuple]:
        blank = duplicate = truncated = illegal = turns = 0
        before = lowest = highest = None
        letters = bytearray()
        for turn, digest, initial, is_blank, cut, first in messages:
            repeated = not first or (before is not None and before[:2] == (turn, digest))
            blank += is_blank
            duplicate += repeated and not is_blank
            truncated += cut and not repeated and not is_blank
            illegal += before is not None and before[2] + initial not in ("su", "ua", "au")
            if turn is not None and turn != highest:
                lowest, highest, turns = turn if lowest is None else lowest, turn, turns + 1
            before = turn, digest, initial
            kind = (OTHER_CUT if cut else OTHER) if initial not in ("s", "u", "a") else initial.upper() if cut else initial
            letters += (MUST_GO if is_blank or repeated else kind).encode()
        cost, audit = cheapest_edits(letters.decode())
        yield conversation, highest - lowest + 1 - turns if turns else 0, blank, duplicate, truncated, illegal, cost, audit

    return by_conversation(rows, ["turn", "digest"], judged, AUDIT)


def repaired(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages after the edits of ``audits``: conv_id, place from 0, role, text and the edit (I, K or R).

    Rows of a conversation follow each other in order, for :func:`digests`.
    """
    rows = marked(messages).select("conv_id", F.lit(True).alias("message"), "turn", "digest", "role", "text")
    letters = audits.select("conv_id", F.lit(False), F.lit(None), F.lit(None), F.lit(None), "audit")

    def edited(conversation: object, messages: Iterator[tuple]) -> Iterator[tuple]:
        place, state = 0, NOTHING
        for letter in next(messages)[-1]:
            role, text = "", ""
            if letter != "I":
                *_, role, text = next(messages)
            if letter == "D":
                continue
            if letter == "K":
                state = KEPT[state][role[:1]]
            else:
                state = FOLLOWING[state]
                role = ROLES[state]
            yield conversation, place, role, text, letter
            place += 1

    return by_conversation(rows.union(letters), ["message", "turn", "digest"], edited, "place bigint, role string, text string, edit string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text``, joined by line feeds; none for an empty conversation."""
    def digest(conversation: object, messages: Iterator[tuple]) -> Iterator[tuple]:
        found = sha256()
        for place, role, text, _ in messages:
            found.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        yield conversation, found.hexdigest()

    return in_order(repaired, digest, "repaired_sha256 string")


def by_conversation(rows: DataFrame, order: list[str], make: Callable, columns: str) -> DataFrame:
    """What ``make(conv_id, rows)`` yields for every conversation, whose rows it gets one by one in ``order``."""
    return in_order(rows.repartition("conv_id").sortWithinPartitions("conv_id", *order), make, columns)


def in_order(rows: DataFrame, make: Callable, columns: str) -> DataFrame:
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = (row for conversation, own in groupby(messages, key=itemgetter(0))
                 for row in make(conversation, (r[1:] for r in own)))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.mapInArrow(made, schema)
