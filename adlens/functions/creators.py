"""Creator tags found in ad-set names.

The roster is an ordered list of (token, creator) pairs; several tokens may
name one creator (aliases). A token matches when the upper-cased name
contains the upper-cased token: no word boundary and no accent folding.
Tags follow roster order, aliases collapse first, and at most two are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def roster_pairs(roster: DataFrame) -> list[tuple[str, str]]:
    """(token, creator) pairs in roster order, read from a roster table.

    The roster is configuration that people maintain by hand: it does not grow with the reports.
    """
    rows = roster.select("roster_pos", "token", "creator").orderBy("roster_pos").collect()
    return [(r["token"], r["creator"]) for r in rows]


def creator_list(name, pairs: list[tuple[str, str]]) -> Column:
    """Distinct creators matched in ``name``, in roster order (all of them)."""
    name = F.col(name) if isinstance(name, str) else name
    upper = F.upper(name)
    if not pairs:
        return F.array().cast("array<string>")
    hits = [F.when(upper.contains(F.upper(F.lit(tok))), F.lit(who)) for tok, who in pairs]
    return F.array_distinct(F.array_compact(F.array(*hits)))


def creator_columns(name, pairs: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(creator_1, creator_2): the first two distinct creators in roster order."""
    found = creator_list(name, pairs)
    return F.get(found, 0), F.get(found, 1)


def with_creators(df: DataFrame, name: str, pairs: list[tuple[str, str]],
                  out: tuple[str, str] = ("creator_1", "creator_2")) -> DataFrame:
    """Add the two creator tags as CASE cascades over one upper-cased name.

    creator_1 is the creator of the first matching token in roster order;
    creator_2 the creator of the first later match naming someone else.
    Plain CASE / contains expressions compile to generated code, and the
    upper-cased name is computed once per row.
    """
    up = "_adlens_upper_name"
    staged = df.withColumn(up, F.upper(F.col(name)))
    if not pairs:
        return staged.withColumns({out[0]: F.lit(None).cast("string"),
                                   out[1]: F.lit(None).cast("string")}).drop(up)
    hits = [(F.col(up).contains(F.upper(F.lit(tok))), who) for tok, who in pairs]
    first = F.when(hits[0][0], F.lit(hits[0][1]))
    for hit, who in hits[1:]:
        first = first.when(hit, F.lit(who))
    staged = staged.withColumn(out[0], first)
    second = None
    for hit, who in hits:
        cond = hit & (F.col(out[0]) != F.lit(who))
        second = F.when(cond, F.lit(who)) if second is None else second.when(cond, F.lit(who))
    return staged.withColumn(out[1], second).drop(up)
