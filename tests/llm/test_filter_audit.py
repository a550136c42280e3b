"""Figures of the filters against a plain run of every order."""

import re
from collections import Counter
from itertools import permutations

import pytest
from tests.llm.conftest import ODD, prose

from adlens.llm.filter_audit import audit

LABELS = "doc_id long, quality int, toxic int"


def replayed(rows: list[tuple], labels: dict) -> dict:
    """Runs the filters one after another over (doc_id, text, lang), in every order."""
    failed, found = [], {}
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        failed.append({f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""), "D": re.search("[#$%&*|]", text or ""),
            "E": any((other or "") == (text or "") and i is not None and (doc_id is None or i < doc_id) for i, other, _ in rows)}.items() if bad})
    for part in {lang or "" for *_, lang in rows}:
        own = [(doc_id, f) for (doc_id, _, lang), f in zip(rows, failed) if (lang or "") == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                redundant = sum(name in f for _, f in own) - len(gone)
                left = [r for r in left if name not in r[1]]
                removed_by[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(f == {name} for _, f in own),
                    *(sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)), name]
        for key, row in found.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return found


@pytest.mark.parametrize("cells", [1 << 26, 1 << 17])
def test_figures_equal_a_plain_run(spark, monkeypatch, cells):
    monkeypatch.setattr("adlens.llm.filter_audit.CELLS", cells)
    texts = [t for _, t in ODD] + [prose(i % 30, 150 + 5 * i) for i in range(40)] + [
        prose(3, 250)] * 9 + ["THE " * 250, prose(5, 300) + " 5 %", prose(6, 300) + " #", "a b " * 300]
    rows = [(i if i else None, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)] + [(3, prose(3, 250), "en")]
    labels = {i: (i % 2, i % 3 == 0) for i in range(1, 70, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'taken' hash", "'taken' part", "'taken' failed")
    known = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()] + [(500, None, None)], LABELS)
    found = {tuple(r)[:3]: list(r)[3:] for r in audit(docs.repartition(3), known).collect()}
    assert found == replayed(rows, labels)


def test_no_documents(spark, empty):
    assert audit(empty, spark.createDataFrame([], LABELS)).count() == 0
