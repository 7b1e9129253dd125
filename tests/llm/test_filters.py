"""The filter audit against counting documents one order at a time."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from corpora import SCHEMA, documents, sentence

from contactmesh.llm.filters import FILTERS, audit_filters


def failed(doc, text, smallest) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc is not None and smallest.get(text, doc) < doc,
    }
    return {letter for letter, fails in rules.items() if fails}


def test_every_step_of_every_order(spark):
    rng = __import__("random").Random(4)
    extra = [(500 + i, t, None, rng.choice(["src1", "", None]), 1) for i, t in enumerate(["A & B " * 40, sentence(rng, 80).upper(), sentence(rng, 70) + " #"])]
    rows = [*documents(), *extra]
    marks = {doc: (rng.choice([0, 1, None]), rng.choice([0, 1])) for doc, *_ in rows[::2] if doc is not None}
    labels = spark.createDataFrame([*((d, *m) for d, m in marks.items()), (3, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    smallest: dict = {}
    for doc, text, *_ in rows:
        if doc is not None:
            smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    docs = [(source or "", failed(doc, text or "", smallest), marks.get(doc, (0, 0))) for doc, text, _, source, _ in rows]
    expected, share = {}, Counter()
    for order in map("".join, permutations(FILTERS)):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                redundant = sum(letter in d[1] and bool(d[1] & set(order[: step - 1])) for d in everyone)
                alone = sum(d[1] == {letter} for d in everyone)
                lost = sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)
                expected[part, order, step] = (len(left), len(gone), redundant, alone, *lost)
                share[part, letter] += len(gone)
    assert got == {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
