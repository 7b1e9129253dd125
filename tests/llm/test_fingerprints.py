from __future__ import annotations

import os

from corpora import SCHEMA, documents, sentence
from hypothesis import given
from hypothesis import strategies as st

from contactmesh.llm.fingerprints import PrefixHashes, common_start, fingerprint_of, likeness, likeness_of, with_fingerprint


@given(st.text("ab😀", max_size=30), st.text("ab😀", max_size=30), st.data())
def test_common_extension_and_spans(a, b, data):
    i, j = data.draw(st.integers(0, len(a))), data.draw(st.integers(0, len(b)))
    expected = len(os.path.commonprefix([a[i:], b[j:]]))
    x, y = PrefixHashes(a), PrefixHashes(b)
    assert x.common_extension(i, y, j) == expected
    assert x.span(i, expected) == y.span(j, expected)


def test_likeness_follows_common_text():
    import random

    rng = random.Random(4)
    a, b = sentence(rng, 600), sentence(rng, 600)
    half = a[: len(a) // 2] + b[: len(a) // 2]
    assert likeness_of(fingerprint_of(a), fingerprint_of(a)) == 1
    assert 0.3 < likeness_of(fingerprint_of(a), fingerprint_of(half)) < 0.7
    assert likeness_of(fingerprint_of(a), fingerprint_of(b)) < 0.05
    assert fingerprint_of(None) == fingerprint_of("") and likeness_of(fingerprint_of(""), fingerprint_of("a")) == 0


def test_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    made = with_fingerprint(with_fingerprint(docs), "lang", "of_lang")
    rows = made.select("*", likeness("fingerprint", "fingerprint").alias("same"), common_start("text", "text").alias("start")).collect()
    assert len(rows) == docs.count()
    by_text = {}
    for r in rows:
        assert r["same"] == 1 and r["start"] == len(r["text"] or "")
        assert by_text.setdefault(r["text"] or "", r["fingerprint"]) == r["fingerprint"]
    assert len(set(by_text.values())) == len(by_text)
