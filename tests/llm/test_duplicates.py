"""Duplicates of texts, passages and vectors against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from corpora import SCHEMA, documents, sentence, words
from pyspark.sql import functions as F

from contactmesh.llm import blocks, minhash, substrings, vectors


def components(ids: list, linked) -> dict:
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[a] < label[b] and linked(a, b):
                    label[b], changed = label[a], True
    return label


def test_passages(spark):
    rows = documents()
    counts = Counter(tuple(w[i : i + 35]) for _, t, *_ in rows if (w := words(t)) for i in range(len(w) - 34))
    expected = []
    for doc, text, *_ in rows:
        held = words(text)
        stays = [True] * len(held)
        for i in range(len(held) - 34):
            if counts[tuple(held[i : i + 35])] > 1:
                stays[i : i + 35] = [False] * 35
        kept = b" ".join(w for w, s in zip(held, stays) if s)
        expected.append((doc, len(held), stays.count(False), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "kept").repartition(4)
    found = [
        (r["doc_id"], r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest())
        for r in substrings.remove_repeats(docs).collect()
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_a_phrase_of_most_documents_is_spread(spark):
    rng = random.Random(5)
    phrase = sentence(rng, 20)
    texts = [f"{sentence(rng, 30)} {phrase} {sentence(rng, 30)}" for _ in range(4000)]
    texts.append(" ".join([*texts[0].split()[10:60], "and", "more"]))  # 50 words of another text, around the phrase
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = docs.select("doc_id", F.hash("text").alias("version"), F.col("text").cast("binary").alias("text"))
    sent = substrings.travelling_windows(rows, substrings.WINDOW, substrings.MINIMISER).where("windows IS NOT NULL")
    assert sent.groupBy("bucket").count().agg(F.max("count")).first()[0] < 2500
    cut = substrings.remove_repeats(docs).where("n_removed > 0").collect()
    assert {(r["doc_id"], r["n_removed"]) for r in cut} == {(0, 50), (4000, 50)}


def test_near_duplicate_documents(spark, monkeypatch):
    for name in ("LIST_BLOCK", "GROUP_BLOCK"):
        monkeypatch.setattr(minhash, name, 3)  # so that groups are cut into blocks
    rows = documents(count=90)
    sets = {}
    for doc, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    label = components(ids, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and len(set(label.values())) < len(ids) - 20
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), label[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == label[r["doc_id"]])
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_with_half_their_text_in_common_are_no_candidates(spark):
    """Made-up pages around one long passage, and a few real copies."""
    rng = random.Random(8)
    passage = sentence(rng, 120)
    texts = [f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}" for _ in range(400)]
    texts += [t.replace(" a", " changed", 2) for t in texts[:5]]
    rows = minhash.sketches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups = minhash.candidate_groups(rows.withColumnRenamed("doc_id", "node").select("node", "signature", "fine"))
    assert {r["node"] for r in groups.collect()} == {*range(5), *range(400, 405)}


def test_fine_signatures_keep_pairs_at_the_threshold():
    rng = np.random.default_rng(4)
    for size in (1, 4, 8, 40, 200, 3000):
        shared = -(-size * 6 // 7)  # 6 in 8 of both sets together
        sets = []
        for _ in range(150):
            pool = rng.integers(0, 1 << 63, 2 * size - shared, np.uint64) * np.uint64(2)
            sets += [np.sort(pool[:size]), np.sort(pool[size - shared :])]
        packed = minhash.fine_signatures(sets)
        fine = np.concatenate([packed >> 4, packed & 15], axis=1)
        pairs = np.arange(0, 300, 2)
        assert all(minhash.alike(fine, pairs[i : i + 1], pairs[i : i + 1] + 1).all() for i in range(150))


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_BLOCK", 8)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    made = [centres[i % 40] + rng.normal(size=16) * (0.1 if i % 3 else 0.3) for i in range(200)]
    made += [made[0]] * 5
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(None, made[0].tolist())]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack(made) / np.linalg.norm(made, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = components(list(range(len(made))), lambda a, b: near[a, b])
    true = near.sum() - len(made)
    links = sum(found[i]["n_links"] for i in range(len(made)))
    assert 0.9 * true <= links <= true
    assert all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(made)))
    assert sum(found[i]["component_id"] == label[i] for i in range(len(made))) >= 0.95 * len(made)
    for i in (*range(1000, 1007), None):
        assert found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"]
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vectors.near_vectors(nothing).collect()[0]["kept"]


def test_vectors_of_every_length_are_compared(spark):
    long, short = [0.1 * i for i in range(1, 9)], [1.0, 2.0, 3.0]
    rows = [(i, long) for i in range(5)] + [(10, short), (11, [2.0, 4.0, 6.1]), (12, [-1.0, 2.0, 3.0]), (13, [1.0, None, 2.0, 3.0])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        **{i: (4, 0) for i in range(5)}, 10: (1, 10), 11: (1, 10), 12: (0, 12), 13: (0, 13)
    }


def test_stars_follow_chains():
    rng = random.Random(1)
    for _ in range(30):
        n = rng.randint(1, 12)
        linked = np.zeros((n, n), bool)
        for _ in range(rng.randint(0, n)):
            a, b = rng.randrange(n), rng.randrange(n)
            linked[a, b] = linked[b, a] = True
        label = components(list(range(n)), lambda a, b: linked[a, b])
        assert blocks.stars(n, lambda a, b: linked[np.ix_(a, b)]).tolist() == [label[i] for i in range(n)]
