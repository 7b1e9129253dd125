from __future__ import annotations

import pytest
from corpora import SCHEMA, documents, words

from contactmesh.llm.mixing import mix_sources, plan_mix, source_targets


def shared_out(sizes: list[int], weights: tuple, volume: float, most: float) -> list[float]:
    """Targets by sharing the excess out again and again."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), volume * sum(sizes)
    while free:
        level = left / sum(weight[i] for i in free)
        over = {i for i in free if weight[i] * level > most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else weight[i] * level
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


@pytest.mark.parametrize("sizes", [[10, 20, 30], [1000, 1, 1, 1], [5, 0, 700, 80, 80, 9], [7], [0, 0]])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = [(f"s{i}" if i else "a", n) for i, n in enumerate(sizes)]
    found = source_targets(spark.createDataFrame(rows, "source string, source_size long")).orderBy("source").collect()
    assert [r["target"] for r in found] == pytest.approx(shared_out(sizes, (5, 2, 1), 1.5, 2))


def test_documents_are_taken_at_their_rate(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    plan = plan_mix(docs).collect()
    assert len(plan) == docs.count()
    for r in plan:
        assert r["size"] == len(words(r["text"]))
        rate = r["target"] / r["source_size"] if r["source_size"] else 0
        assert int(rate) <= r["copies"] <= min(2, int(rate) + 1)
    assert sorted(plan, key=str) == sorted(plan_mix(docs).collect(), key=str)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s", "x", 5)], "doc_id long, text string, source string, size string, target int")
    assert plan_mix(docs).first()["size"] == 2
    assert mix_sources(docs).columns == docs.columns
    assert {tuple(r) for r in mix_sources(docs).collect()} == {(1, "a b", "s", "x", 5)}
    assert mix_sources(docs.limit(0)).count() == 0


def test_many_documents_come_near_the_target(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', int(id % 50) + 1) AS text", "concat('s', id % 3) AS source")
    rows = plan_mix(docs).groupBy("source").agg({"target": "max"}).collect()
    taken = {r["source"]: 0 for r in rows}
    for r in plan_mix(docs).select("source", "size", "copies").collect():
        taken[r["source"]] += r["size"] * r["copies"]
    for r in rows:
        assert taken[r["source"]] == pytest.approx(r["max(target)"], rel=0.05)
