"""Hot-key salting gives the same rows as the plain joins."""

from __future__ import annotations


from contactmesh.operators.skew import hot_keys, salted_join
from contactmesh.plans.loads import contacts
from contactmesh.sources.tables import Sources

from conftest import rows_of

TS = "2024-01-01 00:00:00"


def test_hot_keys_finds_the_dominant_key(spark):
    rows = [(7,)] * 400 + [(i,) for i in range(600)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k long")
    assert hot_keys(df, "k", share=0.1) == [7]
    assert hot_keys(df, "k", share=0.5) == []
    from contactmesh.operators.skew import hot_key_counts

    counts, total = hot_key_counts(df, "k", share=0.04)
    assert counts == {7: 401, None: 50} and total == 1050


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame(
        [(1, i) for i in range(300)] + [(2, 1), (3, 1), (None, 5), (None, 5), (9, 9)], "k long, v long"
    )
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k long, w string")
    for how in ("inner", "left"):
        want = left.join(right, "k", how)
        for hot in ([1], [1, None], [None]):
            got = salted_join(left, right, "k", how, hot=hot, salts=8)
            assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_load_with_salting_equals_plain_load(spark, odd):
    plain = contacts(Sources(spark, odd), load_ts=TS)
    salted = contacts(Sources(spark, odd), load_ts=TS, skew_share=0.005)
    assert rows_of(salted) == rows_of(plain)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_salt_count_follows_the_hottest_key():
    from contactmesh.operators.skew import salt_count

    assert salt_count({}, 1000, 8) == 1
    assert salt_count({1: 500}, 1000, 8) == 4
    assert salt_count({1: 10}, 1000, 8) == 2
    assert salt_count({1: 10**12}, 3 * 10**12, 10**6) == 333_334


def test_salting_turns_on_without_adaptive_skew_handling(spark, odd):
    from contactmesh.plans.loads import default_skew_share

    assert default_skew_share(spark) is None
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        assert default_skew_share(spark) == 0.01
        salted = contacts(Sources(spark, odd), load_ts=TS)
        assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
        plain = contacts(Sources(spark, odd), load_ts=TS, skew_share=0)
        assert rows_of(salted) == rows_of(plain)
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
