"""Learned matching and anomaly flags, checked on planted held-out cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from contactmesh.jobs import learned as J
from contactmesh.jobs.loading import contact_rows
from contactmesh.operators.anomaly import learned_contact_anomaly, value_shape
from contactmesh.operators.matching import fit_em, learned_person_match


def test_shapes(spark):
    df = spark.createDataFrame([("0912-345-678",), ("Tom@mail.example",), ("王小明",), ("A1 b",)], "v string")
    got = [r[0] for r in df.select(value_shape(F.col("v"))).collect()]
    assert got == ["9+-9+-9+", "Aa+@a+.a+", "C+", "A9_a"]


def test_em_separates_agreeing_patterns():
    patterns = [((True,) * 6, 50), ((False, False, False, True, False, False), 900), ((True, True, True, True, False, False), 40)]
    model = fit_em(patterns)
    assert all(mj > uj for mj, uj in zip(model["m"][:3], model["u"][:3]))


def test_planted_duplicates_score_high(spark, sf001):
    rows = contact_rows(spark, sf001)
    # Made-up duplicates for the test: copies of real rows whose certificate
    # code has one character changed, as a keying typo would.
    sample = rows.where(F.col("certi_code").isNotNull() & F.col("mobile_tel").isNotNull()).orderBy("row_id").limit(40)
    planted = sample.withColumn("certi_code", F.concat(F.col("certi_code"), F.lit("X")))
    out = learned_person_match(rows.unionByName(planted))
    hits = out.where(F.col("certi_code_b") == F.concat(F.col("certi_code_a"), F.lit("X")))
    assert hits.count() >= 30
    planted_p = [r[0] for r in hits.select("match_probability").collect()]
    others = [r[0] for r in out.join(hits, ["certi_code_a", "certi_code_b"], "left_anti").select("match_probability").collect()]
    others.sort()
    median = others[len(others) // 2] if others else 0.0
    assert sum(p > median for p in planted_p) >= 0.9 * len(planted_p)
    assert all(0.0 <= p <= 1.0 for p in planted_p + others)


def test_pairs_are_unique_and_ordered(spark, odd):
    out = J.learned_person_match(spark, odd)
    assert out.where(F.col("certi_code_a") >= F.col("certi_code_b")).count() == 0
    assert out.count() == out.select("certi_code_a", "certi_code_b").distinct().count()


def test_planted_anomalies_are_flagged(spark, sf001):
    rows = contact_rows(spark, sf001)
    # Made-up malformed values for the test.
    bad = rows.orderBy("row_id").limit(3).withColumn("mobile_tel", F.lit("call me!!")).withColumn(
        "row_id", F.concat(F.lit("Z"), F.col("row_id"))
    )
    out = learned_contact_anomaly(rows.unionByName(bad))
    flagged = {r.row_id for r in out.where("column_name = 'mobile_tel'").collect()}
    assert {r.row_id for r in bad.collect()} <= flagged
    total = rows.count()
    assert out.count() < 0.05 * total * 5


def test_pairs_in_a_value_shared_by_very_many(spark):
    from contactmesh.operators.matching import candidate_pairs

    # Made-up persons who share one number; two codes differ by a typo.
    rows = [(f"A{i:06d}", "0912345678", None, None) for i in range(0, 5000, 5)] + [("A000501", "0912345678", None, None)]
    people = spark.createDataFrame(rows, "certi_code string, mobile_tel string, email string, address_1 string")
    pairs = {(r.a, r.b) for r in candidate_pairs(people).collect()}
    assert ("A000500", "A000501") in pairs and len(pairs) < 2 * len(rows)


def test_a_code_that_differs_in_its_first_character(spark):
    from contactmesh.operators.matching import pair_features

    # Made-up persons who share one number, four to a name; one is entered twice
    # with a typo in the first character of the code.
    people = [(f"{'ABCDEFGH'[i % 8]}{i * 7919 % 1000003:06d}", f"name {i // 4:03d}") for i in range(1000)]
    code, name = people[500]
    typo = "Z" + code[1:]
    rows = [(c, n, "0912345678", None, None, None, i, str(i)) for i, (c, n) in enumerate([*people, (typo, name)])]
    schema = "certi_code string, name string, mobile_tel string, email string, address_1 string, update_time timestamp_ntz, scn long, row_id string"
    pairs = {(r.certi_code_a, r.certi_code_b) for r in pair_features(spark.createDataFrame(rows, schema)).collect()}
    assert (code, typo) in pairs and len(pairs) < 3 * len(rows)
