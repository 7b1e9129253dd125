"""Probabilistic person matching learned from the data (Fellegi-Sunter).

Persons (certificate codes) that share a mobile number, e-mail or address
form blocks. Within a block only linear numbers of pairs are compared: each
person with the block's smallest person, and each with its neighbours in two
orders. In certificate-code order, codes that differ late are adjacent. In name
order, entries for one name are adjacent wherever their codes differ; equal
names are ordered by their codes read backwards, which keeps codes that differ
early adjacent. Each order is a range-partitioned scan, so a value that very
many persons share (an agent's number) is spread over tasks. Each pair gets
binary agreement features. The match and non-match agreement probabilities
(m, u) and the match share are estimated by expectation-maximisation over the counts of
agreement patterns: one aggregation over the pairs yields at most 2^k
pattern rows, and EM runs on those counts. The pair score is the posterior
match probability, computed on the executors from the learned weights.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import canonical_mobile, strip_blanks
from contactmesh.operators.ordered import predecessor
from contactmesh.operators.persons import with_person

FEATURES = (
    "certi_close",
    "name_equal",
    "name_close",
    "shares_mobile",
    "shares_email",
    "shares_address",
)


def person_profiles(contacts: DataFrame) -> DataFrame:
    """Latest name per person (greatest update_time, then scn, then row_id)."""
    people = with_person(contacts).where(F.col("person").isNotNull())
    return people.groupBy("person").agg(
        F.max_by(F.upper(strip_blanks("name")), F.struct("update_time", "scn", "row_id")).alias("pname")
    )


def candidate_pairs(contacts: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """(a, b, kind) with a < b: persons of one block, each paired with the
    block's smallest person, with its predecessor in person order and, given
    the persons' `profiles`, with its predecessor in name order."""
    people = with_person(contacts).where(F.col("person").isNotNull())
    values = (
        people.select("person", F.lit("mobile").alias("kind"), canonical_mobile("mobile_tel").alias("value"))
        .unionByName(people.select("person", F.lit("email").alias("kind"), F.col("email").alias("value")))
        .unionByName(people.select("person", F.lit("address").alias("kind"), F.col("address_1").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    sizes = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"), F.min("person").alias("anchor"))
    blocks = values.join(sizes.where(F.col("n") >= 2), ["kind", "value"])
    block = ["kind", "value"]
    with_prev = predecessor(blocks, block, [*block, "person"], ["person"]).withColumnRenamed("prev_person", "prev")
    anchor_pairs = with_prev.where(F.col("person") != F.col("anchor")).select(
        F.col("anchor").alias("a"), F.col("person").alias("b"), "kind"
    )
    neighbour_pairs = with_prev.where(F.col("prev").isNotNull()).select(
        F.col("prev").alias("a"), F.col("person").alias("b"), "kind"
    )
    pairs = anchor_pairs.unionByName(neighbour_pairs)
    if profiles is not None:
        named = blocks.join(profiles, "person", "left").withColumn("backwards", F.reverse("person"))
        by_name = predecessor(named, block, [*block, "pname", "backwards"], ["person"]).where("has_prev")
        pairs = pairs.unionByName(
            by_name.select(
                F.least("person", "prev_person").alias("a"), F.greatest("person", "prev_person").alias("b"), "kind"
            )
        )
    return pairs.distinct()


def pair_features(contacts: DataFrame) -> DataFrame:
    """One row per candidate pair with its binary agreement features."""
    # The columns used, staged once so the load behind `contacts` runs once
    # for the blocks and the profiles.
    contacts = contacts.select(
        "certi_code", "name", "mobile_tel", "email", "address_1", "update_time", "scn", "row_id"
    ).checkpoint()
    prof = person_profiles(contacts)
    pairs = candidate_pairs(contacts, prof).groupBy("a", "b").agg(
        F.bool_or(F.col("kind") == "mobile").alias("shares_mobile"),
        F.bool_or(F.col("kind") == "email").alias("shares_email"),
        F.bool_or(F.col("kind") == "address").alias("shares_address"),
    )
    pa = prof.select(F.col("person").alias("a"), F.col("pname").alias("name_a"))
    pb = prof.select(F.col("person").alias("b"), F.col("pname").alias("name_b"))
    joined = pairs.join(pa, "a").join(pb, "b")
    return joined.select(
        F.col("a").alias("certi_code_a"),
        F.col("b").alias("certi_code_b"),
        "name_a",
        "name_b",
        (F.levenshtein("a", "b") <= 2).alias("certi_close"),
        F.coalesce(F.col("name_a") == F.col("name_b"), F.lit(False)).alias("name_equal"),
        F.coalesce(F.levenshtein("name_a", "name_b") <= 2, F.lit(False)).alias("name_close"),
        "shares_mobile",
        "shares_email",
        "shares_address",
    )


def fit_em(patterns: list[tuple[tuple[bool, ...], int]], iterations: int = 100) -> dict:
    """EM for the two-class agreement model over pattern counts."""
    k = len(FEATURES)
    lam, m, u = 0.1, [0.8] * k, [0.2] * k
    total = sum(n for _, n in patterns) or 1
    for _ in range(iterations):
        sm, su, tm = [0.0] * k, [0.0] * k, 0.0
        for gamma, n in patterns:
            pm, pu = lam, 1 - lam
            for j, g in enumerate(gamma):
                pm *= m[j] if g else 1 - m[j]
                pu *= u[j] if g else 1 - u[j]
            post = pm / (pm + pu) if pm + pu > 0 else 0.0
            tm += post * n
            for j, g in enumerate(gamma):
                if g:
                    sm[j] += post * n
                    su[j] += (1 - post) * n
        tu = total - tm
        lam = min(max(tm / total, 1e-6), 1 - 1e-6)
        m = [min(max(sm[j] / tm if tm else 0.5, 1e-4), 1 - 1e-4) for j in range(k)]
        u = [min(max(su[j] / tu if tu else 0.5, 1e-4), 1 - 1e-4) for j in range(k)]
    # Label the classes so that the match class agrees on the certificate.
    if m[0] < u[0]:
        lam, m, u = 1 - lam, u, m
    return {"lambda": lam, "m": m, "u": u}


def learned_person_match(contacts: DataFrame, iterations: int = 100) -> DataFrame:
    """Candidate person pairs with a learned match probability and weight."""
    feats = pair_features(contacts).checkpoint()
    counts = feats.groupBy(*FEATURES).count().collect()
    model = fit_em([(tuple(bool(r[f]) for f in FEATURES), r["count"]) for r in counts], iterations)
    weight = F.lit(0.0)
    for j, f in enumerate(FEATURES):
        agree = math.log(model["m"][j] / model["u"][j])
        disagree = math.log((1 - model["m"][j]) / (1 - model["u"][j]))
        weight = weight + F.when(F.col(f), F.lit(agree)).otherwise(F.lit(disagree))
    prior = math.log(model["lambda"] / (1 - model["lambda"]))
    return feats.select(
        "certi_code_a",
        "certi_code_b",
        "name_a",
        "name_b",
        *FEATURES,
        (weight / F.lit(math.log(2))).alias("match_weight"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(weight + F.lit(prior))))).alias("match_probability"),
    )
