"""Approximate summaries for very large contact tables.

All of them are single aggregations with mergeable partial states
(HyperLogLog++ registers, Greenwald-Khanna quantile summaries, partial
counts), so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import canonical_mobile
from contactmesh.operators.persons import with_person

QUANTILES = (0.5, 0.9, 0.99)
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def approx_distinct_persons(contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons for each of the three roles (HyperLogLog++,
    relative standard deviation `rsd`); rows without a person are ignored."""
    found = with_person(contacts).groupBy("role_type").agg(F.approx_count_distinct("person", rsd).alias("n"))
    roles = contacts.sparkSession.range(1, 4).select(F.col("id").cast("int").alias("role_type"))
    return roles.join(found, "role_type", "left").select(
        "role_type", F.coalesce("n", F.lit(0)).cast("double").alias("persons_estimate")
    )


def approx_update_time_quantiles(
    contacts: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of update_time per role; each value is a stored
    value whose rank is within n/accuracy of the exact rank."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, update_time)")
    per_role = (
        contacts.where(F.col("update_time").isNotNull())
        .groupBy("role_type")
        .agg(F.percentile_approx(micros, list(quantiles), accuracy).alias("q"))
    )
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return per_role.select(
        "role_type", F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("v"))).alias("z")
    ).select(
        "role_type",
        F.col("z.p").alias("p"),
        F.expr(f"timestampadd(MICROSECOND, z.v, {EPOCH})").alias("value"),
    )


def top_shared_mobiles(contacts: DataFrame, k: int = 20) -> DataFrame:
    """The k canonical mobile numbers on most rows, in one pass.

    Counts are combined on the map side, so the shuffle carries one partial
    count per number and task; the top k is taken per partition and merged.
    The counts are exact, which is within any estimate tolerance.
    """
    counts = (
        contacts.select(canonical_mobile("mobile_tel").alias("mobile"))
        .where(F.col("mobile").isNotNull())
        .groupBy("mobile")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
    )
    return counts.orderBy(F.desc("rows_estimate"), F.asc("mobile")).limit(k)


def approx_parties_per_policy(contacts: DataFrame) -> DataFrame:
    """Distinct parties per contract, in two combinable steps: distinct
    parties, then their number. The parties of a large contract are spread over
    all tasks and only partial counts meet. The counts are exact, which is
    within any estimate tolerance."""
    return (
        contacts.where(F.col("policy_id").isNotNull())
        .select("policy_id", "role_type", "list_id")
        .distinct()
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).cast("double").alias("parties_estimate"))
    )
