"""Approximate summary jobs over the loaded contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.loading import contact_rows
from contactmesh.jobs.sql import MOBILE_SQL, with_contacts
from contactmesh.operators import approx as A


def approx_distinct_persons(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Estimated distinct persons per role."""
    return A.approx_distinct_persons(contact_rows(spark, folder, load_ts, address=False))


def approx_update_time_quantiles(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Median and high quantiles of update time per role."""
    return A.approx_update_time_quantiles(contact_rows(spark, folder, load_ts, address=False))


def approx_top_shared_mobiles(spark: SparkSession, folder: str, k: int = 20, load_ts=None) -> DataFrame:
    """The mobile numbers on most contact rows, with their counts."""
    return A.top_shared_mobiles(contact_rows(spark, folder, load_ts, address=False), k)


def approx_parties_per_policy(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Distinct parties per contract, estimated for very large contracts."""
    return A.approx_parties_per_policy(contact_rows(spark, folder, load_ts, address=False))


# The twenty mobile numbers on most rows, ties to the smaller number.
TOP_MOBILES_SQL = with_contacts(
    f"""SELECT mobile, CAST(count(*) AS BIGINT) AS rows_estimate
FROM (SELECT {MOBILE_SQL} AS mobile FROM contacts) WHERE mobile IS NOT NULL
GROUP BY mobile ORDER BY rows_estimate DESC, mobile LIMIT 20"""
)
