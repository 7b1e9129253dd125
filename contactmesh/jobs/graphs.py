"""Graph jobs over the loaded contacts: person clusters and contract networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.loading import contact_rows
from contactmesh.operators import graph as G


def person_clusters(spark: SparkSession, folder: str, max_persons: int = 20, load_ts=None) -> DataFrame:
    """Persons that are probably one party: linked, transitively, by a shared
    mobile number or e-mail used by at most `max_persons` persons."""
    return G.person_clusters(contact_rows(spark, folder, load_ts, address=False), max_persons)


def policy_network_components(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Groups of contracts connected by persons who appear on several."""
    return G.policy_network_components(contact_rows(spark, folder, load_ts, address=False))
