"""Jobs whose rules are learned from the loaded contacts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.loading import contact_rows
from contactmesh.operators.anomaly import learned_contact_anomaly as anomalies
from contactmesh.operators.matching import learned_person_match as matches


def learned_person_match(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Scored pairs of persons that may be one party despite differing codes."""
    return matches(contact_rows(spark, folder, load_ts))


def learned_contact_anomaly(spark: SparkSession, folder: str, min_share: float = 0.001, load_ts=None) -> DataFrame:
    """Contact values whose shape is rare for their field, for review."""
    return anomalies(contact_rows(spark, folder, load_ts), min_share)
