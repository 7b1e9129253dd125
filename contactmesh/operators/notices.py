"""Contact details that a completed policy change may have replaced.

A notice about a change should also reach the number and address that were known
before it. Changes and versions of the policy holders are put in one order of
time, and each change takes over what stands before it. No change is joined with
all versions of its contract, so a group contract with very many changes costs
as much as its rows and results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import empty_to_null, normalize_email, trim_address
from contactmesh.operators.gates import completed_changes
from contactmesh.operators.ordered import carry_forward, predecessor
from contactmesh.schema import COMPLETED_CHANGE_STATUS

PARTY = ("policy_id", "list_id")
#: Versions of one time: base rows, then log rows; a change comes after both.
BASE_ROW, LOG_ROW, CHANGE = 0, 1, 2
TIMELINE = (*PARTY, "time", "kind", "log_id", "src_rowid")


def holder_versions(holders: DataFrame, logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of policy holders with the change that brought them: all base
    rows, and each log row of a completed change once, whatever its flag."""
    done = logs.join(completed_changes(changes), "policy_chg_id", "left_semi").dropDuplicates(["log_id"])
    base = holders.withColumns({"policy_chg_id": F.lit(None).cast("long"), "log_id": F.lit(None).cast("long")})

    def versions(rows: DataFrame, kind: int) -> DataFrame:
        known = F.struct("policy_chg_id", "name", "mobile_tel", "email", "address_id")
        time = F.col("update_time").cast("timestamp_ntz")
        placed = rows.where("policy_id IS NOT NULL AND list_id IS NOT NULL AND update_time IS NOT NULL")
        return placed.select(*PARTY, time.alias("time"), F.lit(kind).alias("kind"), "log_id", "src_rowid", known.alias("version"))

    return versions(base, BASE_ROW).unionByName(versions(done, LOG_ROW))


def contacts_before_changes(changes: DataFrame, holders: DataFrame, logs: DataFrame, addresses: DataFrame) -> DataFrame:
    """For each completed policy change with a finish time, the contact details
    of each policy holder from before it: one row per change and holder.

    The latest version at or before the finish time holds, leaving out the log
    rows of that very change. A change without any such version gives one row
    with NULL contact columns.
    """
    finished = changes.where((F.col("policy_chg_status") == COMPLETED_CHANGE_STATUS) & F.col("finish_time").isNotNull()).select(
        "policy_chg_id", "policy_id", F.col("finish_time").cast("timestamp_ntz").alias("finish_time")
    )
    versions = predecessor(holder_versions(holders, logs, changes), PARTY, TIMELINE, ["version"])
    # What holds when the rows of a version's own change are left out; it stays
    # the same over neighbouring versions that one change has brought.
    own = F.col("has_prev") & F.col("prev_version.policy_chg_id").eqNullSafe(F.col("version.policy_chg_id"))
    versions = versions.withColumn("other", F.when(~own, F.struct(F.col("prev_version").alias("version"))))
    known_since = versions.groupBy(*PARTY).agg(F.min("time").alias("since"))
    asked = finished.join(known_since, "policy_id").where("since <= finish_time").select(
        *PARTY, F.col("finish_time").alias("time"), F.lit(CHANGE).alias("kind"), F.col("policy_chg_id").alias("change_id")
    )
    line = versions.select(*TIMELINE, "version", "other").unionByName(asked, allowMissingColumns=True)
    answered = carry_forward(line, PARTY, TIMELINE, ["version", "other"]).where(F.col("kind") == CHANGE)
    is_own = F.col("last_version.policy_chg_id").eqNullSafe(F.col("change_id"))
    held = F.when(is_own, F.col("last_other.version")).otherwise(F.col("last_version"))
    found = answered.select("change_id", "list_id", held.alias("held")).where("held IS NOT NULL").select("change_id", "list_id", "held.*")
    found = found.drop("policy_chg_id").join(addresses.select("address_id", "address_1"), "address_id", "left")
    contacts = found.select(
        F.col("change_id").alias("policy_chg_id"),
        "list_id",
        empty_to_null("name").alias("name"),
        empty_to_null("mobile_tel").alias("mobile_tel"),
        normalize_email("email").alias("email"),
        trim_address("address_1").alias("address_1"),
    )
    return finished.join(contacts, "policy_chg_id", "left").select(
        "policy_chg_id", "policy_id", "finish_time", "list_id", "name", "mobile_tel", "email", "address_1"
    )
