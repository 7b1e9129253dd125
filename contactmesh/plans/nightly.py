"""The nightly update of a published contact folder.

The first run stores the contacts of the base tables. Each later run takes the
log rows captured since the one before, and those whose policy change was still
open then. Contacts, rejected rows, rows that wait and the record of runs are
published in one commit: a stopped run has changed nothing and is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from contactmesh.operators.checks import violated_columns
from contactmesh.operators.gates import completed_changes, filter_last_committed, join_address
from contactmesh.operators.lifecycle import BUCKET_COLUMN, buckets_for, key_bucket
from contactmesh.operators.project import contact_columns, load_timestamp
from contactmesh.operators.published import CONTACTS, live_files, publish, read_files
from contactmesh.plans.loads import contacts, party_rows, union_all
from contactmesh.plans.maintenance import merge_current
from contactmesh.schema import ADDRESS_TABLE, BASE_TABLES, CHANGE_TABLE, CONTACT_COLUMNS, CONTACT_SCHEMA, LOG_TABLES, SOURCE_COLUMNS
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)

# Parts of the folder beside the contacts.
QUARANTINE, WAITING, RUNS = "quarantine", "waiting", "runs"
WAITING_COLUMNS = {"role_type": "int"} | dict(SOURCE_COLUMNS[LOG_TABLES[0].name])
WAITING_SCHEMA = ", ".join(f"{c} {t}" for c, t in WAITING_COLUMNS.items())
QUARANTINE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTACT_SCHEMA) + ", violations array<string>"
RUNS_SCHEMA = (
    "run_no int, load_ts timestamp_ntz, key_buckets int, log_ends map<string, bigint>, "
    "rows_merged bigint, rows_quarantined bigint, rows_waiting bigint"
)


def new_log_rows(sources: Sources, ends: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """Flagged log rows captured after `ends`, and where each log ends now."""
    newest = union_all([sources(t.name).agg(F.lit(t.name).alias("name"), F.max("log_id").alias("last")) for t in LOG_TABLES])
    now = ends | {r["name"]: r["last"] for r in newest.collect() if r["last"] is not None}
    rows = []
    for t in LOG_TABLES:
        captured = party_rows(sources, t).where(F.col("log_id") <= now.get(t.name, 0))
        rows.append(captured.where(F.col("log_id") > ends[t.name]) if t.name in ends else captured)
    return filter_last_committed(union_all(rows)).where("policy_chg_id IS NOT NULL").select(*WAITING_COLUMNS), now


def run_nightly_update(sources: Sources, folder: str, load_ts: dt.datetime | str | None = None) -> Row:
    """Bring the contacts in `folder` up to date and return the record of this run.

    Rows that break the target schema go to the quarantine with the names of the
    columns at fault; they never displace a valid row. Of each (role_type, list_id)
    one row stays, as `merge_current` picks it. Only key buckets that receive
    rows are rewritten. One run at a time.
    """
    spark, ts = sources.spark, load_timestamp(load_ts)
    old_runs = live_files(spark, folder, RUNS)
    runs = sorted(read_files(spark, old_runs, RUNS_SCHEMA).collect(), key=lambda r: r["run_no"])
    old_waiting = live_files(spark, folder, WAITING)
    if not runs:
        ends: dict[str, int] = {}
        rows, waiting = contacts(sources, BASE_TABLES, ts), spark.createDataFrame([], WAITING_SCHEMA)
    else:
        fresh, ends = new_log_rows(sources, runs[-1]["log_ends"])
        done = completed_changes(sources(CHANGE_TABLE)).distinct().withColumn("done", F.lit(True))
        candidates = fresh.unionByName(read_files(spark, old_waiting, WAITING_SCHEMA))
        # Kept once, so that a change completed meanwhile can't drop a row from both sides.
        judged = candidates.join(done, "policy_chg_id", "left").checkpoint()
        waiting = judged.where("done IS NULL").select(*WAITING_COLUMNS)
        ready = join_address(judged.where("done"), sources(ADDRESS_TABLE))
        rows = ready.select(*contact_columns(F.col("role_type"), ts))

    tagged = rows.withColumn("violations", violated_columns(rows)).checkpoint()
    valid = tagged.where(F.size("violations") == 0).select(*CONTACT_COLUMNS)
    invalid = tagged.where(F.size("violations") > 0)
    merged = valid.count()
    buckets = runs[-1]["key_buckets"] if runs else buckets_for(merged // len(BASE_TABLES))
    touched = [r[0] for r in valid.select(key_bucket(buckets)).distinct().collect()]
    old = live_files(spark, folder, CONTACTS, touched)
    current = merge_current(read_files(spark, old).unionByName(valid)).withColumn(BUCKET_COLUMN, key_bucket(buckets))
    run = Row(
        run_no=len(runs) + 1, load_ts=ts, key_buckets=buckets, log_ends=ends,
        rows_merged=merged, rows_quarantined=invalid.count(), rows_waiting=waiting.count(),
    )
    parts = {
        CONTACTS: current.repartition(BUCKET_COLUMN),
        QUARANTINE: invalid,
        WAITING: waiting,
        RUNS: spark.createDataFrame([*runs, run], RUNS_SCHEMA).coalesce(1),
    }
    publish(spark, folder, parts, [*old, *old_waiting, *old_runs])
    log.info("run %d: %d rows merged, %d quarantined, %d wait", run.run_no, merged, run.rows_quarantined, run.rows_waiting)
    return run
