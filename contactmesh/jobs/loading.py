"""Load jobs: build contact rows from the party tables and append them to a
contact table, reporting how many rows each load appended."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contactmesh.operators.checks import check_primary_key, check_schema, enforce_schema
from contactmesh.operators.lifecycle import (
    DEFAULT_CONTACT_TABLE,
    as_stored,
    ensure_table,
    read_contacts,
)
from contactmesh.plans.loads import contacts
from contactmesh.schema import CONTACT_COLUMNS, PARTY_TABLES, PartyTable, party_table
from contactmesh.session import job_load_ts, run_database, run_folder
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)


def fresh_contact_table(
    spark: SparkSession, purpose: str, key_buckets: int | None = None, batches: bool = False
) -> str:
    """Create an empty contact table in a new database in the shared folder."""
    table = f"{run_database(spark, purpose)}.{DEFAULT_CONTACT_TABLE}"
    ensure_table(spark, table, key_buckets, batches)
    return table


def append_loads(
    sources: Sources,
    table: str,
    tables: tuple[PartyTable, ...] | list[PartyTable],
    load_ts: dt.datetime,
    keep_time: bool = False,
    enforce: bool = False,
) -> dict[str, int]:
    """Append the loads of `tables` to `table` in one write job.

    Returns rows appended per source table, counted by an observation on the
    written rows, so the plan runs once. With `enforce`, a row breaking the
    target schema fails the write job, so nothing of it is committed.
    """
    rows = contacts(sources, tables, load_ts, keep_time, lineage=True)
    if enforce:
        rows = enforce_schema(rows)
    observation = Observation("rows_per_table")
    observed = rows.observe(
        observation,
        *[
            F.sum(F.when(F.col("table_name") == t.name, 1).otherwise(0))
            .cast("long")
            .alias(t.name)
            for t in tables
        ],
    )
    as_stored(observed, table).write.insertInto(table)
    counts = {k: int(v or 0) for k, v in observation.get.items()}
    for name, n in counts.items():
        log.info("appended %d contact rows from %s to %s", n, name, table)
    return counts


def load_one_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    load_ts: dt.datetime | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append the load of one party table to a contact table and return the
    rows the table holds afterwards (a fresh table unless `target` is given)."""
    spec = party_table(table_name)
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, spec.name)
    append_loads(Sources(spark, folder), table, [spec], ts)
    return read_contacts(spark, table)


def load_policy_holder(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Role 1 contacts from policy holders whose contract is in force."""
    return load_one_table(spark, folder, "t_policy_holder", load_ts)


def load_insured_list(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Role 2 contacts from insured parties whose contract is in force."""
    return load_one_table(spark, folder, "t_insured_list", load_ts)


def load_contract_bene(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Role 3 contacts from beneficiaries whose contract is in force."""
    return load_one_table(spark, folder, "t_contract_bene", load_ts)


def load_policy_holder_log(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Role 1 contacts from last-committed versions of completed changes."""
    return load_one_table(spark, folder, "t_policy_holder_log", load_ts)


def load_insured_list_log(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Role 2 contacts from last-committed versions of completed changes."""
    return load_one_table(spark, folder, "t_insured_list_log", load_ts)


def load_contract_bene_log(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Role 3 contacts from last-committed versions of completed changes."""
    return load_one_table(spark, folder, "t_contract_bene_log", load_ts)


def load_all_contacts(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    target: str | None = None,
    report_keys: bool = True,
) -> DataFrame:
    """Fill the contact table from all six party tables in one write job.

    Creates the table when missing, appends the union of the six loads,
    logs rows per source table and, with `report_keys`, the number of
    (role_type, list_id) keys that repeat after loading.
    """
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, "load_all")
    ensure_table(spark, table)
    append_loads(Sources(spark, folder), table, PARTY_TABLES, ts)
    loaded = read_contacts(spark, table)
    if report_keys:
        repeated = check_primary_key(loaded).count()
        log.info("%s holds %d repeated (role_type, list_id) keys", table, repeated)
    return loaded


def load_table_by_name(
    spark: SparkSession,
    folder: str,
    table_name: str = "T_POLICY_HOLDER",
    load_ts=None,
    target: str | None = None,
) -> DataFrame:
    """Load one party table chosen by name (ignoring case) and report it.

    An unknown name raises before anything is written. Returns one row:
    table_name (upper case), role_type, source ('base' or 'log') and the
    number of rows appended.
    """
    spec = party_table(table_name)
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, "load_by_name")
    counts = append_loads(Sources(spark, folder), table, [spec], ts)
    return spark.createDataFrame(
        [(spec.name.upper(), spec.role_type, spec.source, counts[spec.name])],
        "table_name string, role_type int, source string, rows_loaded bigint",
    )


def contact_rows(spark: SparkSession, folder: str, load_ts=None, address: bool = True) -> DataFrame:
    """The rows of a full load, computed without writing them. Without
    `address`, address_1 is NULL and the address table isn't read."""
    ts = job_load_ts(spark, load_ts)
    return contacts(Sources(spark, folder), PARTY_TABLES, ts, address=address).select(*CONTACT_COLUMNS)


def load_run_report(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    target: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Run a full load and append its summary to a run log.

    The summary has one row per source table: rows appended (observed in
    the write job), and for the whole run the keys that repeat and the rows
    that break the target schema, both computed from the written table.
    The log is an append-only Parquet folder (a fresh one under the shared
    folder unless given); the whole log is returned.
    """
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, "run")
    counts = append_loads(Sources(spark, folder), table, PARTY_TABLES, ts)
    loaded = read_contacts(spark, table)
    repeated = check_primary_key(loaded).count()
    violating = check_schema(loaded).select("role_type", "list_id", "row_id").distinct().count()
    run_id = uuid.uuid4().hex
    finished = dt.datetime.now().replace(microsecond=0)
    rows = [(run_id, ts, finished, t.name, counts[t.name], repeated, violating) for t in PARTY_TABLES]
    log_path = run_log or run_folder(spark, "runs") + "/load_runs"
    spark.createDataFrame(
        rows,
        "run_id string, load_ts timestamp_ntz, finished_at timestamp_ntz, table_name string, "
        "rows_loaded bigint, repeated_keys bigint, violating_rows bigint",
    ).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)
