"""Contact-table lifecycle jobs: truncate, resumable and incremental
loads, upsert, lookup layout, point lookups and a role-partitioned export.

Each job creates its contact table in a fresh catalog database under the
shared checkpoint folder unless a table is given.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.jobs.loading import append_loads, fresh_contact_table
from contactmesh.jobs.sql import (
    ALL_CONTACTS_SQL,
    BASE_CONTACTS_SQL,
    KEYED_CONTACTS_SQL,
    LOG_CONTACTS_SQL,
    with_contacts,
)
from contactmesh.operators.checks import check_primary_key
from contactmesh.operators.lifecycle import (
    DEFAULT_CONTACT_TABLE,
    LEAST_BUCKETS,
    buckets_for,
    create_table,
    describe_table,
    read_contacts,
    truncate_table,
)
from contactmesh.plans import maintenance as M
from contactmesh.plans.loads import contacts
from contactmesh.plans.range_units import WAVE_ROWS
from contactmesh.plans.range_units import load_range_units as run_units
from contactmesh.schema import BASE_TABLES, CONTRACT_TABLE, LOG_TABLES, PARTY_TABLES
from contactmesh.session import job_load_ts, run_database, run_folder
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)

# Key buckets per role of the tables that these jobs create and rewrite in part.
UPSERT_BUCKETS = LEAST_BUCKETS


def truncate_contact_table(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Fill the contact table with a full load, then remove every row while
    keeping the table; returns its name, row count and column count."""
    ts = job_load_ts(spark, load_ts)
    table = fresh_contact_table(spark, "truncate")
    append_loads(Sources(spark, folder), table, PARTY_TABLES, ts)
    truncate_table(spark, table)
    return describe_table(spark, table)


def resume_contact_load(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    target: str | None = None,
    work_dir: str | None = None,
    max_units: int | None = None,
) -> DataFrame:
    """Run, or resume from `work_dir`, a full load that commits per party
    table; returns the contact table's rows once the load is published."""
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, "resume")
    work = work_dir or run_folder(spark, "resume")
    M.resume_contact_load(Sources(spark, folder), table, work, ts, max_units)
    return read_contacts(spark, table)


def load_range_units(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    target: str | None = None,
    work_dir: str | None = None,
    wave_rows: int = WAVE_ROWS,
    max_waves: int | None = None,
) -> DataFrame:
    """Run, or go on from `work_dir` with, a full load that commits key ranges;
    returns the record of ranges with the rows each has brought."""
    table = target or fresh_contact_table(spark, "range_units", batches=True)
    work = work_dir or run_folder(spark, "range-units")
    ts = load_ts or (None if work_dir else job_load_ts(spark, None))
    return run_units(Sources(spark, folder), table, work, ts, wave_rows=wave_rows, max_waves=max_waves)


def incremental_log_load(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    target: str | None = None,
    bookmark_path: str | None = None,
) -> DataFrame:
    """Append the log loads of rows captured since the bookmarks in
    `bookmark_path` (all rows on a first run) and advance the bookmarks."""
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, "incremental", batches=True)
    marks = bookmark_path or run_folder(spark, "bookmarks") + "/log_bookmarks"
    M.incremental_log_load(Sources(spark, folder), table, marks, ts)
    return read_contacts(spark, table)


def upsert_contacts(spark: SparkSession, folder: str, load_ts=None, target: str | None = None) -> DataFrame:
    """Load the base contacts, then merge the log contacts into them so the
    table holds one current row per (role_type, list_id)."""
    ts = job_load_ts(spark, load_ts)
    return upsert_contact_batches(spark, folder, [contacts(Sources(spark, folder), LOG_TABLES, ts)], ts, target)


def upsert_contact_batches(
    spark: SparkSession, folder: str, batches: Iterable[DataFrame], load_ts=None, target: str | None = None
) -> DataFrame:
    """Load the base contacts, then merge batches of contact rows into them one
    after the other. The table has as many key buckets as its rows need, and a
    batch rewrites only those that hold one of its keys."""
    base = contacts(Sources(spark, folder), BASE_TABLES, job_load_ts(spark, load_ts)).checkpoint()
    table = target or fresh_contact_table(spark, "upsert", buckets_for(base.count() // len(BASE_TABLES)))
    M.upsert_contacts(base, table)
    for batch in batches:
        M.upsert_contacts(batch, table)
    return read_contacts(spark, table)


def lookup_layout(
    spark: SparkSession,
    folder: str,
    columns: tuple[str, ...] = ("email", "mobile_tel", "certi_code"),
    load_ts=None,
    target: str | None = None,
) -> DataFrame:
    """Rewrite a contact table clustered on the first lookup column with a Bloom
    filter per listed column. Without a `target`, a full load is laid out."""
    M.lookup_columns(columns)
    table = target or _loaded_table(spark, folder, "layout", load_ts)
    M.lookup_layout(spark, table, columns)
    return read_contacts(spark, table)


def _loaded_table(spark: SparkSession, folder: str, purpose: str, load_ts=None, key_buckets: int | None = None) -> str:
    table = fresh_contact_table(spark, purpose, key_buckets)
    append_loads(Sources(spark, folder), table, PARTY_TABLES, job_load_ts(spark, load_ts))
    return table


def purge_lapsed_contacts(spark: SparkSession, folder: str, target: str | None = None, load_ts=None) -> DataFrame:
    """Delete every contact whose contract isn't in force from a contact table
    (a full load unless `target` names one) and return what is left."""
    table = target or _loaded_table(spark, folder, "purge", load_ts, UPSERT_BUCKETS)
    deleted = M.purge_lapsed_contacts(Sources(spark, folder)(CONTRACT_TABLE), table)
    for role, rows in sorted(deleted.items()):
        log.info("deleted %d contacts of role %d from %s", rows, role, table)
    return read_contacts(spark, table)


def mend_contact_table(spark: SparkSession, folder: str, target: str, load_ts=None) -> DataFrame:
    """Correct a contact table that a broken load left: returns the rows that
    were missing, surplus or altered against the source tables."""
    expected = contacts(Sources(spark, folder), PARTY_TABLES, job_load_ts(spark, load_ts))
    return M.mend_contact_table(expected, target)


def build_stored_contact_table(
    spark: SparkSession, folder: str, target: str | None = None, index: str = "certi_code", load_ts=None
) -> DataFrame:
    """Create a contact table that stays, load the six party tables into it, check
    its key and index it; one row reports on each action.

    Every action is also a call of its own on an existing table: `create_table`,
    `append_loads`, `check_primary_key` and `lookup_layout`.
    """
    table = target or f"{run_database(spark, 'stored')}.{DEFAULT_CONTACT_TABLE}"
    sources, ts = Sources(spark, folder), job_load_ts(spark, load_ts)
    report: list[tuple] = []

    def done(action: str, source: str | None = None, added: int = 0, repeated: int | None = None) -> None:
        rows = read_contacts(spark, table).count()
        report.append((len(report) + 1, action, source, added, rows, repeated, not repeated))
        log.info("%s of %s: %d rows added, %d in the table", action, source or table, added, rows)

    create_table(spark, table)
    done("create")
    for t in PARTY_TABLES:
        done("load", t.name, append_loads(sources, table, [t], ts)[t.name])
    done("check_key", repeated=check_primary_key(read_contacts(spark, table)).count())
    M.lookup_layout(spark, table, index)
    done("index")
    return spark.createDataFrame(
        report,
        "step int, action string, source_table string, rows_added bigint, table_rows bigint, repeated_keys bigint, succeeded boolean",
    )


def most_frequent_value(df: DataFrame, column: str):
    """The most frequent non-NULL value of a column (ties to the smallest)."""
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
        .limit(1)
        .collect()
    )
    return top[0][0] if top else None


def lookup_contacts(
    spark: SparkSession,
    folder: str,
    column: str = "mobile_tel",
    value=None,
    load_ts=None,
) -> DataFrame:
    """Point lookup on a laid-out contact table.

    Without a value, the column's most frequent value is looked up (for
    mobile_tel, typically an agent's number shared by many parties).
    """
    col = M.lookup_columns([column])[0]
    ts = job_load_ts(spark, load_ts)
    table = fresh_contact_table(spark, "lookup")
    append_loads(Sources(spark, folder), table, PARTY_TABLES, ts)
    M.lookup_layout(spark, table, [col])
    stored = read_contacts(spark, table)
    if value is None:
        value = most_frequent_value(stored, col)
    return M.lookup_contacts(stored, col, value)


def export_contacts_partitioned(
    spark: SparkSession, folder: str, path: str | None = None, load_ts=None
) -> DataFrame:
    """Write the full load under a folder with one sub-folder per role and
    read it back."""
    ts = job_load_ts(spark, load_ts)
    out = path or run_folder(spark, "export") + "/contacts"
    return M.export_contacts_partitioned(contacts(Sources(spark, folder), PARTY_TABLES, ts), out)


# One row describing the emptied table.
TRUNCATED_TABLE_SQL = (
    "SELECT 't_party_contact' AS table_name, CAST(0 AS BIGINT) AS row_count, CAST(15 AS INTEGER) AS column_count"
)

# After the merge: one row per key, greatest scn, then update_time, then row_id.
UPSERTED_CONTACTS_SQL = f"""
WITH contacts AS ({BASE_CONTACTS_SQL}
UNION ALL
{LOG_CONTACTS_SQL})
SELECT DISTINCT * FROM contacts
QUALIFY row_number() OVER (PARTITION BY role_type, list_id
        ORDER BY scn DESC, update_time DESC NULLS LAST, row_id DESC) = 1"""

# Rows of the most frequent mobile number.
LOOKUP_TOP_MOBILE_SQL = with_contacts(
    """SELECT * FROM contacts WHERE mobile_tel = (
  SELECT mobile_tel FROM contacts WHERE mobile_tel IS NOT NULL
  GROUP BY mobile_tel ORDER BY count(*) DESC, mobile_tel LIMIT 1)"""
)

# The table after a resumed load or an export: the full load.
FULL_LOAD_SQL = ALL_CONTACTS_SQL

# The table after incremental runs over the final log tables.
LOG_LOAD_SQL = LOG_CONTACTS_SQL

# What is left after the purge.
PURGED_CONTACTS_SQL = with_contacts(
    "SELECT * FROM contacts WHERE policy_id IN (SELECT policy_id FROM t_contract_master WHERE liability_state = 0)"
)


def _built_table_sql() -> str:
    loads = "\nUNION ALL\n".join(
        f"SELECT {i + 2} AS step, '{t.name}' AS source_table, count(*) FILTER (WHERE table_name = '{t.name}') AS added FROM k"
        for i, t in enumerate(PARTY_TABLES)
    )
    return f"""
WITH k AS ({KEYED_CONTACTS_SQL}), l AS ({loads}),
r AS (SELECT count(*) AS n FROM (SELECT 1 FROM k GROUP BY role_type, list_id HAVING count(*) > 1)),
a AS (SELECT 1 AS step, 'create' AS action, NULL AS source_table, 0 AS added UNION ALL SELECT step, 'load', source_table, added FROM l
      UNION ALL SELECT 8, 'check_key', NULL, 0 UNION ALL SELECT 9, 'index', NULL, 0)
SELECT step, action, source_table, CAST(added AS BIGINT) AS rows_added, CAST(sum(added) OVER (ORDER BY step) AS BIGINT) AS table_rows,
       CASE WHEN step = 8 THEN r.n END AS repeated_keys, NOT (step = 8 AND r.n > 0) AS succeeded
FROM a, r"""


# The nine actions on one contact table.
BUILT_TABLE_SQL = _built_table_sql()
