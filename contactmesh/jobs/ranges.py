"""Key-range jobs: bounds, the fixed-width load plan, rows per range, the
per-range load with its report, and row-balanced ranges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.loading import fresh_contact_table
from contactmesh.jobs.sql import KEYED_CONTACTS_SQL, VIOLATION_SQL
from contactmesh.operators import ranges as R
from contactmesh.operators.lifecycle import as_stored
from contactmesh.plans.loads import contacts
from contactmesh.schema import CONTACT_COLUMNS, PARTY_TABLES, RANGE_STEP
from contactmesh.session import job_load_ts
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)


def key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest load key of each of the six party tables."""
    return R.key_bounds(Sources(spark, folder))


def key_range_plan(spark: SparkSession, folder: str, step: int = RANGE_STEP) -> DataFrame:
    """Every fixed-width key range in which each party table is loaded."""
    return R.key_range_plan(spark, R.collect_bounds(Sources(spark, folder)), step)


def range_counts(spark: SparkSession, folder: str, step: int = RANGE_STEP, load_ts=None) -> DataFrame:
    """Contact rows each key range of each party table produces."""
    sources = Sources(spark, folder)
    bounds = R.collect_bounds(sources)
    ts = job_load_ts(spark, load_ts)
    rows = contacts(sources, PARTY_TABLES, ts, lineage=True, address=False)
    return R.range_counts(rows, bounds, step)


def load_report(
    spark: SparkSession,
    folder: str,
    step: int = RANGE_STEP,
    load_ts=None,
    target: str | None = None,
) -> DataFrame:
    """Load by key range, failing each range that holds a row breaking the
    target schema; append the rows of the other ranges; report every range.

    The loaded rows, with their range, are computed once and staged by a
    checkpoint in the shared folder; the per-range health (rows, failed) is
    one aggregation over the staged rows, and the append keeps the rows of
    healthy ranges with an anti-join against the failed ones. The joins of
    the load therefore run once, not once per step.
    """
    sources = Sources(spark, folder)
    bounds = R.collect_bounds(sources)
    ts = job_load_ts(spark, load_ts)
    rows = (
        contacts(sources, PARTY_TABLES, ts, lineage=True)
        .withColumn("range_id", R.range_id_of(bounds, step))
        .checkpoint()
    )
    health = R.range_health(rows.drop("range_id"), bounds, step).checkpoint()
    failed = health.where("failed").select("table_name", "range_id")
    table = target or fresh_contact_table(spark, "load_report")
    good = rows.join(failed, ["table_name", "range_id"], "left_anti")
    as_stored(good.select(*CONTACT_COLUMNS), table).write.insertInto(table)
    report = R.load_report(health, bounds, step)
    if count := failed.count():
        log.warning("%d key ranges failed, since a row of each breaks the target schema", count)
    return report


def balanced_key_ranges(spark: SparkSession, folder: str, max_rows: int = 100_000) -> DataFrame:
    """Key ranges holding at most `max_rows` distinct keys each."""
    return R.balanced_key_ranges(Sources(spark, folder), PARTY_TABLES, max_rows)


def _bounds_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS table_name, '{t.key}' AS key_column, "
        f"CAST(coalesce(min({t.key}), 0) AS BIGINT) AS min_key, "
        f"CAST(coalesce(max({t.key}), 0) AS BIGINT) AS max_key FROM {t.name}"
        for t in PARTY_TABLES
    )


# Bounds of the load key of each party table.
KEY_BOUNDS_SQL = _bounds_sql()


def key_range_plan_sql(step: int = RANGE_STEP) -> str:
    """Fixed-width ranges of each table."""
    return f"""
WITH b AS ({KEY_BOUNDS_SQL}),
r AS (SELECT table_name, min_key, unnest(range(0, (max_key - min_key) // {step} + 1)) AS range_id FROM b)
SELECT table_name, CAST(range_id AS BIGINT) AS range_id,
       CAST(min_key + range_id * {step} AS BIGINT) AS start_key,
       CAST(min_key + range_id * {step} + {step} AS BIGINT) AS end_key
FROM r"""


def range_counts_sql(step: int = RANGE_STEP) -> str:
    """Contact rows per fixed-width range."""
    return f"""
WITH b AS ({KEY_BOUNDS_SQL}),
p AS ({key_range_plan_sql(step)}),
k AS ({KEYED_CONTACTS_SQL}),
c AS (SELECT k.table_name, (k.load_key - b.min_key) // {step} AS range_id, count(*) AS n
      FROM k JOIN b ON k.table_name = b.table_name GROUP BY ALL)
SELECT p.table_name, p.range_id, p.start_key, p.end_key, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM p LEFT JOIN c ON p.table_name = c.table_name AND p.range_id = c.range_id"""


def load_report_sql(step: int = RANGE_STEP) -> str:
    """Per-range rows, failure and rows loaded."""
    return f"""
WITH b AS ({KEY_BOUNDS_SQL}),
p AS ({key_range_plan_sql(step)}),
k AS ({KEYED_CONTACTS_SQL}),
c AS (SELECT k.table_name, (k.load_key - b.min_key) // {step} AS range_id, count(*) AS n,
             bool_or({VIOLATION_SQL}) AS bad
      FROM k JOIN b ON k.table_name = b.table_name GROUP BY ALL)
SELECT p.table_name, p.range_id, p.start_key, p.end_key, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
       coalesce(c.bad, false) AS failed,
       CAST(CASE WHEN coalesce(c.bad, false) THEN 0 ELSE coalesce(c.n, 0) END AS BIGINT) AS loaded_rows
FROM p LEFT JOIN c ON p.table_name = c.table_name AND p.range_id = c.range_id"""


def balanced_key_ranges_sql(max_rows: int = 100_000) -> str:
    """Ranges of at most `max_rows` distinct keys."""
    keys = "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS table_name, {t.key} AS key FROM {t.name} WHERE {t.key} IS NOT NULL"
        for t in PARTY_TABLES
    )
    return f"""
WITH k AS (SELECT table_name, key, count(*) AS n FROM ({keys}) GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY key) - 1) // {max_rows} AS range_id FROM k),
g AS (SELECT table_name, range_id, min(key) AS start_key, max(key) AS last_key, sum(n) AS row_count FROM r GROUP BY ALL)
SELECT table_name, CAST(range_id AS BIGINT) AS range_id, CAST(start_key AS BIGINT) AS start_key,
       CAST(coalesce(lead(start_key) OVER (PARTITION BY table_name ORDER BY range_id), last_key + 1) AS BIGINT) AS end_key,
       CAST(row_count AS BIGINT) AS row_count
FROM g"""


KEY_RANGE_PLAN_SQL = key_range_plan_sql()
RANGE_COUNTS_SQL = range_counts_sql()
LOAD_REPORT_SQL = load_report_sql()
BALANCED_KEY_RANGES_SQL = balanced_key_ranges_sql()
