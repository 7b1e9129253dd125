"""Check jobs over the contact rows of a full load, and the source-schema
check that runs before any load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.jobs.loading import append_loads, contact_rows, fresh_contact_table
from contactmesh.jobs.sql import (
    BASE_CONTACTS_SQL,
    LOG_CONTACTS_SQL,
    VIOLATION_SQL,
    with_contacts,
)
from contactmesh.operators import checks as C
from contactmesh.operators.lifecycle import as_stored, read_contacts
from contactmesh.plans.loads import contacts
from contactmesh.schema import BASE_TABLES, CONTACT_COLUMNS, LOG_TABLES
from contactmesh.session import job_load_ts, run_folder
from contactmesh.sources.tables import Sources, validate_source_schemas as validate

log = logging.getLogger(__name__)


def check_primary_key(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Every (role_type, list_id) occurring on more than one loaded row."""
    return C.check_primary_key(contact_rows(spark, folder, load_ts, address=False))


def check_schema(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Loaded rows breaking the NOT NULL keys or byte widths, one row per
    (row, violated column)."""
    return C.check_schema(contact_rows(spark, folder, load_ts))


def pre_append_key_check(spark: SparkSession, folder: str, load_ts=None, target: str | None = None) -> DataFrame:
    """Keys the log loads would repeat when appended after the base loads.

    The base loads are written to a contact table first; the log loads are
    then appended only if no key would repeat. Returns the offending keys
    (the append was refused when there are any).
    """
    sources = Sources(spark, folder)
    ts = job_load_ts(spark, load_ts)
    table = target or fresh_contact_table(spark, "guarded")
    append_loads(sources, table, BASE_TABLES, ts)
    return guarded_append(read_contacts(spark, table), contacts(sources, LOG_TABLES, ts), table)


def guarded_append(
    existing: DataFrame, incoming: DataFrame, table: str
) -> DataFrame:
    """Append `incoming` to `table` only when no key would repeat; returns
    the offending keys (empty when the append went ahead)."""
    clashes = C.pre_append_key_check(existing, incoming).checkpoint()
    if clashes.isEmpty():
        spark = incoming.sparkSession
        as_stored(incoming.select(*CONTACT_COLUMNS), table).write.insertInto(table)
    else:
        log.warning("append to %s refused: keys would repeat", table)
    return clashes


def contact_field_quality(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Per role and field: missing, over-wide and padded values."""
    return C.contact_field_quality(contact_rows(spark, folder, load_ts))


def quarantine_invalid_contacts(
    spark: SparkSession, folder: str, load_ts=None, target: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load all contacts, diverting rows that break the target schema.

    Valid rows are appended to the contact table; invalid rows are written
    with the list of violated columns to a quarantine folder. The plan is
    checkpointed once so both writes see the same rows. Returns the rows of
    the contact table.
    """
    ts = job_load_ts(spark, load_ts)
    rows = contacts(Sources(spark, folder), load_ts=ts)
    tagged = rows.withColumn("violations", C.violated_columns(rows)).checkpoint()
    table = target or fresh_contact_table(spark, "quarantine")
    valid = tagged.where(F.size("violations") == 0).select(*CONTACT_COLUMNS)
    as_stored(valid, table).write.insertInto(table)
    path = quarantine_path or run_folder(spark, "quarantine") + "/invalid_contacts"
    tagged.where(F.size("violations") > 0).write.mode("append").parquet(path)
    log.info("quarantined rows written to %s", path)
    return read_contacts(spark, table)


def validate_source_schemas(spark: SparkSession, folder: str, enforce: bool = True) -> DataFrame:
    """Expected source columns with presence, actual type and a match flag;
    raises (before anything is loaded) when a column is missing or mistyped."""
    return validate(Sources(spark, folder), enforce=enforce)


# Repeated (role_type, list_id) keys of the full load.
REPEATED_KEYS_SQL = with_contacts(
    """SELECT role_type, list_id, count(*) AS n_rows FROM contacts
GROUP BY ALL HAVING count(*) > 1"""
)

_VIOLATIONS = " UNION ALL ".join(
    [
        f"SELECT role_type, list_id, row_id, '{c}' AS column_name, 'null' AS violation, "
        f"CAST(NULL AS INTEGER) AS byte_length FROM contacts WHERE {c} IS NULL"
        for c in ("role_type", "list_id")
    ]
    + [
        f"SELECT role_type, list_id, row_id, '{c}' AS column_name, 'too_long' AS violation, "
        f"CAST(strlen({c}) AS INTEGER) AS byte_length FROM contacts WHERE strlen({c}) > {n}"
        for c, n in (("name", 300), ("certi_code", 50), ("mobile_tel", 40), ("email", 100),
                     ("address_1", 600), ("row_id", 18))
    ]
)

# One row per (loaded row, violated column).
SCHEMA_VIOLATIONS_SQL = with_contacts(_VIOLATIONS)

# Keys of the log loads that would repeat after the base loads.
PRE_APPEND_CLASHES_SQL = f"""
WITH e AS ({BASE_CONTACTS_SQL}), i AS ({LOG_CONTACTS_SQL}),
ec AS (SELECT role_type, list_id, count(*) AS n FROM e GROUP BY ALL),
ic AS (SELECT role_type, list_id, count(*) AS n FROM i GROUP BY ALL)
SELECT ic.role_type, ic.list_id, CAST(coalesce(ec.n, 0) AS BIGINT) AS existing_rows,
       CAST(ic.n AS BIGINT) AS incoming_rows
FROM ic LEFT JOIN ec ON ic.role_type = ec.role_type AND ic.list_id = ec.list_id
WHERE coalesce(ec.n, 0) + ic.n >= 2"""

_QUALITY = " UNION ALL ".join(
    f"""SELECT role_type, '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE strlen({c}) > {n}) AS over_width_rows,
       count(*) FILTER (WHERE regexp_matches({c}, '^[\\x00-\\x20]') OR regexp_matches({c}, '[\\x00-\\x20]$')) AS padded_rows
FROM contacts GROUP BY role_type"""
    for c, n in (("name", 300), ("certi_code", 50), ("mobile_tel", 40), ("email", 100), ("address_1", 600))
)

# Field quality per role and column.
FIELD_QUALITY_SQL = with_contacts(
    f"""SELECT CAST(role_type AS INTEGER) AS role_type, column_name,
       CAST(total_rows AS BIGINT) AS total_rows, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(over_width_rows AS BIGINT) AS over_width_rows, CAST(padded_rows AS BIGINT) AS padded_rows
FROM ({_QUALITY})"""
)

# The valid rows of the full load.
VALID_CONTACTS_SQL = with_contacts(f"SELECT * FROM contacts WHERE NOT {VIOLATION_SQL}")
