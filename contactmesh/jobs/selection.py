"""Jobs that show one step of the load on its own: the gated source rows, the
address match, the projection, and the stored form of e-mails, addresses and
phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.functions.fields import (
    canonical_phone,
    is_mobile_number,
    normalize_email as email_rule,
    trim_address as address_rule,
)
from contactmesh.jobs.sql import (
    MOBILE_SQL,
    PHONE_SQL,
    contact_select_sql,
    strip_sql,
)
from contactmesh.operators.gates import filter_key_range as key_range_filter
from contactmesh.operators.gates import join_address
from contactmesh.operators.project import contact_columns
from contactmesh.operators.ranges import key_bounds
from contactmesh.plans.loads import party_rows, qualifying_base_rows, qualifying_log_rows, union_all
from contactmesh.schema import (
    ADDRESS_TABLE,
    BASE_ROW_COLUMNS,
    BASE_TABLES,
    LOG_ROW_COLUMNS,
    LOG_TABLES,
    PARTY_TABLES,
    RANGE_STEP,
    party_table,
)
from contactmesh.session import job_load_ts
from contactmesh.sources.tables import Sources, select_columns


def in_force_party_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Base rows of all roles whose contract is in liability state 0, unchanged."""
    rows = qualifying_base_rows(Sources(spark, folder), BASE_TABLES)
    return rows.select("role_type", *BASE_ROW_COLUMNS)


def committed_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Last-committed log rows of completed policy changes, unchanged."""
    rows = qualifying_log_rows(Sources(spark, folder), LOG_TABLES)
    return rows.select("role_type", *LOG_ROW_COLUMNS)


def attach_address(spark: SparkSession, folder: str) -> DataFrame:
    """Every base row with its raw address text (NULL when unmatched)."""
    sources = Sources(spark, folder)
    rows = union_all([party_rows(sources, t) for t in BASE_TABLES])
    return join_address(rows, sources(ADDRESS_TABLE)).select(
        "role_type", "list_id", "address_id", "address_1"
    )


def project_contact(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Every base row, without contract gate, mapped to the contact columns."""
    sources = Sources(spark, folder)
    rows = union_all([party_rows(sources, t) for t in BASE_TABLES])
    ts = job_load_ts(spark, load_ts)
    return join_address(rows, sources(ADDRESS_TABLE)).select(
        *contact_columns(F.col("role_type"), ts)
    )


def _distinct_values(sources: Sources, column: str) -> DataFrame:
    values = union_all(
        [select_columns(sources(t.name), [column]) for t in PARTY_TABLES]
    )
    return values.where(F.col(column).isNotNull()).distinct()


def normalize_email(spark: SparkSession, folder: str) -> DataFrame:
    """Stored form of every distinct raw e-mail of the six party tables."""
    values = _distinct_values(Sources(spark, folder), "email")
    return values.select(F.col("email").alias("raw_email"), email_rule("email").alias("email"))


def trim_address(spark: SparkSession, folder: str) -> DataFrame:
    """Stored form of every distinct raw address text."""
    values = Sources(spark, folder)(ADDRESS_TABLE).select("address_1")
    values = values.where(F.col("address_1").isNotNull()).distinct()
    return values.select(
        F.col("address_1").alias("raw_address"), address_rule("address_1").alias("address_1")
    )


def normalize_mobile(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical digits of every distinct raw phone, and whether it is a mobile."""
    values = _distinct_values(Sources(spark, folder), "mobile_tel")
    phone = canonical_phone("mobile_tel")
    return values.select(
        F.col("mobile_tel").alias("raw_mobile"),
        phone.alias("mobile"),
        is_mobile_number(phone).alias("is_mobile"),
    )


def filter_key_range(
    spark: SparkSession,
    folder: str,
    table: str = "t_policy_holder",
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Rows of one base table with start <= list_id < end.

    Without bounds, the table's first load range is used: it starts at the
    smallest list_id and spans the default step.
    """
    spec = party_table(table)
    if spec.is_log:
        raise ValueError("filter_key_range reads a base party table")
    sources = Sources(spark, folder)
    if start is None:
        start = key_bounds(sources, [spec]).collect()[0]["min_key"]
    if end is None:
        end = start + RANGE_STEP
    rows = select_columns(sources(spec.name), list(BASE_ROW_COLUMNS))
    return key_range_filter(rows, "list_id", start, end)


_BASE_UNION = "\nUNION ALL\n".join(
    f"SELECT {t.role_type} AS role_type, * FROM {t.name}" for t in BASE_TABLES
)
_LOG_UNION = "\nUNION ALL\n".join(
    f"SELECT {t.role_type} AS role_type, * FROM {t.name}" for t in LOG_TABLES
)
_BASE_COLS = ", ".join(f"a.{c}" for c in BASE_ROW_COLUMNS)
_LOG_COLS = ", ".join(f"a.{c}" for c in LOG_ROW_COLUMNS)

# Base rows whose contract is in liability state 0.
IN_FORCE_PARTY_ROWS_SQL = f"""
SELECT CAST(a.role_type AS INTEGER) AS role_type, {_BASE_COLS}
FROM ({_BASE_UNION}) a JOIN t_contract_master b ON a.policy_id = b.policy_id
WHERE b.liability_state = 0 AND a.list_id IS NOT NULL"""

# Flagged log rows of policy changes in status 2.
COMMITTED_LOG_ROWS_SQL = f"""
SELECT CAST(a.role_type AS INTEGER) AS role_type, {_LOG_COLS}
FROM ({_LOG_UNION}) a JOIN t_policy_change b ON a.policy_chg_id = b.policy_chg_id
WHERE a.last_cmt_flg = 'Y' AND b.policy_chg_status = 2 AND a.log_id IS NOT NULL"""

# Base rows with the raw address text attached.
ATTACHED_ADDRESS_SQL = f"""
SELECT CAST(a.role_type AS INTEGER) AS role_type, a.list_id, a.address_id, c.address_1
FROM ({_BASE_UNION}) a LEFT JOIN t_address c ON a.address_id = c.address_id"""

# Every base row as contact columns, without the contract gate.
PROJECTED_BASE_CONTACTS_SQL = "\nUNION ALL\n".join(
    f"""{contact_select_sql(t.role_type)}
FROM {t.name} a LEFT JOIN t_address c ON a.address_id = c.address_id"""
    for t in BASE_TABLES
)

_EMAILS = "\nUNION\n".join(f"SELECT email FROM {t.name}" for t in PARTY_TABLES)
_PHONES = "\nUNION\n".join(f"SELECT mobile_tel FROM {t.name}" for t in PARTY_TABLES)

# Stored form of each distinct raw e-mail.
NORMALIZED_EMAILS_SQL = f"""
SELECT email AS raw_email, nullif({strip_sql('lower(email)')}, '') AS email
FROM ({_EMAILS}) WHERE email IS NOT NULL"""

# Stored form of each distinct raw address.
TRIMMED_ADDRESSES_SQL = f"""
SELECT DISTINCT address_1 AS raw_address, nullif({strip_sql('address_1')}, '') AS address_1
FROM t_address WHERE address_1 IS NOT NULL"""

# Canonical digits of each distinct raw phone value.
NORMALIZED_MOBILES_SQL = f"""
SELECT mobile_tel AS raw_mobile, {PHONE_SQL} AS mobile, ({MOBILE_SQL}) IS NOT NULL AS is_mobile
FROM ({_PHONES}) WHERE mobile_tel IS NOT NULL"""

# Policy holder rows in the table's first load range.
FIRST_RANGE_POLICY_HOLDERS_SQL = f"""
SELECT {', '.join(BASE_ROW_COLUMNS)} FROM t_policy_holder
WHERE list_id >= (SELECT min(list_id) FROM t_policy_holder)
  AND list_id < (SELECT min(list_id) FROM t_policy_holder) + {RANGE_STEP}"""
