"""Jobs that run one operator of the load on the whole source tables: the
scan with lineage columns, each gate, each match, and each field rule.
They show what a single step does to every row, for debugging a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.functions.fields import (
    empty_to_null as blank_rule,
    normalize_email,
    truncate_to_day,
)
from contactmesh.jobs.loading import contact_rows
from contactmesh.jobs.sql import (
    BASE_CONTACTS_SQL,
    LOG_CONTACTS_SQL,
    strip_sql,
    with_contacts,
)
from contactmesh.operators.gates import (
    completed_changes,
    filter_last_committed as flag_gate,
    in_force_contracts,
    join_policy_change as change_join,
)
from contactmesh.plans.loads import contacts, party_rows, union_all
from contactmesh.schema import (
    BASE_TABLES,
    CHANGE_TABLE,
    CONTRACT_TABLE,
    LOG_ROW_COLUMNS,
    LOG_TABLES,
    PARTY_TABLES,
)
from contactmesh.session import job_load_ts
from contactmesh.sources.tables import Sources


def _all_party_rows(spark: SparkSession, folder: str, tables=PARTY_TABLES) -> DataFrame:
    sources = Sources(spark, folder)
    return union_all([party_rows(sources, t) for t in tables])


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the six party tables with its role and source table,
    carrying the row address and commit number."""
    return _all_party_rows(spark, folder).select("role_type", "table_name", *LOG_ROW_COLUMNS)


def tag_role(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per party table with the role its table stands for."""
    return _all_party_rows(spark, folder).groupBy("table_name", "role_type").agg(
        F.count(F.lit(1)).alias("rows")
    )


def filter_liability_state(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts in liability state 0."""
    return in_force_contracts(Sources(spark, folder)(CONTRACT_TABLE))


def filter_change_status(spark: SparkSession, folder: str) -> DataFrame:
    """Policy changes in status 2."""
    return completed_changes(Sources(spark, folder)(CHANGE_TABLE))


def filter_last_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows flagged exactly 'Y'."""
    rows = _all_party_rows(spark, folder, LOG_TABLES)
    return flag_gate(rows).select("role_type", *LOG_ROW_COLUMNS)


def join_policy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows matched to policy changes in status 2, flag not consulted."""
    rows = _all_party_rows(spark, folder, LOG_TABLES)
    return change_join(rows, Sources(spark, folder)(CHANGE_TABLE)).select("role_type", *LOG_ROW_COLUMNS)


def suppress_beneficiary_email(spark: SparkSession, folder: str) -> DataFrame:
    """Stored e-mail per role of every distinct raw e-mail: NULL for role 3."""
    rows = _all_party_rows(spark, folder).select("role_type", "email").distinct()
    stored = F.when(F.col("role_type") != 3, normalize_email("email"))
    return rows.select("role_type", F.col("email").alias("raw_email"), stored.alias("email"))


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows per role whose name, certificate code or mobile was ''
    in the source and is stored as NULL."""
    rows = _all_party_rows(spark, folder)
    return rows.groupBy("role_type").agg(
        *[F.count_if(F.col(c) == "").cast("long").alias(f"{c}_blank") for c in ("name", "certi_code", "mobile_tel")],
        *[F.count_if(blank_rule(c).isNull()).cast("long").alias(f"{c}_null") for c in ("name", "certi_code", "mobile_tel")],
    )


def coerce_ids(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Per role: loaded rows whose list_id became 0 and rows keeping NULL
    policy or address ids."""
    return contact_rows(spark, folder, load_ts, address=False).groupBy("role_type").agg(
        F.count_if(F.col("list_id") == 0).cast("long").alias("zero_list_ids"),
        F.count_if(F.col("policy_id").isNull()).cast("long").alias("null_policy_ids"),
        F.count_if(F.col("address_id").isNull()).cast("long").alias("null_address_ids"),
    )


def convert_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct source update time with the stored (midnight) value."""
    rows = _all_party_rows(spark, folder).select("update_time").where(F.col("update_time").isNotNull()).distinct()
    return rows.select(F.col("update_time").alias("raw_update_time"), truncate_to_day("update_time").alias("update_time"))


def stamp_audit_times(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """The audit times of a full load: one value per load, on every row."""
    ts = job_load_ts(spark, load_ts)
    rows = contacts(Sources(spark, folder), load_ts=ts, address=False)
    return rows.groupBy("insert_timestamp", "update_timestamp").agg(F.count(F.lit(1)).alias("rows"))


def attach_lineage(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Lineage columns of every loaded row: row address and commit numbers."""
    return contact_rows(spark, folder, load_ts, address=False).select("role_type", "list_id", "row_id", "scn", "commit_scn")


def load_base(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Contact rows of the three base loads."""
    ts = job_load_ts(spark, load_ts)
    return contacts(Sources(spark, folder), BASE_TABLES, ts)


def load_log(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Contact rows of the three log loads."""
    ts = job_load_ts(spark, load_ts)
    return contacts(Sources(spark, folder), LOG_TABLES, ts)


_ALL = "\nUNION ALL\n".join(
    f"SELECT {t.role_type} AS role_type, '{t.name}' AS table_name, "
    + ", ".join(c if (t.is_log or c not in ("log_id", "policy_chg_id", "last_cmt_flg"))
                else f"CAST(NULL AS {'VARCHAR' if c == 'last_cmt_flg' else 'BIGINT'}) AS {c}"
                for c in LOG_ROW_COLUMNS)
    + f" FROM {t.name}"
    for t in PARTY_TABLES
)
_LOGS = "\nUNION ALL\n".join(f"SELECT {t.role_type} AS role_type, * FROM {t.name}" for t in LOG_TABLES)

# Party rows with lineage.
SOURCE_SCAN_SQL = f"SELECT CAST(role_type AS INTEGER) AS role_type, table_name, {', '.join(LOG_ROW_COLUMNS)} FROM ({_ALL})"

# Rows per table and role.
TAG_ROLE_SQL = f"SELECT table_name, CAST(role_type AS INTEGER) AS role_type, count(*) AS rows FROM ({_ALL}) GROUP BY ALL"

# In-force contracts.
IN_FORCE_CONTRACTS_SQL = "SELECT policy_id FROM t_contract_master WHERE liability_state = 0"

# Completed policy changes.
COMPLETED_CHANGES_SQL = "SELECT policy_chg_id FROM t_policy_change WHERE policy_chg_status = 2"

# Flagged log rows.
FLAGGED_LOG_ROWS_SQL = f"SELECT CAST(role_type AS INTEGER) AS role_type, {', '.join(LOG_ROW_COLUMNS)} FROM ({_LOGS}) WHERE last_cmt_flg = 'Y'"

# Log rows of completed changes.
CHANGE_MATCHED_LOG_ROWS_SQL = f"""
SELECT CAST(a.role_type AS INTEGER) AS role_type, {', '.join('a.' + c for c in LOG_ROW_COLUMNS)}
FROM ({_LOGS}) a JOIN t_policy_change b ON a.policy_chg_id = b.policy_chg_id WHERE b.policy_chg_status = 2"""

# Stored e-mail per role.
ROLE_EMAILS_SQL = f"""
SELECT CAST(role_type AS INTEGER) AS role_type, email AS raw_email,
       CASE WHEN role_type <> 3 THEN nullif({strip_sql('lower(email)')}, '') END AS email
FROM (SELECT DISTINCT role_type, email FROM ({_ALL}))"""

# Blank strings stored as NULL.
BLANKS_SQL = f"""
SELECT CAST(role_type AS INTEGER) AS role_type,
       count(*) FILTER (WHERE name = '') AS name_blank, count(*) FILTER (WHERE certi_code = '') AS certi_code_blank,
       count(*) FILTER (WHERE mobile_tel = '') AS mobile_tel_blank,
       count(*) FILTER (WHERE nullif(name, '') IS NULL) AS name_null,
       count(*) FILTER (WHERE nullif(certi_code, '') IS NULL) AS certi_code_null,
       count(*) FILTER (WHERE nullif(mobile_tel, '') IS NULL) AS mobile_tel_null
FROM ({_ALL}) GROUP BY ALL"""

# Coerced ids per role.
COERCED_IDS_SQL = with_contacts(
    """SELECT role_type, count(*) FILTER (WHERE list_id = 0) AS zero_list_ids,
       count(*) FILTER (WHERE policy_id IS NULL) AS null_policy_ids,
       count(*) FILTER (WHERE address_id IS NULL) AS null_address_ids
FROM contacts GROUP BY ALL"""
)

# Distinct update times and their stored form.
UPDATE_TIMES_SQL = f"""
SELECT DISTINCT update_time AS raw_update_time, CAST(CAST(update_time AS DATE) AS TIMESTAMP) AS update_time
FROM ({_ALL}) WHERE update_time IS NOT NULL"""

# One audit time per load.
AUDIT_TIMES_SQL = with_contacts("SELECT insert_timestamp, update_timestamp, count(*) AS rows FROM contacts GROUP BY ALL")

# Lineage columns of the loaded rows.
LINEAGE_SQL = with_contacts("SELECT role_type, list_id, row_id, scn, commit_scn FROM contacts")

# Contact rows of the three base loads, and of the three log loads.
BASE_LOAD_SQL = BASE_CONTACTS_SQL
LOG_LOADS_SQL = LOG_CONTACTS_SQL
