"""Change-log history jobs: latest versions, point-in-time contact tables,
their differences, version-to-version changes and log-quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.sql import contact_select_sql, strip_sql
from contactmesh.operators import history as H
from contactmesh.operators.notices import contacts_before_changes
from contactmesh.schema import ADDRESS_TABLE, CHANGE_TABLE, LOG_TABLES
from contactmesh.session import job_load_ts, run_folder
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)

# Default points in time of the history jobs.
DEFAULT_AS_OF = "2023-01-01 00:00:00"
DEFAULT_T1 = "2022-01-01 00:00:00"
DEFAULT_T2 = "2023-01-01 00:00:00"


def latest_log_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's newest change-log version by time, whatever its flag."""
    return H.latest_log_version(H.log_rows(Sources(spark, folder)))


def as_of_contacts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, load_ts=None) -> DataFrame:
    """The contact table as it stood at `as_of`, from the change log."""
    ts = job_load_ts(spark, load_ts)
    return H.as_of_contacts(Sources(spark, folder), as_of, ts)


def contact_snapshot_diff(spark: SparkSession, folder: str, t1: str = DEFAULT_T1, t2: str = DEFAULT_T2) -> DataFrame:
    """Parties that appeared or changed contact details between t1 and t2."""
    return H.contact_snapshot_diff(Sources(spark, folder), t1, t2)


def contact_history_scd2(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Type-2 history of contact details: each completed version with the
    interval in which it was the party's current one."""
    ts = job_load_ts(spark, load_ts)
    return H.contact_history_scd2(Sources(spark, folder), ts)


def contact_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version with its predecessor and the contact fields that changed."""
    return H.contact_change_history(H.log_rows(Sources(spark, folder)))


def rapid_contact_changes(spark: SparkSession, folder: str, days: int = 90, min_changes: int = 3) -> DataFrame:
    """Parties whose contact details changed several times within a short period."""
    return H.rapid_contact_changes(H.log_rows(Sources(spark, folder)), days, min_changes)


def flag_consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parties whose versions do not carry exactly one flag on the newest."""
    return H.flag_consistency_report(H.log_rows(Sources(spark, folder)))


def duplicate_log_deliveries(
    spark: SparkSession, folder: str, quarantine_path: str | None = None
) -> DataFrame:
    """Log ids delivered more than once; one copy of each goes to a
    quarantine folder of duplicates."""
    rows = H.log_rows(Sources(spark, folder))
    report = H.duplicate_log_deliveries(rows).checkpoint()
    copies = rows.join(report.select("table_name", "log_id"), ["table_name", "log_id"], "left_semi")
    path = quarantine_path or run_folder(spark, "duplicates") + "/duplicate_log_rows"
    H.distinct_versions(copies, ("table_name", "log_id")).write.mode("append").parquet(path)
    log.info("one copy of each repeated log row written to %s", path)
    return report


def late_log_rows(spark: SparkSession, folder: str, lag_days: int = 30) -> DataFrame:
    """Versions captured late: update time well before earlier-captured ones."""
    return H.late_log_rows(H.log_rows(Sources(spark, folder)), lag_days)


def change_notice_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """For every completed policy change, the policy holders' contact details from
    before it, so that a notice also reaches the old number and address."""
    sources = Sources(spark, folder)
    changes = Sources(spark, folder, declared=False)(CHANGE_TABLE)  # with the finish time, which loads don't read
    return contacts_before_changes(changes, sources("t_policy_holder"), sources("t_policy_holder_log"), sources(ADDRESS_TABLE))


_LOGS = "\nUNION ALL\n".join(
    f"SELECT {t.role_type} AS role_type, '{t.name}' AS table_name, * FROM {t.name}" for t in LOG_TABLES
)
_VERSIONS = f"(SELECT DISTINCT * FROM ({_LOGS}) WHERE list_id IS NOT NULL)"

# Newest version of each party.
LATEST_LOG_VERSION_SQL = f"""
SELECT CAST(role_type AS INTEGER) AS role_type, list_id, log_id, update_time, policy_chg_id, last_cmt_flg
FROM {_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY update_time DESC NULLS LAST, log_id DESC) = 1"""


def as_of_sql(as_of: str = DEFAULT_AS_OF) -> str:
    """Contact rows of the latest completed version at `as_of`."""
    picked = f"""SELECT v.* FROM {_VERSIONS} v JOIN t_policy_change b ON v.policy_chg_id = b.policy_chg_id
WHERE b.policy_chg_status = 2 AND v.update_time <= TIMESTAMP '{as_of}'
QUALIFY row_number() OVER (PARTITION BY v.role_type, v.list_id ORDER BY v.update_time DESC NULLS LAST, v.log_id DESC) = 1"""
    return f"""{contact_select_sql('a.role_type')}
FROM ({picked}) a LEFT JOIN t_address c ON a.address_id = c.address_id"""


AS_OF_CONTACTS_SQL = as_of_sql()

_FIELDS = ("name", "certi_code", "mobile_tel", "email", "address_id", "address_1")


def snapshot_diff_sql(t1: str = DEFAULT_T1, t2: str = DEFAULT_T2) -> str:
    """Parties inserted or changed between two snapshots."""
    diffs = ", ".join(f"CASE WHEN s1.{c} IS DISTINCT FROM s2.{c} THEN '{c}' END" for c in _FIELDS)
    any_diff = " OR ".join(f"s1.{c} IS DISTINCT FROM s2.{c}" for c in _FIELDS)
    return f"""
WITH s1 AS ({as_of_sql(t1)}), s2 AS ({as_of_sql(t2)})
SELECT s2.role_type, s2.list_id,
       CASE WHEN s1.list_id IS NULL THEN 'inserted' ELSE 'changed' END AS change_type,
       CASE WHEN s1.list_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([{diffs}], lambda x: x IS NOT NULL) END AS changed_columns
FROM s2 LEFT JOIN s1 ON s1.role_type = s2.role_type AND s1.list_id = s2.list_id
WHERE s1.list_id IS NULL OR {any_diff}"""


SNAPSHOT_DIFF_SQL = snapshot_diff_sql()

# Each version with its predecessor and changed fields.
CHANGE_HISTORY_SQL = f"""
SELECT CAST(role_type AS INTEGER) AS role_type, list_id, log_id, lag(log_id) OVER w AS prev_log_id,
       coalesce(lag(log_id) OVER w IS NOT NULL AND mobile_tel IS DISTINCT FROM lag(mobile_tel) OVER w, false) AS mobile_changed,
       coalesce(lag(log_id) OVER w IS NOT NULL AND email IS DISTINCT FROM lag(email) OVER w, false) AS email_changed,
       coalesce(lag(log_id) OVER w IS NOT NULL AND address_id IS DISTINCT FROM lag(address_id) OVER w, false) AS address_changed
FROM {_VERSIONS}
WINDOW w AS (PARTITION BY role_type, list_id ORDER BY update_time ASC NULLS FIRST, log_id)"""



def rapid_changes_sql(days: int = 90, min_changes: int = 3) -> str:
    """The fullest window of each party that has one full enough."""
    return f"""
WITH c AS (SELECT h.role_type, h.list_id, v.update_time AS t FROM ({CHANGE_HISTORY_SQL}) h
           JOIN {_VERSIONS} v ON v.role_type = h.role_type AND v.log_id = h.log_id
           WHERE (mobile_changed OR email_changed OR address_changed) AND v.update_time IS NOT NULL),
w AS (SELECT a.role_type, a.list_id, a.t AS first_time, max(b.t) AS last_time, count(*) AS changes
      FROM (SELECT DISTINCT * FROM c) a JOIN c b ON a.role_type = b.role_type AND a.list_id = b.list_id
           AND b.t BETWEEN a.t AND a.t + INTERVAL {days} DAY GROUP BY ALL)
SELECT role_type, list_id, changes, first_time, last_time FROM w WHERE changes >= {min_changes}
QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY changes DESC, first_time) = 1"""


RAPID_CHANGES_SQL = rapid_changes_sql()

# Parties whose flags are not exactly one, on the newest version.
FLAG_CONSISTENCY_SQL = f"""
WITH v AS (SELECT *, first_value(log_id) OVER (PARTITION BY table_name, list_id
              ORDER BY update_time DESC NULLS LAST, log_id DESC) AS latest FROM {_VERSIONS}),
g AS (SELECT table_name, list_id, count(*) AS versions,
             count(*) FILTER (WHERE last_cmt_flg = 'Y') AS flagged,
             max(latest) AS latest_log_id, max(log_id) FILTER (WHERE last_cmt_flg = 'Y') AS flagged_id
      FROM v GROUP BY ALL)
SELECT table_name, list_id, CAST(versions AS BIGINT) AS versions, CAST(flagged AS BIGINT) AS flagged_versions,
       latest_log_id,
       CASE WHEN flagged = 0 THEN 'none_flagged' WHEN flagged > 1 THEN 'several_flagged'
            WHEN flagged_id <> latest_log_id THEN 'flag_not_latest' END AS issue
FROM g WHERE flagged <> 1 OR flagged_id <> latest_log_id"""

# Log ids on more than one row.
DUPLICATE_DELIVERIES_SQL = f"""
SELECT table_name, log_id, CAST(count(*) AS BIGINT) AS copies FROM ({_LOGS})
GROUP BY ALL HAVING count(*) > 1"""


def late_rows_sql(lag_days: int = 30) -> str:
    """Versions more than `lag_days` older than the newest earlier capture."""
    return f"""
WITH v AS (SELECT DISTINCT table_name, log_id, update_time FROM ({_LOGS}) WHERE update_time IS NOT NULL),
w AS (SELECT *, max(update_time) OVER (PARTITION BY table_name ORDER BY log_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM v)
SELECT table_name, log_id, update_time, prior_max,
       CAST(floor((epoch_us(prior_max) - epoch_us(update_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE update_time < prior_max - INTERVAL {lag_days} DAY"""


LATE_LOG_ROWS_SQL = late_rows_sql()


# Completed versions with their validity interval.
CONTACT_HISTORY_SCD2_SQL = f"""{contact_select_sql('a.role_type')},
       a.log_id, a.update_time AS valid_from, a.valid_to, a.valid_to IS NULL AS is_current
FROM (SELECT v.*, lead(v.update_time) OVER (PARTITION BY v.role_type, v.list_id ORDER BY v.update_time, v.log_id) AS valid_to
      FROM {_VERSIONS} v JOIN t_policy_change b ON v.policy_chg_id = b.policy_chg_id
      WHERE b.policy_chg_status = 2 AND v.update_time IS NOT NULL) a
LEFT JOIN t_address c ON a.address_id = c.address_id"""

# Each completed change with the policy holders' latest details before it.
NOTICE_CONTACTS_SQL = f"""
WITH v AS (
  SELECT policy_id, list_id, update_time, 0 AS kind, 0 AS log_id, src_rowid, NULL AS change_id, name, mobile_tel, email, address_id
  FROM t_policy_holder WHERE list_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT policy_id, list_id, update_time, 1, log_id, src_rowid, policy_chg_id, name, mobile_tel, email, address_id
  FROM t_policy_holder_log
  WHERE list_id IS NOT NULL AND policy_chg_id IN (SELECT policy_chg_id FROM t_policy_change WHERE policy_chg_status = 2)
), c AS (SELECT * FROM t_policy_change WHERE policy_chg_status = 2 AND finish_time IS NOT NULL),
f AS (
  SELECT c.policy_chg_id, v.* EXCLUDE (policy_id)
  FROM c JOIN v ON v.policy_id = c.policy_id AND v.update_time <= c.finish_time AND v.change_id IS DISTINCT FROM c.policy_chg_id
  QUALIFY row_number() OVER (PARTITION BY c.policy_chg_id, v.list_id
          ORDER BY v.update_time DESC, v.kind DESC, v.log_id DESC, v.src_rowid DESC) = 1
)
SELECT c.policy_chg_id, c.policy_id, c.finish_time, f.list_id, nullif(f.name, '') AS name, nullif(f.mobile_tel, '') AS mobile_tel,
       nullif({strip_sql('lower(f.email)')}, '') AS email, nullif({strip_sql('a.address_1')}, '') AS address_1
FROM c LEFT JOIN f ON c.policy_chg_id = f.policy_chg_id LEFT JOIN t_address a ON f.address_id = a.address_id"""
