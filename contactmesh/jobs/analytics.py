"""Analytics jobs over the contact rows of a full load and over the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.jobs.loading import contact_rows
from contactmesh.jobs.sql import (
    BASE_CONTACTS_SQL,
    KEYED_CONTACTS_SQL,
    LOG_CONTACTS_SQL,
    MOBILE_SQL,
    PERSON_SQL,
    with_contacts,
)
from contactmesh.operators import persons as P
from contactmesh.operators import reports
from contactmesh.operators.reports import references
from contactmesh.plans.loads import contacts
from contactmesh.schema import BASE_TABLES, LOG_TABLES, PARTY_TABLES
from contactmesh.session import job_load_ts
from contactmesh.sources.tables import Sources


def party_counts_per_policy(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Distinct holders, insured and beneficiaries loaded per contract."""
    return P.party_counts_per_policy(contact_rows(spark, folder, load_ts, address=False))


def top_policies_by_parties(spark: SparkSession, folder: str, k: int = 10, load_ts=None) -> DataFrame:
    """The contracts with the most loaded parties."""
    return P.top_policies_by_parties(contact_rows(spark, folder, load_ts, address=False), k)


def persons_multi_role(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Persons appearing in more than one role."""
    return P.persons_multi_role(contact_rows(spark, folder, load_ts, address=False))


def person_contact_profile(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Each person's most recent contact details across roles and policies."""
    return P.person_contact_profile(contact_rows(spark, folder, load_ts))


def monthly_contact_updates(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Loaded rows by role and month of update time."""
    return P.monthly_contact_updates(contact_rows(spark, folder, load_ts, address=False))


def stale_contacts(spark: SparkSession, folder: str, cutoff: str = "2020-01-01 00:00:00", load_ts=None) -> DataFrame:
    """Persons not updated since `cutoff`."""
    return P.stale_contacts(contact_rows(spark, folder, load_ts, address=False), cutoff)


def shared_mobile_numbers(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Mobile numbers given by more than one person."""
    return P.shared_mobile_numbers(contact_rows(spark, folder, load_ts, address=False))


def shared_email_addresses(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Stored e-mail addresses used by more than one person."""
    return P.shared_email_addresses(contact_rows(spark, folder, load_ts, address=False))


def email_domain_counts(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Rows and persons per e-mail domain."""
    return P.email_domain_counts(contact_rows(spark, folder, load_ts, address=False))


def address_households(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Stored addresses shared by several persons."""
    return P.address_households(contact_rows(spark, folder, load_ts))


def contacts_per_role(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Rows, distinct and repeated keys per role and source kind (six rows)."""
    ts = job_load_ts(spark, load_ts)
    summary = P.contacts_per_role(contacts(Sources(spark, folder), load_ts=ts, lineage=True, address=False))
    kinds = spark.createDataFrame(
        [(t.role_type, t.source) for t in PARTY_TABLES], "role_type int, source string"
    )
    return kinds.join(summary, ["role_type", "source"], "left").select(
        "role_type",
        "source",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("contact_rows", "distinct_keys", "repeated_keys")],
    )


def contact_reachability(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Rows and persons per role reachable by mobile, e-mail, either or neither."""
    return P.contact_reachability(contact_rows(spark, folder, load_ts, address=False))


def base_log_divergence(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Parties whose base contact row and latest log contact row disagree."""
    from contactmesh.operators.history import base_log_divergence as divergence

    ts = job_load_ts(spark, load_ts)
    sources = Sources(spark, folder)
    return divergence(contacts(sources, BASE_TABLES, ts), contacts(sources, LOG_TABLES, ts))


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per party table: rows read, rows dropped by each gate, rows kept."""
    return reports.dropped_rows_report(Sources(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References between source tables that point at nothing."""
    return reports.orphan_references(Sources(spark, folder))


_P = f"(SELECT {PERSON_SQL} AS person, * FROM contacts)"

# Distinct parties per role and rows per contract.
PARTY_COUNTS_PER_POLICY_SQL = with_contacts(
    """SELECT policy_id,
       CAST(count(DISTINCT list_id) FILTER (WHERE role_type = 1) AS BIGINT) AS holders,
       CAST(count(DISTINCT list_id) FILTER (WHERE role_type = 2) AS BIGINT) AS insured,
       CAST(count(DISTINCT list_id) FILTER (WHERE role_type = 3) AS BIGINT) AS beneficiaries,
       CAST(count(*) AS BIGINT) AS contact_rows
FROM contacts WHERE policy_id IS NOT NULL GROUP BY policy_id"""
)

# The ten contracts with most distinct parties.
TOP_POLICIES_SQL = with_contacts(
    """SELECT CAST(row_number() OVER (ORDER BY parties DESC, policy_id) AS INTEGER) AS policy_rank,
       policy_id, CAST(parties AS BIGINT) AS parties
FROM (SELECT policy_id, count(*) AS parties
      FROM (SELECT DISTINCT policy_id, role_type, list_id FROM contacts WHERE policy_id IS NOT NULL)
      GROUP BY policy_id)
QUALIFY policy_rank <= 10"""
)

# Persons in two or more roles.
PERSONS_MULTI_ROLE_SQL = with_contacts(
    f"""SELECT person AS certi_code, CAST(count(DISTINCT role_type) AS INTEGER) AS roles,
       CAST(count(DISTINCT policy_id) AS BIGINT) AS policies, CAST(count(*) AS BIGINT) AS contact_rows
FROM {_P} WHERE person IS NOT NULL GROUP BY person HAVING count(DISTINCT role_type) >= 2"""
)

# Latest contact details per person.
PERSON_PROFILE_SQL = with_contacts(
    f"""SELECT r.person AS certi_code, r.name, r.mobile_tel, r.email, r.address_1,
       r.update_time AS last_update, CAST(g.n AS BIGINT) AS contact_rows, CAST(g.roles AS INTEGER) AS roles
FROM (SELECT *, row_number() OVER (PARTITION BY person
        ORDER BY update_time DESC NULLS LAST, scn DESC, row_id DESC) AS rn
      FROM {_P} WHERE person IS NOT NULL) r
JOIN (SELECT person, count(*) AS n, count(DISTINCT role_type) AS roles
      FROM {_P} WHERE person IS NOT NULL GROUP BY person) g ON r.person = g.person
WHERE r.rn = 1"""
)

# Rows per role and month of update time.
MONTHLY_UPDATES_SQL = with_contacts(
    """SELECT role_type, CAST(date_trunc('month', update_time) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS contact_rows
FROM contacts GROUP BY ALL"""
)

# Persons whose latest update is before 2020 or unknown.
STALE_CONTACTS_SQL = with_contacts(
    f"""SELECT person AS certi_code, max(update_time) AS last_update
FROM {_P} WHERE person IS NOT NULL GROUP BY person
HAVING max(update_time) IS NULL OR max(update_time) < TIMESTAMP '2020-01-01 00:00:00'"""
)

# Mobile numbers of two or more persons.
SHARED_MOBILES_SQL = with_contacts(
    f"""SELECT mobile, CAST(count(DISTINCT person) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS contact_rows
FROM (SELECT {MOBILE_SQL} AS mobile, {PERSON_SQL} AS person FROM contacts)
WHERE mobile IS NOT NULL GROUP BY mobile HAVING count(DISTINCT person) >= 2"""
)

# E-mails of two or more persons.
SHARED_EMAILS_SQL = with_contacts(
    f"""SELECT email, CAST(count(DISTINCT person) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS contact_rows
FROM {_P} WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT person) >= 2"""
)

# Rows and persons per e-mail domain.
EMAIL_DOMAINS_SQL = with_contacts(
    f"""SELECT regexp_extract(email, '[^@]*$') AS domain, CAST(count(*) AS BIGINT) AS contact_rows,
       CAST(count(DISTINCT person) AS BIGINT) AS persons
FROM {_P} WHERE email IS NOT NULL GROUP BY 1"""
)

# Addresses of two or more persons.
HOUSEHOLDS_SQL = with_contacts(
    f"""SELECT address_1, CAST(count(DISTINCT person) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS contact_rows
FROM {_P} WHERE address_1 IS NOT NULL GROUP BY address_1 HAVING count(DISTINCT person) >= 2"""
)

# Rows, distinct and repeated keys per role and source kind.
CONTACTS_PER_ROLE_SQL = f"""
WITH k AS ({KEYED_CONTACTS_SQL}),
g AS (SELECT role_type, source, list_id, count(*) AS n FROM k GROUP BY ALL)
SELECT role_type, source, CAST(sum(n) AS BIGINT) AS contact_rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM g GROUP BY ALL"""

_DROPPED = "\nUNION ALL\n".join(
    [
        f"""SELECT '{t.name}' AS table_name,
       CASE WHEN a.list_id IS NULL THEN 'null_key' WHEN g.ok IS NULL THEN 'no_gate'
            WHEN NOT g.ok THEN 'wrong_state' ELSE 'kept' END AS c
FROM {t.name} a LEFT JOIN mb g ON a.policy_id = g.policy_id"""
        for t in BASE_TABLES
    ]
    + [
        f"""SELECT '{t.name}' AS table_name,
       CASE WHEN a.log_id IS NULL THEN 'null_key' WHEN a.last_cmt_flg IS DISTINCT FROM 'Y' THEN 'bad_flag'
            WHEN g.ok IS NULL THEN 'no_gate' WHEN NOT g.ok THEN 'wrong_state' ELSE 'kept' END AS c
FROM {t.name} a LEFT JOIN pc g ON a.policy_chg_id = g.policy_chg_id"""
        for t in LOG_TABLES
    ]
)

# Rows dropped by each gate, per party table.
DROPPED_ROWS_SQL = f"""
WITH mb AS (SELECT policy_id, bool_or(coalesce(liability_state = 0, false)) AS ok
            FROM t_contract_master WHERE policy_id IS NOT NULL GROUP BY 1),
pc AS (SELECT policy_chg_id, bool_or(coalesce(policy_chg_status = 2, false)) AS ok
       FROM t_policy_change WHERE policy_chg_id IS NOT NULL GROUP BY 1)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE c = 'null_key') AS BIGINT) AS null_key,
       CAST(count(*) FILTER (WHERE c = 'bad_flag') AS BIGINT) AS bad_flag,
       CAST(count(*) FILTER (WHERE c = 'no_gate') AS BIGINT) AS no_gate,
       CAST(count(*) FILTER (WHERE c = 'wrong_state') AS BIGINT) AS wrong_state,
       CAST(count(*) FILTER (WHERE c = 'kept') AS BIGINT) AS kept
FROM ({_DROPPED}) GROUP BY table_name"""

# Dangling references between source tables.
ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS table_name, '{col}' AS column_name, '{tgt}' AS target_table,
       CAST(count(*) FILTER (WHERE s.{col} IS NOT NULL AND t.v IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT s.{col}) FILTER (WHERE s.{col} IS NOT NULL AND t.v IS NULL) AS BIGINT) AS orphan_ids,
       CAST(count(*) FILTER (WHERE s.{col} IS NULL) AS BIGINT) AS null_rows
FROM {src} s LEFT JOIN (SELECT DISTINCT {tcol} AS v FROM {tgt}) t ON s.{col} = t.v"""
    for src, col, tgt, tcol in references()
)

# Reachability per role.
REACHABILITY_SQL = with_contacts(
    f"""SELECT role_type, CAST(count(*) AS BIGINT) AS contact_rows,
       CAST(count(*) FILTER (WHERE m) AS BIGINT) AS with_mobile,
       CAST(count(*) FILTER (WHERE e) AS BIGINT) AS with_email,
       CAST(count(*) FILTER (WHERE m OR e) AS BIGINT) AS with_any,
       CAST(count(*) FILTER (WHERE NOT (m OR e)) AS BIGINT) AS with_none,
       CAST(count(DISTINCT person) AS BIGINT) AS persons,
       CAST(count(DISTINCT person) FILTER (WHERE m OR e) AS BIGINT) AS reachable_persons
FROM (SELECT role_type, {PERSON_SQL} AS person, ({MOBILE_SQL}) IS NOT NULL AS m,
             coalesce(contains(email, '@'), false) AS e FROM contacts)
GROUP BY role_type"""
)

# Base rows and latest log rows that disagree.
BASE_LOG_DIVERGENCE_SQL = f"""
WITH b AS (SELECT * FROM ({BASE_CONTACTS_SQL})
           QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY scn DESC, row_id DESC) = 1),
l AS (SELECT * FROM ({LOG_CONTACTS_SQL})
      QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY scn DESC, row_id DESC) = 1)
SELECT b.role_type, b.list_id,
       b.mobile_tel IS DISTINCT FROM l.mobile_tel AS mobile_differs,
       b.email IS DISTINCT FROM l.email AS email_differs,
       b.address_1 IS DISTINCT FROM l.address_1 AS address_differs
FROM b JOIN l ON b.role_type = l.role_type AND b.list_id = l.list_id
WHERE b.mobile_tel IS DISTINCT FROM l.mobile_tel OR b.email IS DISTINCT FROM l.email
   OR b.address_1 IS DISTINCT FROM l.address_1"""
