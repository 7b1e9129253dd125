"""Jobs that compare a person's contact details across rows and with those of
others, and a copy of the contacts in which nobody can be recognised."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.loading import contact_rows
from contactmesh.jobs.sql import BASE_CONTACTS_SQL, KEYED_CONTACTS_SQL, MOBILE_SQL, PERSON_SQL, PHONE_SQL, with_contacts
from contactmesh.jobs.tables import UPSERTED_CONTACTS_SQL
from contactmesh.operators import completion, privacy, sharing
from contactmesh.plans.loads import contacts
from contactmesh.plans.maintenance import merge_current
from contactmesh.schema import BASE_TABLES, LOG_TABLES
from contactmesh.session import run_folder
from contactmesh.sources.tables import Sources


def complete_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded contacts with missing details filled from the same person's other rows."""
    return completion.complete_contacts(contact_rows(spark, folder))


def outdated_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact details that the same person has since replaced on another contact."""
    return completion.outdated_contacts(merge_current(contact_rows(spark, folder)))


def match_changed_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """For each committed change, how many other persons already use its details."""
    sources = Sources(spark, folder)
    changes = contacts(sources, LOG_TABLES, lineage=True).withColumnRenamed("load_key", "log_id")
    return sharing.match_changed_contacts(
        changes.dropDuplicates(["role_type", "log_id"]), contacts(sources, BASE_TABLES)
    ).select("role_type", "log_id", "list_id", "mobile_persons", "email_persons", "address_persons")


def merge_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every address with a representative for all ways of writing it."""
    return sharing.merge_addresses(Sources(spark, folder)("t_address"))


def pseudonymise_contacts(spark: SparkSession, folder: str, secret: bytes | None = None, output: str | None = None) -> DataFrame:
    """A copy of the loaded contacts with tokens in place of personal data.

    The same secret gives the same tokens in every run. Without one, a random
    secret is used and forgotten, so no other copy can be matched to this one.
    """
    copy = privacy.pseudonymise_contacts(contact_rows(spark, folder), secret or secrets.token_bytes(32))
    path = output or run_folder(spark, "pseudonymised") + "/contacts"
    copy.write.parquet(path)
    return spark.read.parquet(path)


_NEWEST = """n_{f} AS (SELECT person, {f} AS value, update_time FROM p WHERE person IS NOT NULL AND {known} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person ORDER BY update_time DESC NULLS LAST, scn DESC, row_id DESC NULLS LAST, {f} DESC) = 1)"""

# Each loaded row with its missing details filled.
COMPLETED_CONTACTS_SQL = with_contacts(
    f"""SELECT role_type, list_id, row_id, mobile_tel, email, address_1,
       list_filter([CASE WHEN new_mobile THEN 'mobile_tel' END, CASE WHEN new_email THEN 'email' END,
                    CASE WHEN new_address THEN 'address_1' END], lambda x: x IS NOT NULL) AS filled
FROM (WITH p AS (SELECT *, {PERSON_SQL} AS person FROM contacts),
{', '.join(_NEWEST.format(f=f, known=f) for f in ('mobile_tel', 'email', 'address_1'))}
SELECT role_type, list_id, row_id, coalesce(p.mobile_tel, m.value) AS mobile_tel,
       coalesce(p.email, CASE WHEN role_type <> 3 THEN e.value END) AS email, coalesce(p.address_1, a.value) AS address_1,
       p.mobile_tel IS NULL AND m.value IS NOT NULL AS new_mobile,
       p.email IS NULL AND e.value IS NOT NULL AND role_type <> 3 AS new_email,
       p.address_1 IS NULL AND a.value IS NOT NULL AS new_address
FROM p LEFT JOIN n_mobile_tel m ON p.person = m.person LEFT JOIN n_email e ON p.person = e.person
       LEFT JOIN n_address_1 a ON p.person = a.person)"""
)


def _outdated(field: str, compared: str) -> str:
    return f"""SELECT role_type, list_id, policy_id, '{field}' AS column_name, p.{field} AS old_value,
       n.value AS new_value, n.update_time AS new_time
FROM p JOIN n_{field} n ON p.person = n.person
WHERE {compared.format(x=f'p.{field}')} <> {compared.format(x='n.value')}
  AND n.update_time IS NOT NULL AND (p.update_time IS NULL OR p.update_time < n.update_time)"""


_PHONE = PHONE_SQL.replace("mobile_tel", "{x}").replace("{8}", "{{8}}")

# Details replaced on another contact of the person.
OUTDATED_CONTACTS_SQL = with_contacts(
    f"""SELECT * FROM (WITH p AS (SELECT *, {PERSON_SQL} AS person FROM contacts),
{', '.join(_NEWEST.format(f=f, known=k) for f, k in (('mobile_tel', PHONE_SQL), ('email', 'email'), ('address_1', 'address_1')))}
{_outdated('mobile_tel', _PHONE)}
UNION ALL
{_outdated('email', '{x}')}
UNION ALL
{_outdated('address_1', '{x}')})""",
    UPSERTED_CONTACTS_SQL,
)

# Other persons who use a changed detail.
MATCHED_CHANGES_SQL = f"""
WITH k AS (SELECT *, {PERSON_SQL} AS person, {MOBILE_SQL} AS mobile FROM ({BASE_CONTACTS_SQL})),
c AS (SELECT DISTINCT role_type, load_key AS log_id, list_id, email, address_1, {PERSON_SQL} AS person, {MOBILE_SQL} AS mobile
      FROM ({KEYED_CONTACTS_SQL}) WHERE source = 'log'),
m AS (SELECT c.role_type, c.log_id, count(DISTINCT k.person) AS n FROM c JOIN k ON c.mobile = k.mobile
      WHERE k.person IS DISTINCT FROM c.person GROUP BY ALL),
e AS (SELECT c.role_type, c.log_id, count(DISTINCT k.person) AS n FROM c JOIN k ON c.email = k.email
      WHERE k.person IS DISTINCT FROM c.person GROUP BY ALL),
a AS (SELECT c.role_type, c.log_id, count(DISTINCT k.person) AS n FROM c JOIN k ON c.address_1 = k.address_1
      WHERE k.person IS DISTINCT FROM c.person GROUP BY ALL)
SELECT c.role_type, c.log_id, c.list_id, coalesce(m.n, 0) AS mobile_persons, coalesce(e.n, 0) AS email_persons,
       coalesce(a.n, 0) AS address_persons
FROM c LEFT JOIN m USING (role_type, log_id) LEFT JOIN e USING (role_type, log_id) LEFT JOIN a USING (role_type, log_id)
WHERE coalesce(m.n, 0) + coalesce(e.n, 0) + coalesce(a.n, 0) > 0"""

# Addresses by their plain form.
MERGED_ADDRESSES_SQL = r"""
WITH f AS (SELECT address_id, nullif(regexp_replace(translate(translate(address_1,
    (SELECT string_agg(chr(CAST(i + 65248 AS INTEGER)), '' ORDER BY i) FROM range(33, 127) t(i)) || '臺',
    (SELECT string_agg(chr(CAST(i AS INTEGER)), '' ORDER BY i) FROM range(33, 127) t(i)) || '台'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\x00-\x20\x{A0}\x{3000}]', '', 'g'), '') AS form FROM t_address)
SELECT address_id, CASE WHEN form IS NULL THEN address_id ELSE min(address_id) OVER w END AS main_address_id,
       CASE WHEN form IS NULL THEN 1 ELSE count(*) OVER w END AS addresses
FROM f WINDOW w AS (PARTITION BY form)"""
