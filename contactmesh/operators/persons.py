"""Person- and policy-level analytics over contact rows.

A person is identified by certificate code (upper-cased, outer blanks
stripped). Distinct counts are computed in two aggregation steps: first by
(group, member), then by group. Both steps combine on the map side, so a hot
group (a large group contract, an agent's shared mobile number, one person on
many policies) reaches the shuffle as one partial row per task rather than as
raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactmesh.functions.fields import canonical_mobile, email_domain, person_key


def with_person(df: DataFrame) -> DataFrame:
    return df.withColumn("person", person_key("certi_code"))


def role_count(role: Column | str = "role_type") -> Column:
    """Distinct roles of a group as a bit set: combinable on the map side."""
    r = F.col(role) if isinstance(role, str) else role
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), r.cast("int")))).cast("int")


def party_counts_per_policy(contacts: DataFrame) -> DataFrame:
    """Per policy: distinct holders, insured, beneficiaries, and its rows."""
    per_party = (
        contacts.where(F.col("policy_id").isNotNull())
        .groupBy("policy_id", "role_type", "list_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_party.groupBy("policy_id").agg(
        F.count_if(F.col("role_type") == 1).cast("long").alias("holders"),
        F.count_if(F.col("role_type") == 2).cast("long").alias("insured"),
        F.count_if(F.col("role_type") == 3).cast("long").alias("beneficiaries"),
        F.sum("n").cast("long").alias("contact_rows"),
    )


def parties_per_policy(contacts: DataFrame) -> DataFrame:
    """Per policy: distinct (role_type, list_id)."""
    return (
        contacts.where(F.col("policy_id").isNotNull())
        .select("policy_id", "role_type", "list_id")
        .distinct()
        .groupBy("policy_id")
        .agg(F.count(F.lit(1)).alias("parties"))
    )


def top_policies_by_parties(contacts: DataFrame, k: int = 10) -> DataFrame:
    """The k policies with most parties, ties to the smaller policy_id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of
    k rows per partition; the rank is numbered over those k rows only.
    """
    top = parties_per_policy(contacts).orderBy(F.desc("parties"), F.asc("policy_id")).limit(k)
    w = Window.orderBy(F.desc("parties"), F.asc("policy_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("policy_rank"),
        "policy_id",
        F.col("parties").cast("long").alias("parties"),
    )


def persons_multi_role(contacts: DataFrame) -> DataFrame:
    """Persons with rows in at least two roles."""
    per = (
        with_person(contacts)
        .where(F.col("person").isNotNull())
        .groupBy("person", "role_type", "policy_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per.groupBy("person")
        .agg(
            role_count().alias("roles"),
            F.count_distinct("policy_id").cast("long").alias("policies"),
            F.sum("n").cast("long").alias("contact_rows"),
        )
        .where(F.col("roles") >= 2)
        .select(F.col("person").alias("certi_code"), "roles", "policies", "contact_rows")
    )


def person_contact_profile(contacts: DataFrame) -> DataFrame:
    """Each person's latest contact details (greatest update_time, NULL
    lowest; ties to greater scn, then greater row_id), rows and roles.

    ``max_by`` over a struct key is a combinable aggregate, so no group is
    ever sorted or buffered whole.
    """
    people = with_person(contacts).where(F.col("person").isNotNull())
    latest = F.max_by(
        F.struct("name", "mobile_tel", "email", "address_1", "update_time"),
        F.struct("update_time", "scn", "row_id"),
    )
    return people.groupBy("person").agg(
        latest.alias("p"),
        F.count(F.lit(1)).alias("contact_rows"),
        role_count().alias("roles"),
    ).select(
        F.col("person").alias("certi_code"),
        "p.name",
        "p.mobile_tel",
        "p.email",
        "p.address_1",
        F.col("p.update_time").alias("last_update"),
        "contact_rows",
        "roles",
    )


def monthly_contact_updates(contacts: DataFrame) -> DataFrame:
    """Rows per role and calendar month of update time (NULL month kept)."""
    month = F.trunc(F.col("update_time").cast("date"), "month")
    return contacts.groupBy("role_type", month.alias("month")).agg(
        F.count(F.lit(1)).alias("contact_rows")
    )


def stale_contacts(contacts: DataFrame, cutoff: dt.datetime | str = "2020-01-01 00:00:00") -> DataFrame:
    """Persons whose latest update time is before `cutoff`, or unknown."""
    cut = F.lit(cutoff if isinstance(cutoff, str) else cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return (
        with_person(contacts)
        .where(F.col("person").isNotNull())
        .groupBy("person")
        .agg(F.max("update_time").alias("last_update"))
        .where(F.col("last_update").isNull() | (F.col("last_update") < cut))
        .select(F.col("person").alias("certi_code"), "last_update")
    )


def _shared_by_persons(rows: DataFrame, value: str, min_persons: int) -> DataFrame:
    per = rows.groupBy(value, "person").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(value).agg(
        F.count("person").cast("long").alias("persons"),
        F.sum("n").cast("long").alias("contact_rows"),
    ).where(F.col("persons") >= min_persons)


def shared_mobile_numbers(contacts: DataFrame, min_persons: int = 2) -> DataFrame:
    """Canonical mobile numbers given by at least `min_persons` persons."""
    rows = with_person(contacts).select(
        canonical_mobile("mobile_tel").alias("mobile"), "person"
    ).where(F.col("mobile").isNotNull())
    return _shared_by_persons(rows, "mobile", min_persons)


def shared_email_addresses(contacts: DataFrame, min_persons: int = 2) -> DataFrame:
    """Stored e-mails used by at least `min_persons` persons."""
    rows = with_person(contacts).select("email", "person").where(F.col("email").isNotNull())
    return _shared_by_persons(rows, "email", min_persons)


def address_households(contacts: DataFrame, min_persons: int = 2) -> DataFrame:
    """Stored addresses shared by at least `min_persons` persons."""
    rows = with_person(contacts).select("address_1", "person").where(F.col("address_1").isNotNull())
    return _shared_by_persons(rows, "address_1", min_persons)


def email_domain_counts(contacts: DataFrame) -> DataFrame:
    """Rows and persons per e-mail domain."""
    rows = with_person(contacts).where(F.col("email").isNotNull()).select(
        email_domain("email").alias("domain"), "person"
    )
    per = rows.groupBy("domain", "person").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("domain").agg(
        F.sum("n").cast("long").alias("contact_rows"),
        F.count("person").cast("long").alias("persons"),
    )


def contacts_per_role(contacts: DataFrame) -> DataFrame:
    """Per role and source kind: rows, distinct list_ids, repeated list_ids.

    `contacts` carries the ``source`` lineage column.
    """
    per_key = contacts.groupBy("role_type", "source", "list_id").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("role_type", "source").agg(
        F.sum("n").cast("long").alias("contact_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_keys"),
    )


def contact_reachability(contacts: DataFrame) -> DataFrame:
    """Per role: rows and persons reachable by a mobile number, an e-mail
    (a stored value with '@'), either, or neither. Two combinable steps:
    per (role, person), then per role."""
    rows = with_person(contacts).select(
        "role_type",
        "person",
        canonical_mobile("mobile_tel").isNotNull().alias("m"),
        F.coalesce(F.col("email").contains("@"), F.lit(False)).alias("e"),
    )
    per = rows.groupBy("role_type", "person").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("m").alias("nm"),
        F.count_if("e").alias("ne"),
        F.count_if(F.col("m") | F.col("e")).alias("na"),
    )
    return per.groupBy("role_type").agg(
        F.sum("n").cast("long").alias("contact_rows"),
        F.sum("nm").cast("long").alias("with_mobile"),
        F.sum("ne").cast("long").alias("with_email"),
        F.sum("na").cast("long").alias("with_any"),
        (F.sum("n") - F.sum("na")).cast("long").alias("with_none"),
        F.count("person").cast("long").alias("persons"),
        F.count_if(F.col("person").isNotNull() & (F.col("na") > 0)).cast("long").alias("reachable_persons"),
    )
