"""What one person's contact rows know of each other.

A person's newest value of a field is found with one combinable maximum per
person, so a person with very many rows reaches the shuffle as one partial row
a task, and is joined back to the rows; adaptive execution splits the rows of
such a person in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import canonical_phone
from contactmesh.operators.persons import with_person
from contactmesh.schema import ROLE_BENEFICIARY

#: Fields that a person's rows share, in the order of reports.
SHARED_FIELDS = ("mobile_tel", "email", "address_1")

#: A value is newer by these columns of its row, and then by itself.
NEWNESS = ("update_time", "scn", "row_id")


def newest(field: str, known: Column | None = None) -> Column:
    """The row columns and the value of the newest known value of a field."""
    known = F.col(field).isNotNull() if known is None else known
    return F.max(F.when(known, F.struct(*NEWNESS, F.col(field).alias("value")))).alias(f"newest_{field}")


def complete_contacts(contacts: DataFrame) -> DataFrame:
    """Each contact row with missing mobile number, e-mail and address taken
    from the person's rows that have one, each field from the newest of them,
    and the list of filled fields. Beneficiaries get no e-mail."""
    people = with_person(contacts)
    values = people.where(F.col("person").isNotNull()).groupBy("person").agg(*[newest(f) for f in SHARED_FIELDS])
    joined = people.join(values, "person", "left")
    missing = {f: F.col(f).isNull() & F.col(f"newest_{f}").isNotNull() for f in SHARED_FIELDS}
    missing["email"] &= F.col("role_type") != ROLE_BENEFICIARY
    filled = F.filter(F.array(*[F.when(missing[f], F.lit(f)) for f in SHARED_FIELDS]), lambda f: f.isNotNull())
    return joined.select(
        "role_type",
        "list_id",
        "row_id",
        *[F.when(missing[f], F.col(f"newest_{f}.value")).otherwise(F.col(f)).alias(f) for f in SHARED_FIELDS],
        filled.alias("filled"),
    )


def outdated_contacts(contacts: DataFrame) -> DataFrame:
    """Values that the same person has since replaced on another contact: one
    row per contact and field whose value differs from the person's newest and
    is older than it. Phone numbers are compared in canonical form."""
    people = with_person(contacts).where(F.col("person").isNotNull()).withColumn("phone", canonical_phone("mobile_tel"))
    compared = {"mobile_tel": "phone", "email": "email", "address_1": "address_1"}
    values = people.groupBy("person").agg(*[newest(f, F.col(by).isNotNull()) for f, by in compared.items()])
    fields = F.array(
        *[
            F.struct(
                F.lit(f).alias("column_name"),
                F.col(by).alias("compared"),
                F.col(f).alias("old_value"),
                F.col(f"newest_{f}.value").alias("new_value"),
                F.col(f"newest_{f}.update_time").alias("new_time"),
            )
            for f, by in compared.items()
        ]
    )
    rows = people.join(values, "person").select("role_type", "list_id", "policy_id", "update_time", F.inline(fields))
    new = F.when(F.col("column_name") == "mobile_tel", canonical_phone("new_value")).otherwise(F.col("new_value"))
    older = F.col("new_time").isNotNull() & (F.col("update_time").isNull() | (F.col("update_time") < F.col("new_time")))
    return rows.where((F.col("compared") != new) & older).select(
        "role_type", "list_id", "policy_id", "column_name", "old_value", "new_value", "new_time"
    )
