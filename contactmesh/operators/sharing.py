"""Who else uses a contact detail, and which addresses are written in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import ASCII_BLANKS, canonical_mobile
from contactmesh.operators.persons import with_person

def _details(contacts: DataFrame, *keys: str) -> DataFrame:
    """(keys, person, kind, value): one row for each known contact detail."""
    values = {"mobile": canonical_mobile("mobile_tel"), "email": F.col("email"), "address": F.col("address_1")}
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()])
    return with_person(contacts).select(*keys, "person", F.inline(pairs)).where(F.col("value").isNotNull())


def match_changed_contacts(changes: DataFrame, known: DataFrame) -> DataFrame:
    """For each change, how many other persons have the same mobile number,
    e-mail or address among the known contacts; changes without any are left out.

    Persons are counted once for each value, and a change subtracts its own
    person if that is one of them. So a change meets one row for each of its
    values, however many persons share it.
    """
    keys = ("role_type", "log_id", "list_id")
    users = _details(known).where(F.col("person").isNotNull()).distinct().checkpoint()
    totals = users.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("persons"))
    own = users.withColumn("own", F.lit(1))
    others = (
        _details(changes, *keys)
        .join(totals, ["kind", "value"])
        .join(own, ["kind", "value", "person"], "left")
        .withColumn("others", F.col("persons") - F.coalesce("own", F.lit(0)))
    )
    counts = [
        F.sum(F.when(F.col("kind") == kind, F.col("others")).otherwise(0)).alias(f"{kind}_persons")
        for kind in ("mobile", "email", "address")
    ]
    return others.where("others > 0").groupBy(*keys).agg(*counts)


#: Full-width characters and their plain forms stand this far apart.
FULL_WIDTH = 0xFEE0


def address_form(address: Column) -> Column:
    """The text by which addresses are compared: plain instead of full-width
    characters, one form of the character for Tai, a-z for A-Z, no blanks."""
    plain = "".join(map(chr, range(0x21, 0x7F)))
    wide = "".join(chr(ord(c) + FULL_WIDTH) for c in plain)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    blanks = ASCII_BLANKS + "\u00a0\u3000"
    to = plain.translate({ord(c): c.lower() for c in capitals}) + "台" + capitals.lower()
    return F.translate(address, wide + "臺" + capitals + blanks, to)


def merge_addresses(addresses: DataFrame) -> DataFrame:
    """(address_id, main_address_id, addresses): the smallest id with the same
    address, and how many ids have it. Empty addresses equal no other. A form is
    counted by partial aggregation, and only forms that repeat are joined back."""
    forms = addresses.select("address_id", F.nullif(address_form(F.col("address_1")), F.lit("")).alias("form"))
    repeated = (
        forms.where(F.col("form").isNotNull())
        .groupBy("form")
        .agg(F.min("address_id").alias("main"), F.count(F.lit(1)).alias("addresses"))
        .where("addresses > 1")
    )
    return forms.join(repeated, "form", "left").select(
        "address_id", F.coalesce("main", "address_id").alias("main_address_id"), F.coalesce("addresses", F.lit(1)).cast("long").alias("addresses")
    )
