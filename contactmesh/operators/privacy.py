"""Tokens in place of personal data.

A token is the HMAC-SHA256 of a value under a secret, so equal values have equal
tokens, and nobody can find a value by trying all phone numbers or codes without
the secret. It is computed with Spark's own functions. The two keys derived
from the secret reach them as the one row of a subquery, since a literal would
show in query plans and event logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.functions.fields import canonical_phone, empty_to_null, person_key

#: Bytes of a block of the hash function, and the paddings of its two keys.
BLOCK, INNER, OUTER = 64, 0x36, 0x5C


def hash_keys(spark: SparkSession, secret: bytes) -> DataFrame:
    """One row with the inner and the outer key of a secret."""
    if not secret:
        raise ValueError("an empty secret would let anybody recompute the tokens")
    if len(secret) > BLOCK:
        raise ValueError(f"a secret has at most {BLOCK} bytes")
    padded = secret.ljust(BLOCK, b"\0")
    keys = [bytearray(b ^ pad for b in padded) for pad in (INNER, OUTER)]
    return spark.createDataFrame([tuple(keys)], "inner_key binary, outer_key binary")


def token(value: Column, field: str, keys: DataFrame) -> Column:
    """The value's token in a field, as 64 hexadecimal digits; NULL for NULL."""
    message = F.concat(F.lit(f"{field}:").cast("binary"), value.cast("binary"))
    inner = F.sha2(F.concat(keys.select("inner_key").scalar(), message), 256)
    return F.sha2(F.concat(keys.select("outer_key").scalar(), F.unhex(inner)), 256)


def pseudonymise_contacts(contacts: DataFrame, secret: bytes) -> DataFrame:
    """Contact rows with tokens for the person, name, phone number, e-mail and
    address. Keys, policy and update time stay."""
    keys = hash_keys(contacts.sparkSession, secret)
    originals = {
        "person": person_key("certi_code"),
        "name": empty_to_null("name"),
        "mobile_tel": canonical_phone("mobile_tel"),
        "email": empty_to_null("email"),
        "address_1": empty_to_null("address_1"),
    }
    tokens = [token(value, field, keys).alias(field) for field, value in originals.items()]
    return contacts.select("role_type", "list_id", "policy_id", *tokens, "update_time")
