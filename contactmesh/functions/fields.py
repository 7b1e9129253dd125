"""Column functions that clean contact fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 characters U+0000 to U+0020 (controls, tab, CR, LF and space): the set
# the loader strips from both ends of e-mails and addresses. U+3000 and U+00A0
# are not in it and survive.
ASCII_BLANKS = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends; inner ones stay."""
    return F.btrim(_col(c), F.lit(ASCII_BLANKS))


def empty_to_null(c: Column | str) -> Column:
    """Store '' as NULL, as a VARCHAR2 column does."""
    return F.nullif(_col(c), F.lit(""))


def normalize_email(c: Column | str) -> Column:
    """Lower-case (Unicode, no locale), strip outer blanks, '' becomes NULL."""
    return empty_to_null(strip_blanks(F.lower(_col(c))))


def trim_address(c: Column | str) -> Column:
    """Strip outer blanks, keep case and inner spaces, '' becomes NULL."""
    return empty_to_null(strip_blanks(c))


def truncate_to_day(c: Column | str) -> Column:
    """Midnight of the same calendar day, staying a zone-less timestamp."""
    return _col(c).cast("date").cast("timestamp_ntz")


def person_key(c: Column | str = "certi_code") -> Column:
    """Identify a person by certificate code: upper-cased, outer blanks
    stripped; NULL when nothing is left."""
    return empty_to_null(strip_blanks(F.upper(_col(c))))


def canonical_phone(c: Column | str = "mobile_tel") -> Column:
    """Digits-only form of a phone as keyed: strip outer blanks, drop '-',
    ' ', '(' and ')', turn a leading +886 into 0; NULL when empty."""
    compact = F.regexp_replace(strip_blanks(c), r"[-() ]", "")
    return empty_to_null(F.regexp_replace(compact, r"^\+886", "0"))


def is_mobile_number(c: Column) -> Column:
    """True for '09' followed by exactly eight ASCII digits."""
    return F.coalesce(c.rlike(r"^09[0-9]{8}\z"), F.lit(False))


def canonical_mobile(c: Column | str = "mobile_tel") -> Column:
    """Canonical phone when it is a mobile number, else NULL."""
    phone = canonical_phone(c)
    return F.when(is_mobile_number(phone), phone)


def email_domain(c: Column | str = "email") -> Column:
    """Part after the last '@'; the whole value without '@'; '' if '@' ends it."""
    return F.substring_index(_col(c), "@", -1)


def utf8_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes, the unit of the contact table's width limits."""
    return F.octet_length(_col(c))


def has_outer_blank(c: Column | str) -> Column:
    """True when the value starts or ends with a character U+0000 to U+0020."""
    return _col(c) != strip_blanks(c)
