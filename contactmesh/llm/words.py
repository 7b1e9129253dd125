"""Words as every corpus operator counts them: runs of characters other than
space, tab, line feed, vertical tab, form feed and carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def column_or_null(columns: list[str], name: str, kind: str) -> Column:
    """The named column, or a typed NULL where the table lacks it."""
    return F.col(f"`{name}`") if name in columns else F.lit(None).cast(kind)
