"""Contact values whose shape is rare for their field.

A value's shape maps Latin capitals to ``A``, small letters to ``a``, ASCII
digits to ``9``, CJK ideographs to ``C`` and white space to ``_``, then
collapses each run of one symbol to the symbol and ``+``: ``0912-345-678``
becomes ``9+-9+-9+`` and ``Tom@mail.example`` becomes ``Aa+@a+.a+``. The
shape frequencies of each field are learned from the rows themselves with one
aggregation; a value whose shape covers less than `min_share` of the
field's values is flagged for review, with the evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKED_FIELDS = ("name", "certi_code", "mobile_tel", "email", "address_1")


def value_shape(c: Column) -> Column:
    s = F.regexp_replace(c, r"[A-Z]", "A")
    s = F.regexp_replace(s, r"[a-z]", "a")
    s = F.regexp_replace(s, r"[0-9]", "9")
    s = F.regexp_replace(s, r"\p{IsHan}", "C")
    s = F.regexp_replace(s, r"\s", "_")
    return F.regexp_replace(s, r"(.)\1+", "$1+")


def learned_contact_anomaly(contacts: DataFrame, min_share: float = 0.001, fields=CHECKED_FIELDS) -> DataFrame:
    """One row per (contact row, field) whose value has a rare shape."""
    cells = contacts.select(
        "role_type",
        "list_id",
        "row_id",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("value")) for f in fields])
        ).alias("cell"),
    ).select("role_type", "list_id", "row_id", "cell.column_name", "cell.value")
    cells = cells.where(F.col("value").isNotNull()).withColumn("shape", value_shape(F.col("value")))
    shapes = cells.groupBy("column_name", "shape").agg(F.count(F.lit(1)).alias("shape_rows"))
    totals = shapes.groupBy("column_name").agg(F.sum("shape_rows").alias("field_rows"))
    # One total for each field.
    shares = shapes.join(F.broadcast(totals), "column_name").withColumn(
        "shape_share", F.col("shape_rows") / F.col("field_rows")
    )
    rare = shares.where(F.col("shape_share") < F.lit(min_share))
    # At most 1 / min_share shapes of a field are common. They hold nearly all
    # values, which go before the join, so it meets no hot shape.
    common = shares.where(F.col("shape_share") >= F.lit(min_share)).select("column_name", "shape")
    unusual = cells.join(F.broadcast(common), ["column_name", "shape"], "left_anti")
    return unusual.join(rare.select("column_name", "shape", "shape_rows", "shape_share"), ["column_name", "shape"]).select(
        "role_type", "list_id", "row_id", "column_name", "value", "shape",
        F.col("shape_rows").cast("long"), "shape_share",
    )
