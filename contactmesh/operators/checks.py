"""Constraint checks on contact rows.

Parquet tables cannot enforce NOT NULL, byte widths or a primary key, so each
constraint is a distributed job that returns its violations; enforcing
variants raise after reporting. Every check is one aggregation or a filter,
with map-side combining before any shuffle, so a hot key never lands in one
task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import has_outer_blank, utf8_length
from contactmesh.schema import BYTE_LIMITS, NOT_NULL_COLUMNS, PRIMARY_KEY
from contactmesh.session import run_folder

QUALITY_COLUMNS = ("name", "certi_code", "mobile_tel", "email", "address_1")


class ConstraintViolation(Exception):
    """Raised by enforcing checks when rows break a constraint."""


def violation_flags(df: DataFrame) -> list[tuple[str, str, Column, Column]]:
    """(column, kind, condition, byte length) for each constraint of a row."""
    flags = [(c, "null", F.col(c).isNull(), F.lit(None).cast("int")) for c in NOT_NULL_COLUMNS]
    for column, limit in BYTE_LIMITS.items():
        length = utf8_length(column)
        flags.append((column, "too_long", F.coalesce(length > limit, F.lit(False)), length))
    return flags


def has_violation(df: DataFrame) -> Column:
    """True when a contact row breaks any NOT NULL or width constraint."""
    flags = violation_flags(df)
    cond = flags[0][2]
    for _, _, c, _ in flags[1:]:
        cond = cond | c
    return cond


def violated_columns(df: DataFrame) -> Column:
    """Names of the columns a row violates, in table order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(col)) for col, _, cond, _ in violation_flags(df)]),
        lambda x: x.isNotNull(),
    )


def check_schema(df: DataFrame, enforce: bool = False) -> DataFrame:
    """One row per (contact row, violated column).

    Rows without a violation are filtered out first with a plain boolean
    expression, so only the rare bad rows reach the explode.
    """
    flags = violation_flags(df)
    entries = F.array(
        *[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("violation"),
                                  length.cast("int").alias("byte_length")))
            for col, kind, cond, length in flags
        ]
    )
    out = (
        df.where(has_violation(df))
        .select("role_type", "list_id", "row_id", F.explode(entries).alias("v"))
        .where(F.col("v").isNotNull())
        .select(
            F.col("role_type").cast("int").alias("role_type"),
            F.col("list_id").cast("long").alias("list_id"),
            "row_id",
            "v.column_name",
            "v.violation",
            "v.byte_length",
        )
    )
    if enforce and not out.isEmpty():
        raise ConstraintViolation("contact rows break the target schema")
    return out


def enforce_schema(df: DataFrame) -> DataFrame:
    """The rows unchanged, failing the job that consumes them on a violation.

    Use when writing: the check runs inside the write job itself.
    """
    return df.where(
        F.when(has_violation(df), F.raise_error(F.lit("contact row breaks the target schema")))
        .otherwise(F.lit(True))
    )


def check_primary_key(df: DataFrame, keys=PRIMARY_KEY, enforce: bool = False) -> DataFrame:
    """Keys occurring on two or more rows, with their number of rows.

    With `enforce`, repeated keys are written to a new folder under the shared
    folder, which the exception names.
    """
    out = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(
            F.col("role_type").cast("int").alias("role_type"),
            F.col("list_id").cast("long").alias("list_id"),
            "n_rows",
        )
    )
    if enforce and not out.isEmpty():
        report = run_folder(df.sparkSession, "repeated_keys")
        out.write.parquet(report)
        raise ConstraintViolation(f"primary key (role_type, list_id) repeats; keys are in {report}")
    return out


def pre_append_key_check(existing: DataFrame, incoming: DataFrame, keys=PRIMARY_KEY) -> DataFrame:
    """Keys of an incoming batch that would repeat after appending it.

    One aggregation over both sides tagged by origin (no join), so each key
    is counted with map-side combining and shuffled once.
    """
    tagged = existing.select(*keys, F.lit(1).alias("e"), F.lit(0).alias("i")).unionByName(
        incoming.select(*keys, F.lit(0).alias("e"), F.lit(1).alias("i"))
    )
    return (
        tagged.groupBy(*keys)
        .agg(F.sum("e").cast("long").alias("existing_rows"), F.sum("i").cast("long").alias("incoming_rows"))
        .where((F.col("incoming_rows") >= 1) & (F.col("existing_rows") + F.col("incoming_rows") >= 2))
        .select(
            F.col("role_type").cast("int").alias("role_type"),
            F.col("list_id").cast("long").alias("list_id"),
            "existing_rows",
            "incoming_rows",
        )
    )


def contact_field_quality(df: DataFrame, columns=QUALITY_COLUMNS) -> DataFrame:
    """Per role and field: rows, NULLs, values over the byte limit and values
    with outer blanks. One aggregation per role, unpivoted afterwards."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.coalesce(utf8_length(c) > BYTE_LIMITS[c], F.lit(False))).alias(f"{c}__wide"),
            F.count_if(F.coalesce(has_outer_blank(c), F.lit(False))).alias(f"{c}__pad"),
        ]
    per_role = df.groupBy("role_type").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__wide`, `{c}__pad`" for c in columns)
    return per_role.selectExpr(
        "CAST(role_type AS INT) AS role_type",
        "total_rows",
        f"stack({len(columns)}, {stack}) AS (column_name, null_rows, over_width_rows, padded_rows)",
    ).select(
        "role_type",
        "column_name",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("over_width_rows").cast("long").alias("over_width_rows"),
        F.col("padded_rows").cast("long").alias("padded_rows"),
    )
