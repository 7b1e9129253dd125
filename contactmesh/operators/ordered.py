"""Order-dependent computations that stay balanced under skew.

A window partitioned by a business key (one party's versions, one log
table) sends each key to one task; when a key holds a large share of the
rows, that task holds it all. Here rows are instead range-partitioned on the
full sort order, so a hot key is split across tasks at sampled boundaries,
windows run per range partition, and partition boundaries are stitched with
one summary row per partition (a number bounded by the partition count, not
by the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_ordered(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by `order`, with their partition
    index in ``_part``; checkpointed so later passes see the same layout."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *_order(order))
        .sortWithinPartitions(*_order(order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )


def predecessor(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each column in `carry`: the value on the row just
    before in `order` within the same `group` (NULL for a group's first row),
    plus ``has_prev``.

    `order` must start with the group columns so that groups are contiguous;
    columns sort ascending with NULLs first.
    """
    ordered = range_ordered(df, order, partitions)
    w = Window.partitionBy("_part").orderBy(*_order(order))
    fields = list(group) + list(carry)
    local = ordered.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lp_{c}") for c in fields],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    # Last row of each partition, then, for each partition, the last row of
    # the nearest earlier non-empty partition.
    lasts = (
        ordered.groupBy("_part")
        .agg(F.max_by(F.struct(*fields), F.struct(*_order(order))).alias("last"))
        .collect()
    )
    lasts = sorted(lasts, key=lambda r: r["_part"])
    spark = df.sparkSession
    boundary_rows = []
    for prev, cur in zip(lasts, lasts[1:]):
        boundary_rows.append((cur["_part"], *[prev["last"][c] for c in fields]))
    schema = ", ".join(
        ["_part int"]
        + [f"`_bp_{c}` {ordered.schema[c].dataType.simpleString()}" for c in fields]
    )
    boundary = spark.createDataFrame(boundary_rows, schema)
    # One row per partition: a broadcast bounded by the partition count.
    joined = local.join(F.broadcast(boundary), "_part", "left")
    same_local = F.lit(True)
    same_boundary = F.lit(True)
    for g in group:
        same_local = same_local & F.col(f"_lp_{g}").eqNullSafe(F.col(g))
        same_boundary = same_boundary & F.col(f"_bp_{g}").eqNullSafe(F.col(g))
    has_local = ~F.col("_first") & same_local
    has_boundary = F.col("_first") & F.col(f"_bp_{group[0]}").isNotNull() & same_boundary
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(has_local, F.col(f"_lp_{c}"))
            .when(has_boundary, F.col(f"_bp_{c}"))
            .alias(f"prev_{c}")
            for c in carry
        ],
        (has_local | has_boundary).alias("has_prev"),
    )
    return out


def prior_running_max(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prior_max``: the greatest `value` among rows of the same `group`
    with a smaller `order` value (NULL when there is none).

    Within a range partition it is a running max over the preceding rows;
    across partitions, the max of each earlier partition of the same group
    is folded in from a per-partition summary.
    """
    ordered = range_ordered(df, [*group, order], partitions)
    # The window runs per (range partition, group): earlier rows of the same
    # group in this partition; earlier partitions are folded in below.
    w_group = Window.partitionBy("_part", *group).orderBy(F.col(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ordered.withColumn("_local_prior", F.max(value).over(w_group))
    summaries = ordered.groupBy("_part", *group).agg(F.max(value).alias("m")).collect()
    spark = df.sparkSession
    best: dict[tuple, object] = {}
    rows = []
    for r in sorted(summaries, key=lambda r: (tuple(r[g] for g in group), r["_part"])):
        key = tuple(r[g] for g in group)
        rows.append((r["_part"], *key, best.get(key)))
        m = r["m"]
        if m is not None and (best.get(key) is None or m > best[key]):
            best[key] = m
    vtype = ordered.schema[value].dataType.simpleString()
    schema = ", ".join(
        ["_part int"]
        + [f"`{g}` {ordered.schema[g].dataType.simpleString()}" for g in group]
        + [f"_part_prior {vtype}"]
    )
    # One row per (partition, group) present: bounded by partitions x groups.
    carried = spark.createDataFrame(rows, schema)
    joined = local.join(F.broadcast(carried), ["_part", *group], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest("_local_prior", "_part_prior").alias("prior_max"),
    )


def carry_forward(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``last_<c>`` for each column in `values`: its latest non-NULL value at
    or before the row in `order` within the same `group`.

    `order` must start with the group columns; columns sort ascending with
    NULLs first.
    """
    ordered = range_ordered(df, order, partitions)
    w = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"_local_{c}") for c in values])
    latest = [
        F.max_by(F.struct(*group, F.col(c).alias("value")), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c)
        for c in values
    ]
    summaries = sorted(ordered.groupBy("_part").agg(*latest).collect(), key=lambda r: r["_part"])
    before: dict[str, object] = dict.fromkeys(values)
    rows = []
    for r in summaries:
        rows.append((r["_part"], *before.values()))
        before.update({c: r[c] for c in values if r[c] is not None})
    keys = ", ".join(f"{g}: {ordered.schema[g].dataType.simpleString()}" for g in group)
    kinds = [f"_before_{c} struct<{keys}, value: {ordered.schema[c].dataType.simpleString()}>" for c in values]
    # One row per partition: a broadcast bounded by the partition count.
    carried = df.sparkSession.createDataFrame(rows, ", ".join(["_part int", *kinds]))

    def earlier(c: str) -> Column:
        same = F.lit(True)
        for g in group:
            same = same & F.col(f"_before_{c}.{g}").eqNullSafe(F.col(g))
        return F.when(same, F.col(f"_before_{c}.value"))

    return local.join(F.broadcast(carried), "_part", "left").select(
        *df.columns, *[F.coalesce(f"_local_{c}", earlier(c)).alias(f"last_{c}") for c in values]
    )
