"""Source-data reports: why rows are dropped by the loads, and references
between source tables that point at nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.operators.skew import salted_join, salting_for
from contactmesh.plans.loads import default_skew_share, party_rows, union_all
from contactmesh.schema import (
    ADDRESS_TABLE,
    BASE_TABLES,
    CHANGE_TABLE,
    COMMITTED_FLAG,
    COMPLETED_CHANGE_STATUS,
    CONTRACT_TABLE,
    IN_FORCE_STATE,
    LOG_TABLES,
    PARTY_TABLES,
)
from contactmesh.sources.tables import Sources, select_columns


def _gate_summary(gate: DataFrame, key: str, code: str, wanted: int) -> DataFrame:
    """Per gate key: whether any row carries the kept code. Aggregated first,
    so a repeated gate key cannot multiply the party rows it is joined to."""
    return gate.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.bool_or(F.coalesce(F.col(code) == F.lit(wanted), F.lit(False))).alias("kept_code")
    )


def dropped_rows_report(
    sources: Sources,
    state: int = IN_FORCE_STATE,
    status: int = COMPLETED_CHANGE_STATUS,
    flag: str = COMMITTED_FLAG,
) -> DataFrame:
    """Per party table: rows read and the first gate that drops each row.

    Categories in order: null_key, bad_flag (logs), no_gate (no contract or
    policy change with that id, NULL ids included), wrong_state, kept.
    """
    share = default_skew_share(sources.spark)
    base_rows = union_all([party_rows(sources, t) for t in BASE_TABLES])
    hot, salts = salting_for(base_rows, "policy_id", share, inner=False)
    base = salted_join(
        base_rows,
        _gate_summary(select_columns(sources(CONTRACT_TABLE), ["policy_id", "liability_state"]),
                      "policy_id", "liability_state", state),
        "policy_id", "left", hot, salts,
    )
    log_rows = union_all([party_rows(sources, t) for t in LOG_TABLES])
    hot, salts = salting_for(log_rows, "policy_chg_id", share, inner=False)
    logs = salted_join(
        log_rows,
        _gate_summary(select_columns(sources(CHANGE_TABLE), ["policy_chg_id", "policy_chg_status"]),
                      "policy_chg_id", "policy_chg_status", status),
        "policy_chg_id", "left", hot, salts,
    )
    cols = ["table_name", "source", "list_id", "log_id", "last_cmt_flg", "kept_code"]
    rows = base.select(*cols).unionByName(logs.select(*cols))
    is_log = F.col("source") == "log"
    null_key = F.when(is_log, F.col("log_id").isNull()).otherwise(F.col("list_id").isNull())
    bad_flag = is_log & ~F.coalesce(F.col("last_cmt_flg") == F.lit(flag), F.lit(False))
    category = (
        F.when(null_key, "null_key")
        .when(bad_flag, "bad_flag")
        .when(F.col("kept_code").isNull(), "no_gate")
        .when(~F.col("kept_code"), "wrong_state")
        .otherwise("kept")
    )
    tagged = rows.select("table_name", category.alias("c"))
    report = tagged.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(F.col("c") == k).cast("long").alias(k)
          for k in ("null_key", "bad_flag", "no_gate", "wrong_state", "kept")],
    )
    names = sources.spark.createDataFrame([(t.name,) for t in PARTY_TABLES], "table_name string")
    return names.join(report, "table_name", "left").select(
        "table_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("rows_read", "null_key", "bad_flag", "no_gate", "wrong_state", "kept")],
    )


def references():
    """(source table, column, target table, target column) of each reference."""
    refs = [(t.name, "policy_id", CONTRACT_TABLE, "policy_id") for t in PARTY_TABLES]
    refs.append((CHANGE_TABLE, "policy_id", CONTRACT_TABLE, "policy_id"))
    refs += [(t.name, "address_id", ADDRESS_TABLE, "address_id") for t in PARTY_TABLES]
    refs += [(t.name, "policy_chg_id", CHANGE_TABLE, "policy_chg_id") for t in LOG_TABLES]
    base_of = {b.role_type: b.name for b in BASE_TABLES}
    refs += [(t.name, "list_id", base_of[t.role_type], "list_id") for t in LOG_TABLES]
    return refs


def orphan_references(sources: Sources) -> DataFrame:
    """Per reference: rows and distinct values that match nothing, and NULLs.

    References to one target are unioned and counted per value (map-side
    combined) before one join against the target's distinct ids, so each
    target is scanned and shuffled once.
    """
    by_target: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for src, col, tgt, tcol in references():
        by_target.setdefault((tgt, tcol), []).append((src, col))
    parts = []
    for (tgt, tcol), refs in by_target.items():
        values = union_all([
            select_columns(sources(src), [col]).select(
                F.lit(src).alias("table_name"), F.lit(col).alias("column_name"),
                F.col(col).cast("long").alias("v"),
            )
            for src, col in refs
        ])
        counted = values.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        ids = select_columns(sources(tgt), [tcol]).select(F.col(tcol).cast("long").alias("v")) \
            .where(F.col("v").isNotNull()).distinct().withColumn("hit", F.lit(True))
        matched = counted.join(ids, "v", "left")
        parts.append(
            matched.groupBy("table_name", "column_name").agg(
                F.lit(tgt).alias("target_table"),
                F.sum(F.when(F.col("v").isNotNull() & F.col("hit").isNull(), F.col("n")).otherwise(0))
                .cast("long").alias("orphan_rows"),
                F.count_if(F.col("v").isNotNull() & F.col("hit").isNull()).cast("long").alias("orphan_ids"),
                F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_rows"),
            )
        )
    listed = F.array(*[F.struct(*map(F.lit, r)) for r in ((s, c, t) for s, c, t, _ in references())])
    every = sources.spark.range(1).select(F.inline(listed).alias("table_name", "column_name", "target_table"))
    # A table without rows still has its references.
    found = every.join(union_all(parts), ["table_name", "column_name", "target_table"], "left")
    return found.na.fill(0, ["orphan_rows", "orphan_ids", "null_rows"])
