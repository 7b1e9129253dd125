"""Load plans: from the party tables to contact rows.

A base load keeps party rows whose contract is in the in-force liability
state; a log load keeps last-committed log rows of completed policy changes
and never looks at the contract. Both then attach the address and project to
the contact columns.

Several party tables are loaded as one plan: the base tables are unioned and
matched to contracts once, the log tables are unioned and matched to policy
changes once, and the union of both is matched to addresses once. That is
three joins for any number of tables instead of two per table, and the plan
stays a single Catalyst tree, so filters and column pruning reach each scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.operators.gates import (
    filter_last_committed,
    join_address,
    join_contract,
    join_policy_change,
)
from contactmesh.operators.project import contact_columns, load_timestamp
from contactmesh.operators.skew import hot_key_counts, salt_count
from contactmesh.schema import (
    ADDRESS_TABLE,
    BASE_ROW_COLUMNS,
    CHANGE_TABLE,
    COMMITTED_FLAG,
    COMPLETED_CHANGE_STATUS,
    CONTRACT_TABLE,
    IN_FORCE_STATE,
    LOG_ROW_COLUMNS,
    PARTY_TABLES,
    PartyTable,
    party_table,
)
from contactmesh.sources.tables import Sources

# Session setting: share of rows above which a join key is salted.
SKEW_SHARE_CONF = "contactmesh.skew_share"
# Share used when the session has adaptive skew handling switched off.
FALLBACK_SKEW_SHARE = 0.01


def default_skew_share(spark) -> float | None:
    """The configured share; else, when adaptive execution or its skew-join
    split is off, a fallback share so hot keys are still salted; else None
    (adaptive execution splits skewed join partitions itself)."""
    configured = spark.conf.get(SKEW_SHARE_CONF, None)
    if configured:
        return float(configured)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    skew_join = spark.conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    return None if adaptive and skew_join else FALLBACK_SKEW_SHARE


def as_party_tables(tables: Iterable[PartyTable | str] | PartyTable | str) -> list[PartyTable]:
    if isinstance(tables, (PartyTable, str)):
        tables = [tables]
    return [t if isinstance(t, PartyTable) else party_table(t) for t in tables]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def party_rows(sources: Sources, table: PartyTable, extra: Iterable[str] = ()) -> DataFrame:
    """Rows of one party table with its role, table name and source kind.

    Log tables keep their log columns; base tables get them as NULL so that
    base and log rows can be unioned. One projection per table; column
    names resolve ignoring case.
    """
    own = LOG_ROW_COLUMNS if table.is_log else BASE_ROW_COLUMNS
    null_types = {"log_id": "BIGINT", "policy_chg_id": "BIGINT", "last_cmt_flg": "STRING"}
    exprs = [
        f"CAST({table.role_type} AS INT) AS role_type",
        f"'{table.name}' AS table_name",
        f"'{table.source}' AS source",
    ]
    exprs += [f"`{c}` AS {c}" if c in own else f"CAST(NULL AS {null_types[c]}) AS {c}" for c in LOG_ROW_COLUMNS]
    exprs += [f"`{c}`" for c in extra]
    return sources(table.name).selectExpr(*exprs)


def qualifying_base_rows(
    sources: Sources,
    tables: Iterable[PartyTable | str],
    state: int = IN_FORCE_STATE,
    hot_policies: Sequence = (),
    salts: int = 32,
) -> DataFrame | None:
    """Base rows with a key whose contract is in the kept state."""
    base = [t for t in as_party_tables(tables) if not t.is_log]
    if not base:
        return None
    rows = union_all([party_rows(sources, t) for t in base]).where(
        F.col("list_id").isNotNull()
    )
    return join_contract(rows, sources(CONTRACT_TABLE), state, hot_policies, salts)


def qualifying_log_rows(
    sources: Sources,
    tables: Iterable[PartyTable | str],
    status: int = COMPLETED_CHANGE_STATUS,
    flag: str = COMMITTED_FLAG,
    hot_changes: Sequence = (),
    salts: int = 32,
) -> DataFrame | None:
    """Flagged log rows with a key whose policy change is in the kept status."""
    logs = [t for t in as_party_tables(tables) if t.is_log]
    if not logs:
        return None
    rows = union_all([party_rows(sources, t) for t in logs]).where(
        F.col("log_id").isNotNull()
    )
    return join_policy_change(
        filter_last_committed(rows, flag), sources(CHANGE_TABLE), status, hot_changes, salts
    )


def qualifying_rows(
    sources: Sources,
    tables: Iterable[PartyTable | str] | PartyTable | str = PARTY_TABLES,
    state: int = IN_FORCE_STATE,
    status: int = COMPLETED_CHANGE_STATUS,
    flag: str = COMMITTED_FLAG,
    hot_policies: Sequence = (),
    salts: int = 32,
    hot_changes: Sequence = (),
    change_salts: int = 32,
) -> DataFrame:
    """Source rows that a load of `tables` keeps, before any field changes.

    Columns: role_type, table_name, source and the 13 log-row columns (NULL
    log columns for base rows).
    """
    tables = as_party_tables(tables)
    parts = [
        p
        for p in (
            qualifying_base_rows(sources, tables, state, hot_policies, salts),
            qualifying_log_rows(sources, tables, status, flag, hot_changes, change_salts),
        )
        if p is not None
    ]
    cols = ["role_type", "table_name", "source", *LOG_ROW_COLUMNS]
    return union_all([p.select(*cols) for p in parts])


def contacts(
    sources: Sources,
    tables: Iterable[PartyTable | str] | PartyTable | str = PARTY_TABLES,
    load_ts: dt.datetime | str | None = None,
    keep_time: bool = False,
    lineage: bool = False,
    state: int = IN_FORCE_STATE,
    status: int = COMPLETED_CHANGE_STATUS,
    flag: str = COMMITTED_FLAG,
    address: bool = True,
    skew_share: float | None = None,
) -> DataFrame:
    """Contact rows that loading `tables` produces, as one lazy plan.

    With `lineage`, the columns table_name, source and load_key (the range
    key: list_id of base rows, log_id of log rows) follow the 15 contact
    columns, for per-table and per-range reports.

    With `skew_share` (or the session setting ``contactmesh.skew_share``),
    policy ids, policy change ids and address ids holding at least that
    share of the party rows are found first (one pruned, combined count per key column) and
    salted in the three shuffled joins, with enough buckets to cut the hottest
    key into pieces of about one average shuffle partition; the rows are the
    same either way.

    Address ids are unique, so the join with addresses changes no other
    column; without `address` it is left out and address_1 is NULL.
    """
    tables = as_party_tables(tables)
    if skew_share is None:
        skew_share = default_skew_share(sources.spark)
    hot_policies: dict = {}
    hot_addresses: dict = {}
    hot_changes: dict = {}
    policy_salts = address_salts = change_salts = 1
    if skew_share:
        partitions = int(sources.spark.conf.get("spark.sql.shuffle.partitions"))
        raw = union_all([party_rows(sources, t) for t in tables])
        if any(not t.is_log for t in tables):
            hot_policies, n = hot_key_counts(raw.where(F.col("source") == "base"), "policy_id", skew_share)
            # Inner joins drop NULL keys before their shuffle.
            hot_policies.pop(None, None)
            policy_salts = salt_count(hot_policies, n, partitions)
        if any(t.is_log for t in tables):
            hot_changes, n = hot_key_counts(raw.where(F.col("source") == "log"), "policy_chg_id", skew_share)
            hot_changes.pop(None, None)
            change_salts = salt_count(hot_changes, n, partitions)
        if address:
            hot_addresses, n = hot_key_counts(raw, "address_id", skew_share)
            address_salts = salt_count(hot_addresses, n, partitions)
    rows = qualifying_rows(
        sources, tables, state, status, flag, list(hot_policies), policy_salts, list(hot_changes), change_salts
    )
    if address:
        with_address = join_address(rows, sources(ADDRESS_TABLE), list(hot_addresses), address_salts)
    else:
        with_address = rows.withColumn("address_1", F.lit(None).cast("string"))
    cols = contact_columns(F.col("role_type"), load_timestamp(load_ts), keep_time)
    if lineage:
        cols += [
            F.col("table_name"),
            F.col("source"),
            F.when(F.col("source") == "log", F.col("log_id"))
            .otherwise(F.col("list_id"))
            .alias("load_key"),
        ]
    return with_address.select(*cols)


def load_base(
    sources: Sources,
    table: PartyTable | str,
    load_ts: dt.datetime | str | None = None,
    keep_time: bool = False,
    state: int = IN_FORCE_STATE,
) -> DataFrame:
    """Contact rows of one base party table (role from the table)."""
    spec = as_party_tables(table)[0]
    if spec.is_log:
        raise ValueError(f"{spec.name} is a log table; use load_log")
    return contacts(sources, [spec], load_ts, keep_time, state=state)


def load_log(
    sources: Sources,
    table: PartyTable | str,
    load_ts: dt.datetime | str | None = None,
    keep_time: bool = False,
    status: int = COMPLETED_CHANGE_STATUS,
    flag: str = COMMITTED_FLAG,
) -> DataFrame:
    """Contact rows of one change-log party table (role from the table)."""
    spec = as_party_tables(table)[0]
    if not spec.is_log:
        raise ValueError(f"{spec.name} is a base table; use load_base")
    return contacts(sources, [spec], load_ts, keep_time, status=status, flag=flag)


def load_all(
    sources: Sources,
    load_ts: dt.datetime | str | None = None,
    keep_time: bool = False,
) -> DataFrame:
    """Multiset union of the six loads with one load time; no de-duplication."""
    return contacts(sources, PARTY_TABLES, load_ts, keep_time)
