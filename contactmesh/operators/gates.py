"""Row gates and matches that decide which party rows a load keeps.

All comparisons follow SQL three-valued logic: a NULL on either side drops
the row. Joins are plain equi-joins; a repeated key on the right multiplies
rows, exactly as the database join of the loader would. Join strategy is left
to Catalyst and adaptive execution: a side is broadcast only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, otherwise the
join shuffles and adaptive skew handling splits a hot key (such as a large
group contract) across tasks. Given a list of hot keys, the contract and
address joins also salt them in the plan (see `contactmesh.operators.skew`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactmesh.operators.skew import salted_join
from contactmesh.schema import (
    COMMITTED_FLAG,
    COMPLETED_CHANGE_STATUS,
    IN_FORCE_STATE,
)


def key_in_range(key: Column | str, start: int, end: int) -> Column:
    """Half-open range test ``start <= key < end``; NULL is in no range."""
    k = F.col(key) if isinstance(key, str) else key
    return (k >= F.lit(start)) & (k < F.lit(end))


def filter_key_range(df: DataFrame, key: str, start: int, end: int) -> DataFrame:
    """Rows whose key lies in [start, end); pushed down to the Parquet scan."""
    return df.where(key_in_range(key, start, end))


def in_force_contracts(master: DataFrame, state: int = IN_FORCE_STATE) -> DataFrame:
    """Policy ids of contracts in the kept liability state (one per contract row)."""
    return master.where(F.col("liability_state") == F.lit(state)).select("policy_id")


def completed_changes(
    change: DataFrame, status: int = COMPLETED_CHANGE_STATUS
) -> DataFrame:
    """Ids of policy changes in the kept status (one per change row)."""
    return change.where(F.col("policy_chg_status") == F.lit(status)).select(
        "policy_chg_id"
    )


def filter_last_committed(log: DataFrame, flag: str = COMMITTED_FLAG) -> DataFrame:
    """Log rows flagged last committed; byte comparison, so 'y' and 'Y ' fail."""
    return log.where(F.col("last_cmt_flg") == F.lit(flag))


def join_contract(
    party: DataFrame, master: DataFrame, state: int = IN_FORCE_STATE, hot: Sequence = (), salts: int = 32
) -> DataFrame:
    """Base party rows matched to contracts in the kept state (inner join);
    rows of `hot` policy ids are spread over `salts` tasks."""
    return salted_join(party, in_force_contracts(master, state), "policy_id", "inner", hot, salts)


def join_policy_change(
    log: DataFrame, change: DataFrame, status: int = COMPLETED_CHANGE_STATUS, hot: Sequence = (), salts: int = 32
) -> DataFrame:
    """Log rows matched to policy changes in the kept status (inner join);
    rows of `hot` change ids (a change to a large group contract touches
    many parties) are spread over `salts` tasks."""
    return salted_join(log, completed_changes(change, status), "policy_chg_id", "inner", hot, salts)


def join_address(party: DataFrame, address: DataFrame, hot: Sequence = (), salts: int = 32) -> DataFrame:
    """Attach ``address_1``; unmatched rows survive with their own address_id.
    With `hot` address ids, their rows and rows without an address id are
    spread over `salts` tasks."""
    return salted_join(party, address.select("address_id", "address_1"), "address_id", "left", hot, salts)
