"""Hot-key handling for shuffled joins.

When one key holds a large share of the rows (a group contract, an agent's
shared address), a shuffled join sends all of them to one task. Adaptive
execution splits such partitions at run time; this module does it in the
plan itself, for clusters where that is not enough or is switched off:

- `hot_keys` finds the keys holding at least `share` of the rows with one
  map-side combined count; at most 1/share keys can qualify, so the list
  that reaches the driver has a proven bound.
- `salted_join` spreads the rows of hot keys (and, for outer joins, rows
  with a NULL key when NULL is among them; they match nothing) over `salts`
  buckets, using a hash
  of the row so a retried task reproduces the same buckets, and replicates
  the other side's rows of hot keys once per bucket. The result is the same
  multiset of rows as the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

SALT = "_salt"


def hot_key_counts(df: DataFrame, key: str, share: float = 0.01) -> tuple[dict, int]:
    """Keys holding at least `share` of the rows, with their row counts, and
    the number of rows. NULL counts as a key (under None): an outer join
    sends all NULL-key rows to one task too. At most 1/share keys."""
    limit = max(1, int(1 / share))
    obs = Observation("hot_keys")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).observe(obs, F.sum("n").alias("total"))
    top = counts.orderBy(F.desc("n")).limit(limit).collect()
    total = int(obs.get.get("total") or 0)
    return {r[key]: r["n"] for r in top if total and r["n"] >= share * total}, total


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> list:
    """Non-NULL keys holding at least `share` of the rows."""
    return [k for k in hot_key_counts(df, key, share)[0] if k is not None]


def salt_count(hot: dict, total: int, partitions: int) -> int:
    """Buckets that cut the hottest key into pieces of about one average
    shuffle partition (at least 2)."""
    if not hot or not total:
        return 1
    per_task = max(1, total // max(1, partitions))
    return int(max(2, -(-max(hot.values()) // per_task)))


def _row_hash(df: DataFrame, exclude: Sequence[str]) -> Column:
    cols = [F.col(c) for c in df.columns if c not in exclude]
    return F.xxhash64(*cols) if cols else F.lit(0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot: Sequence,
    salts: int = 32,
) -> DataFrame:
    """`left.join(right, key, how)` with hot keys spread over `salts` tasks.

    A None in `hot` spreads the left rows with a NULL key (outer joins only;
    an inner join drops them before the shuffle anyway).
    """
    keys = [k for k in hot if k is not None]
    spread_nulls = how != "inner" and any(k is None for k in hot)
    if (not keys and not spread_nulls) or salts < 2:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(keys) if keys else F.lit(False)
    spread = (is_hot | F.col(key).isNull()) if spread_nulls else is_hot
    bucket = F.pmod(_row_hash(left, [key]), F.lit(salts)).cast("int")
    salted_left = left.withColumn(SALT, F.when(spread, bucket).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn(SALT, F.explode(copies))
    return salted_left.join(salted_right, [key, SALT], how).drop(SALT)


def salting_for(df: DataFrame, key: str, share: float | None, inner: bool = True) -> tuple[list, int]:
    """Hot keys of `df` and a salt count for joining on `key`, or no salting
    when `share` is None. Inner joins ignore NULL keys, outer ones spread them."""
    if not share:
        return [], 1
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot, total = hot_key_counts(df, key, share)
    if inner:
        hot.pop(None, None)
    return list(hot), salt_count(hot, total, partitions)
