"""Placing documents on shards through a filled lookup table.

Every shard has its own order of preference over the slots of a table whose
length is a prime. The shards take turns, each claiming its most preferred
slot that is still free, until the table is full. A document's hash picks a
slot, and the slot names the shard. Each shard owns the same number of slots
to within one, and when a shard joins or leaves, few documents move besides
those that have to (Eisenbud et al., 2016).

The table depends on the list of shards alone and has a fixed length, so it is
filled before the job and broadcast; placing a document is one hash and one
lookup, without a shuffle.

Defined cases: documents are placed by id, so repeated ids stay together; a
row with a NULL id is placed by its text, and one without either by a hash of
nothing; columns named slot or shard are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime some thousand times the usual number of shards keeps them even.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in `shards` of the shard that owns it."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most one for each slot")
    if any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be a prime, not {slots}")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        orders.append([start, step])
    owner, free = [-1] * slots, slots
    while free:
        for shard, order in enumerate(orders):
            while owner[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            owner[order[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    owners = F.from_json(F.lit(str(fill_slots(shards, slots))), "array<int>")
    names = F.array(*[F.lit(s) for s in shards])
    return spark.range(1).select(F.posexplode(owners).alias("slot", "_owner")).select(
        "slot", F.element_at(names, F.col("_owner") + 1).alias("shard")
    )


def assign_shards(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """`docs` with the slot and the name of the shard that each row goes to."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "slot").select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"
    )


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], slots: int = SLOTS) -> None:
    """Write each shard's documents under ``<path>/shard=<name>``. Adaptive
    execution cuts large shards into several files of about the advised size."""
    placed = assign_shards(docs, shards, slots).drop("slot")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
