"""Comparing the members of groups of any size, in tasks of a bounded size.

A group is cut into blocks of members by hash, and each pair of its blocks is
one unit of work, so a group with most of the rows becomes many units and a
small group is a single one. Units report which members hang together as a star
around the smallest, never as pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = ("group", "left", "right")


def block_units(members: DataFrame, blocks: Column, member: str) -> DataFrame:
    """`members` (with a column group) once for each unit that needs them:
    adds left and right, the unit's blocks, and block, the member's own."""
    own = F.pmod(F.xxhash64(F.col(member), F.lit(3)), blocks).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), blocks.cast("int") - 1),
        lambda b: F.struct(F.least(b, F.col("block")).alias("left"), F.greatest(b, F.col("block")).alias("right")),
    )
    return members.withColumn("block", own).withColumn("_unit", F.explode(others)).select("*", "_unit.*").drop("_unit")


def map_units(units: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply `work` to the rows of each unit. Partitions are sorted by unit and
    read in batches, so one unit at a time is in memory."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        made: list[pa.RecordBatch] = []
        for batch in _and_end(batches):
            rows = pa.Table.from_batches(held) if batch is None and held else None
            if batch is not None:
                if held and _unit_of(held[-1], -1) == _unit_of(batch, -1):
                    held.append(batch)  # all of it may belong to the unit that is open
                    continue
                rows = pa.Table.from_batches([*held, batch])
            if rows is None:
                continue
            keys = [rows[c].to_numpy() for c in UNIT]
            cuts = np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
            cuts = [0, *cuts.tolist(), *([rows.num_rows] if batch is None else [])]
            rows = rows.combine_chunks()
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1 and (found := work(rows.slice(a, b - a))) is not None and found.num_rows:
                    made.append(found)
            held = rows.slice(cuts[-1]).to_batches() if batch is not None else []
            if made:
                yield from pa.Table.from_batches(made).combine_chunks().to_batches()
                made = []

    dealt = units.repartition(*UNIT).sortWithinPartitions(*UNIT)
    return dealt.mapInArrow(run, schema)


def _and_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def _unit_of(batch: pa.RecordBatch, row: int) -> tuple:
    return tuple(batch.column(c)[row].as_py() for c in UNIT)


def stars(size: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of `size` members the first member of its component. `linked`
    compares two lists of members. Members that are reached are compared with
    those not yet reached only, so a dense group takes few comparisons."""
    first, left = np.full(size, -1), np.arange(size)
    while len(left):
        seed, front, left = left[0], left[:1], left[1:]
        first[seed] = seed
        while len(front) and len(left):
            hit = np.zeros(len(left), bool)
            for at in range(0, len(front), 256):
                open_ = np.flatnonzero(~hit)
                if not len(open_):
                    break
                hit[open_] = linked(front[at : at + 256], left[open_]).any(0)
            front, left = left[hit], left[~hit]
            first[front] = seed
    return first


def edges(nodes: np.ndarray, first: np.ndarray) -> pa.RecordBatch | None:
    """Members beside the first of their component, as rows (src, dst)."""
    leaf = np.flatnonzero(nodes[first] != nodes)
    return pa.record_batch([nodes[leaf], nodes[first[leaf]]], names=["src", "dst"]) if len(leaf) else None
