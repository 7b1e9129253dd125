"""Mixing sources to target weights.

A training mix wants fixed shares per source, while the sources have the
sizes they have. The operator adds up the words of each source, turns the
weights into a target number of words, and repeats each document
floor(target / size) times plus one more copy with a probability equal to the
fraction that is left. The draw comes from a hash of the document, so a rerun
or a retried task takes the same copies.

The per-source totals are one combinable aggregation. The targets are written
as a small table, whose size tells Spark whether to broadcast it; if so, the
documents themselves are never shuffled. Everything is DataFrame operations.

Defined cases: a NULL source is a source of its own, last in order; a NULL or
blank text has no words, so it adds nothing to its source and follows the
source's rate; a source without any words has the rate 0; repeated rows with
equal id and text share one draw. The mix has the columns of its input,
whatever their names; in the plan, the names it writes stand for its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactmesh.llm.words import word_count
from contactmesh.session import run_folder

WEIGHTS = (5.0, 2.0, 1.0)
VOLUME = 1.5
MAX_REPEATS = 2.0


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Target words for each row of `sizes` (source, source_size).

    Sources in code point order, NULL last, take the weights in turn and share
    `volume` times all words. A target stops at `max_repeats` times the
    source's size, and what it leaves is shared out again by weight. The
    sources that stop are those with the lowest limit for their weight, so one
    ordered pass finds them: a source stops when its weight's share of what
    the sources before it left exceeds its limit.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_limit_by_weight", "_place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    ranked = (
        sizes.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_limit_by_weight", F.col("_limit") / F.col("_weight"))
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(volume)))
    )
    left = F.col("_all") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    stopped = ranked.withColumn(
        "_stops", F.col("_limit_by_weight") * F.sum("_weight").over(onwards) <= left
    )
    level = (F.col("_all") - F.coalesce(F.sum(F.when(F.col("_stops"), F.col("_limit"))).over(everything), F.lit(0.0))) / F.sum(
        F.when(~F.col("_stops"), F.col("_weight"))
    ).over(everything)
    target = F.when(F.col("_stops"), F.col("_limit")).otherwise(F.least(F.col("_weight") * level, F.col("_limit")))
    return stopped.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    volume: float = VOLUME,
    max_repeats: float = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """`docs` with size, source_size, target and copies, the number of times
    the mix takes each document."""
    own = ("size", "source_size", "target", "copies")
    sized = docs.drop(*own).withColumn("size", word_count(F.col("text")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    stored = f"{run_folder(docs.sparkSession, 'mix')}/targets"
    source_targets(totals, weights, volume, max_repeats).withColumnRenamed("source", "_of").write.parquet(stored)
    targets = docs.sparkSession.read.parquet(stored)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int"))
        .drop("_of")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with the
    columns of `docs`."""
    held = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    planned = plan_mix(held, **options).where(F.col("copies") > 0)
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
