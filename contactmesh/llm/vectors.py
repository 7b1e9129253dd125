"""Near-duplicate embeddings through an index of pivot permutations.

Reference vectors, the pivots, are picked from a bounded sample so that no two
point the same way. Each vector is described by the pivots nearest to it, in
order. Close vectors see the same pivots nearby, so an inverted list for each
pivot, holding the vectors that have it among their nearest, brings them
together. Pairs that share at least SHARED of these pivots are retrieved and
verified by their cosine in double precision. Vectors of each length have pivots
of their own, so they meet no others.

As a pair has to share SHARED pivots, each vector skips the SHARED - 1 longest
of its lists, and the pair is counted in the shortest one it shares. Equal
vectors go through the index once, with their number. Lists are compared block
by block, so one that a common vector fills is spread over many tasks, and
tasks report counts and components, never pairs.

Defined cases: a vector that is NULL, empty or zero, or holds NULL or
non-finite components, links with nothing, nor do vectors of unequal length;
rows without an id link with nothing; repeated rows are vectors of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.llm.blocks import block_units, map_units, stars
from contactmesh.operators.graph import connected_components
from contactmesh.session import shared_dir

COSINE = 0.9
NEAREST = 10
SHARED = 2

#: Two pivots have a cosine below this, so a dense region has one of them.
APART = 0.5

#: The sample that pivots are picked from, for each pivot.
SAMPLE = 4

LIST_BLOCK = 1024


def usable() -> Column:
    """Whether a row has an id and a vector with a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def pick_pivots(classes: DataFrame, wanted: int) -> np.ndarray:
    """At most `wanted` unit vectors, each apart from the others."""
    sample = classes.orderBy(F.xxhash64("key"), "key").limit(SAMPLE * wanted).select("embedding").toPandas()
    pivots: list[np.ndarray] = []
    for vector in sample["embedding"]:
        vector = np.asarray(vector, np.float64)
        vector = vector / np.abs(vector).max()
        vector = vector / np.linalg.norm(vector)
        if len(pivots) < wanted and (not pivots or (np.stack(pivots) @ vector).max() < APART):
            pivots.append(vector)
    return np.stack(pivots)


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(pivots: dict[int, np.ndarray]) -> Column:
    """Positions of the nearest pivots, nearest first. `pivots` has those of
    each length of vectors; positions go on from one length to the next."""
    start = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist()))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest(embedding: pd.Series) -> pd.Series:
        found: list[np.ndarray | None] = [None] * len(embedding)
        sizes = embedding.map(len).to_numpy()
        for size in np.unique(sizes).tolist():
            of_size = np.flatnonzero(sizes == size)
            for at in range(0, len(of_size), 2000):
                rows = of_size[at : at + 2000]
                near = _directions(np.stack(embedding.iloc[rows])) @ pivots[size].T
                for row, order in zip(rows, np.argsort(-near, axis=1, kind="stable")[:, :NEAREST]):
                    found[row] = (order + start[size]).astype(np.int32)
        return pd.Series(found, dtype=object)

    return nearest("embedding")


COUNTED = "key long, links long, src long, dst long"


def _links(rows: pa.Table) -> pa.RecordBatch | None:
    """Verified links of a list's unit: their number by vector, and components."""
    table = {c: rows[c].combine_chunks() for c in ("key", "node", "copies", "block", "ranks", "embedding")}
    key, node, copies, block = (table[c].to_numpy() for c in ("key", "node", "copies", "block"))
    vectors, ranks = (table[c].flatten().to_numpy().reshape(len(key), -1) for c in ("embedding", "ranks"))
    here, left, right = rows["group"][0].as_py(), rows["left"][0].as_py(), rows["right"][0].as_py()
    vectors = _directions(vectors)
    linked = vectors @ vectors.T >= COSINE
    np.fill_diagonal(linked, False)
    if left != right:
        linked &= block[:, None] != block
    a, b = np.nonzero(np.triu(linked))
    counted = np.zeros(len(a), bool)
    for at in range(0, len(a), 100_000):
        x, y = ranks[a[at : at + 100_000]], ranks[b[at : at + 100_000]]
        shared = (x[:, :, None] == y[:, None, :]).any(2)
        first = np.where(shared, x, np.iinfo(np.int32).max).min(1)
        counted[at : at + 100_000] = (shared.sum(1) >= min(SHARED, ranks.shape[1])) & (first == here)
    a, b = a[counted], b[counted]
    if not len(a):
        return None
    links = np.bincount(a, copies[b], len(key)) + np.bincount(b, copies[a], len(key))
    linked[:] = False
    linked[a, b] = linked[b, a] = True
    first = stars(len(key), lambda x, y: linked[np.ix_(x, y)])
    some = np.flatnonzero(links)
    return pa.record_batch(
        [key[some], links[some].astype(np.int64), node[some], node[first[some]]], names=["key", "links", "src", "dst"]
    )


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors`."""
    shared_dir(vectors.sparkSession)
    classes = (
        vectors.select("vec_id", "embedding")
        .where(usable())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("key", F.xxhash64("embedding"))
        .checkpoint()
    )
    own = vectors.select("vec_id", F.when(usable(), F.xxhash64("embedding")).alias("key"))
    numbers = {r["size"]: r["count"] for r in classes.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()}
    if not numbers:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Lists grow with the square root of the number of vectors.
    pivots = {size: pick_pivots(classes.where(F.size("embedding") == size), 32 + 2 * math.isqrt(n)) for size, n in numbers.items()}
    described = classes.withColumn("near", nearest_pivots(pivots)).checkpoint()
    sizes = {r["near"]: r["count"] for r in described.select(F.explode("near").alias("near")).groupBy("near").count().collect()}
    order = sorted(range(sum(map(len, pivots.values()))), key=lambda p: (sizes.get(p, 0), p))
    rank = F.from_json(F.lit(str(np.argsort(order).tolist())), "array<int>")
    length = F.from_json(F.lit(str([sizes.get(p, 0) for p in order])), "array<int>")
    ranked = described.withColumn("ranks", F.array_sort(F.transform("near", lambda p: F.element_at(rank, p + 1)))).drop("near")
    posted = F.slice("ranks", F.lit(1), F.greatest(F.lit(1), F.size("ranks") - (SHARED - 1)))
    members = ranked.withColumn("group", F.explode(posted))
    units = block_units(members, F.ceil(F.element_at(length, F.col("group") + 1) / LIST_BLOCK), "key")
    found = map_units(units, _links, COUNTED).checkpoint()
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("src", "dst")).withColumnRenamed("node", "_node")
    labelled = (
        classes.join(links, "key", "left")
        .join(components, F.col("node") == F.col("_node"), "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    rows = own.join(labelled, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return rows.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
