"""Near-duplicate documents by an inverted join over signature coordinates.

A document is its set of five-word runs, and its signature keeps the smallest
hash of the set under each of 32 hash functions. Two documents agree in a
coordinate with a probability equal to their similarity.

Documents are posted under each coordinate and its value. Pairs of interest
agree in at least MATCHES coordinates, so of the lists a document is in, the
MATCHES - 1 longest can be skipped: such a pair still meets in another. What is
common to very many documents, like a licence text, is skipped that way, and
values that one document has alone never travel. A pair at a similarity of 0.75
agrees in fewer with a probability of two in a million.

32 coordinates bring such pairs together, but don't tell them from pages that
have half their text in common. So what a list counts are collisions of a finer
signature: 256 coordinates of half a byte each, which cost one pass over the
set, as each looks at its own part of the hashes. Pairs stay whose count is
within a few standard deviations of what a similarity of 0.75 gives.

What the lists link are candidates only. Each group of candidates is brought
together with its texts, and links are confirmed on the full sets. Documents
with equal sets go through all this as one. No step emits pairs: lists and
groups of any size are compared block by block and report components.

Defined cases: letters A-Z count as a-z; a text of fewer than five words is one
run; a NULL text or one without words links with nothing; rows that repeat an
id are judged each by its own text; rows without an id link with nothing and
are kept; columns of the input with the names written are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.llm.blocks import block_units, edges, map_units, stars
from contactmesh.llm.hashing import mix, window_hashes, word_bounds, word_hashes
from contactmesh.operators.graph import connected_components
from contactmesh.session import shared_dir

RUN = 5
SIMILARITY = 75  # per cent
COORDINATES = 32
MATCHES = 12

#: Coordinates of the fine signature, and how far below the expected number of
#: collisions a pair may be, in standard deviations.
FINE, DEVIATIONS = 256, 4.5

#: Members of a block of a list or a group, and set elements of a group's block.
LIST_BLOCK, GROUP_BLOCK, GROUP_ELEMENTS = 4096, 1024, 1_000_000

BLOCK_BYTES = 2_000_000
FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def run_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of the word runs of each text."""
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    runs = window_hashes(words, RUN)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
    return [
        np.unique(runs[a : b - RUN + 1]) if b - a >= RUN else window_hashes(words[a:b], b - a) if b > a else runs[:0]
        for a, b in zip(bounds, bounds[1:])
    ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest hash of each (non-empty) set under each hash function."""
    at = np.cumsum([0, *map(len, sets[:-1])])
    together = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(mix_by(together, f), at) for f in FACTORS], axis=1)


def mix_by(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    return (((hashes ^ (factor >> np.uint64(7))) * factor) >> np.uint64(33)).astype(np.int32)


def fine_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each (sorted, non-empty) set and each part of the range of hashes four
    bits of the smallest hash there, from 1 on; 0 where there is none. Two
    coordinates share a byte."""
    together = np.concatenate(sets)
    place = np.repeat(np.arange(len(sets)) * FINE, [len(s) for s in sets]) + (together >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    found = np.zeros(len(sets) * FINE, np.uint8)
    found[place[first]] = 1 + (together[first] & np.uint64(0xFFFFFFFF)) % np.uint64(15)
    return found[::2].reshape(len(sets), -1) << 4 | found[1::2].reshape(len(sets), -1)


def alike(fine: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows `a` collide often enough with which rows `b`. A quarter of the
    coordinates settles most pairs."""
    few = FINE // 4
    same = np.zeros((len(a), len(b)), np.uint8)
    for column in fine.T[:few]:
        same += column[a][:, None] == column[b]
    left, right = np.nonzero(same >= _least(np.array(few)))
    linked = np.zeros(same.shape, bool)
    for at in range(0, len(left), 50_000):
        i, j = left[at : at + 50_000], right[at : at + 50_000]
        x, y = fine[a[i]], fine[b[j]]
        empty = ((x | y) == 0).sum(1)
        linked[i, j] = (x == y).sum(1) - empty >= _least(FINE - empty)
    return linked


def _least(used: np.ndarray) -> np.ndarray:
    share = SIMILARITY / 100
    return share * used - DEVIATIONS * np.sqrt(share * (1 - share) * used) - 1


SKETCH = "doc_id long, n_shingles long, digest binary, signature array<int>, fine binary"


def _sketch(held: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    sets = run_sets([text for _, text in held])
    full = [i for i, s in enumerate(sets) if len(s)]
    signed, fine = [None] * len(sets), [None] * len(sets)
    if full:
        some = [sets[i] for i in full]
        for i, row, bits in zip(full, signatures(some), fine_signatures(some)):
            signed[i], fine[i] = row, bits.tobytes()
    return pa.record_batch(
        [
            pa.array([doc for doc, _ in held], pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array(signed, pa.list_(pa.int32())),
            pa.array(fine, pa.binary()),
        ],
        names=["doc_id", "n_shingles", "digest", "signature", "fine"],
    )


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, signature) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc, text.as_py() or b""))
                length += len(held[-1][1])
                if length >= BLOCK_BYTES or len(held) >= 5000:
                    yield _sketch(held)
                    held, length = [], 0
        if held:
            yield _sketch(held)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SKETCH)


def _matching(rows: pa.Table) -> pa.RecordBatch | None:
    """Components of a list under the collisions of fine signatures."""
    nodes = rows["node"].to_numpy()
    packed = np.frombuffer(b"".join(rows["fine"].to_pylist()), np.uint8).reshape(len(nodes), -1)
    fine = np.concatenate([packed >> 4, packed & 15], axis=1)
    return edges(nodes, stars(len(nodes), lambda a, b: alike(fine, a, b)))


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, component) of documents that may have a near-duplicate, from
    `classes` (node, signature, fine)."""
    value = F.transform("signature", lambda v, i: v.cast("long") * COORDINATES + i)
    posted = classes.select("node", F.explode(value).alias("group"))
    lists = posted.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    ranked = posted.join(lists, "group").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("members", "group"))).alias("of"))
    # Values of one document alone would be the first of its lists.
    ranked = ranked.where(F.size("of") >= MATCHES).withColumn("of", F.slice("of", F.lit(1), F.size("of") - (MATCHES - 1)))
    members = ranked.join(classes, "node").select("node", "fine", F.inline("of"))
    units = block_units(members, F.ceil(F.col("members") / LIST_BLOCK), "node")
    return connected_components(map_units(units, _matching, "src long, dst long"))


def _similar(rows: pa.Table) -> pa.RecordBatch | None:
    """Components of a group under the similarity of the full sets."""
    nodes = rows["node"].to_numpy()
    sets = run_sets(rows["text"].to_pylist())
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    owner, element = owner[shared], (np.cumsum(times > 1) - 1)[element[shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [low, low + width])
        has = np.zeros((len(sets), min(width, int(element[-1]) + 1 - low)), np.float32)
        has[owner[a:b], element[a:b] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes - common.astype(np.int64)
    similar = 100 * common.astype(np.int64) >= SIMILARITY * union
    return edges(nodes, stars(len(nodes), lambda a, b: similar[np.ix_(a, b)]))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of `docs`: rows
    with one component_id, the smallest id among them, are near-duplicates
    directly or through others, and the row with that id is kept."""
    shared_dir(docs.sparkSession)
    sketched = sketches(docs).checkpoint()
    linkable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = (
        linkable.groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("signature", "fine")], F.first("n_shingles").alias("elements"))
        .checkpoint()
    )
    groups = candidate_groups(classes.select("node", "signature", "fine")).checkpoint()
    sizes = (
        groups.join(classes, "node")
        .groupBy("component")
        .agg(F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK), F.ceil(F.sum("elements") / GROUP_ELEMENTS)).alias("blocks"))
    )
    members = groups.join(sizes, "component").select("node", F.col("component").alias("group"), "blocks")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    units = block_units(texts.join(members, "node"), F.col("blocks"), "node")
    links = map_units(units, _similar, "src long, dst long")
    found = connected_components(links).withColumnRenamed("component", "_found")
    labelled = classes.join(found, "node", "left").select("digest", F.coalesce("_found", "node").alias("_component"))
    rows = sketched.join(labelled, "digest", "left").withColumn(
        "component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("_component")).otherwise(F.col("doc_id"))
    )
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return rows.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
