"""Removing passages that occur more than once in a corpus.

A window is a run of 35 words of one document. A word goes when it lies in a
window whose words also stand elsewhere, in another document or the same.

Equal windows have the same minimiser, the smallest hash among their runs of
five words, and neighbouring windows mostly share theirs. So each stretch of
windows with one minimiser travels as one packed string to the partition of
that minimiser. The string holds eight bytes for each window, its hash, which
is a third of what the words would take. In the partition the strings are
sorted by minimiser, their windows are sorted and counted, and only the places
of repeated windows travel on, to their documents.

Before anything travels, each block of text sorts its own windows. What repeats
inside the block is settled there, and one of the equal windows goes on to meet
other blocks; a passage that a third of all documents share reaches its
partition once for each block. Windows are told apart by two 64-bit hashes, in
a partition by the window's and the minimiser's.

A short phrase that very many documents have, each in other surroundings, would
bring all their different windows to one partition. So stretches are counted
first, by slots of minimisers, and where a slot has far more than its share,
each window travels alone, under a hash of its minimiser and itself: different
windows spread over all partitions, and equal ones still meet.

Defined cases: a NULL text has no words; a document shorter than a window keeps
all its words; repeated rows repeat each other's windows, so they lose them
all; columns of the input with the names written are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.llm.hashing import WINDOW_BASE, mix, window_hashes, word_bounds, word_hashes

WINDOW = 35
MINIMISER = 5
BLOCK_BYTES = 4_000_000
BLOCK_ROWS = 20_000

#: Counters of minimisers, and the stretches that any of them may have beside
#: twice the mean.
SLOTS = 1 << 16
SLOT_STRETCHES = 2_000

FIRST_BASE, SECOND_BASE = WINDOW_BASE, 0xA24BAED4963EE407

TRAVELLING = "bucket long, doc_id long, version int, start int, stop int, windows binary"
KINDS = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())


def _rows(*columns: object) -> pa.RecordBatch:
    names = [part.split()[0] for part in TRAVELLING.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, KINDS)], names=names)


class Block:
    """Words and windows of several texts; no window spans two of them."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        self.data = b"\n".join(texts)
        data = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = word_bounds(data)
        self.hashes = word_hashes(data, self.starts, self.ends)
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.first = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(sizes)]))
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        last = self.first[self.text + 1]
        self.at = np.flatnonzero(np.arange(len(self.text)) + window <= last)


def _repeats(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, given by two hashes: whether it repeats, and whether it
    is the first of its kind."""
    order = np.argsort(one, kind="stable")
    same = np.zeros(len(order) + 1, bool)
    a, b = order[1:], order[:-1]
    same[1:-1] = (one[a] == one[b]) & (two[a] == two[b])
    again, first = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order], first[order] = same[1:] | same[:-1], ~same[:-1]
    return again, first


def _minimisers(hashes: np.ndarray, window: int, size: int) -> np.ndarray:
    """For each window, the smallest hash of its runs of `size` words."""
    least, width, wanted = window_hashes(hashes, size), 1, window - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _stretches(keys: list[np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of stretches of consecutive places with equal keys."""
    if not len(at):
        return at, at
    cut = np.flatnonzero((np.diff(at) != 1) | np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1
    return np.concatenate([[0], cut]), np.concatenate([cut, [len(at)]]) - 1


def _packed(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """Binary strings with the values from each first to each last index; one
    begins where the one before ends."""
    ends = np.append(first, last[-1:] + 1).astype(np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows (doc_id, version, text) in lists of about BLOCK_BYTES of text."""
    held, length = [], 0
    for batch in batches:
        for doc, version, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
            data = text.as_py() or b""
            held.append((doc, version, data))
            length += len(data)
            if length >= BLOCK_BYTES:
                yield held
                held, length = [], 0
    if held:
        yield held


def _slots(least: np.ndarray) -> np.ndarray:
    return (least & np.uint64(SLOTS - 1)).astype(np.int64)


def crowded_slots(texts: DataFrame, window: int, size: int) -> np.ndarray:
    """For each slot, whether its minimisers have far more stretches than others."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for docs in _blocks(batches):
            block = Block([text for *_, text in docs], window)
            if len(block.at):
                least = _minimisers(block.hashes, window, size)[block.at]
                first, _ = _stretches([block.text[block.at], least], block.at)
                counts += np.bincount(_slots(least[first]), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["slot", "stretches"])

    sums = texts.mapInArrow(tally, "slot long, stretches long").groupBy("slot").agg(F.sum("stretches").alias("stretches"))
    found, counts = sums.toArrow(), np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["stretches"].to_numpy()
    return counts > SLOT_STRETCHES + 2 * counts.mean()


def _send(docs: list[tuple], window: int, size: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    ids, versions, texts = zip(*docs)
    block = Block(texts, window)
    if not len(block.at):
        return
    ids, versions = np.array(ids, np.int64), np.array(versions, np.int32)
    one, two = (window_hashes(block.hashes, window, base)[block.at] for base in (FIRST_BASE, SECOND_BASE))
    again, first = _repeats(one, two)
    at = block.at[again]
    a, b = _stretches([block.text[at]], at)
    text = block.text[at[a]]
    start, stop = at[a] - block.first[text], at[b] - block.first[text]
    yield _rows(mix(at[a].astype(np.uint64)).view(np.int64), ids[text], versions[text], start, stop, [None] * len(text))
    at = block.at[first]
    one, least = one[first], _minimisers(block.hashes, window, size)[at]
    alone = crowded[_slots(least)]
    least[alone] = mix(least[alone] ^ mix(one[alone]))
    least = least.view(np.int64)
    a, b = _stretches([block.text[at], least], at)
    text = block.text[at[a]]
    windows = _packed(one, a, b)
    yield _rows(least[a], ids[text], versions[text], at[a] - block.first[text], [None] * len(a), windows)


def _count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    settled = rows.filter(rows["windows"].is_null())
    yield from settled.to_batches()
    rows = rows.filter(rows["windows"].is_valid())
    if not rows.num_rows:
        return
    strings = rows["windows"].to_pylist()
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) // 8
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + rows["start"].to_numpy()[owner]
    again, _ = _repeats(np.frombuffer(b"".join(strings), np.uint64), rows["bucket"].to_numpy()[owner])
    place, owner = place[again], owner[again]
    a, b = _stretches([owner], place)
    ids, versions = (rows[c].to_numpy()[owner[a]] for c in ("doc_id", "version"))
    yield _rows(np.zeros(len(a), np.int64), ids, versions, place[a], place[b], [None] * len(a))


def travelling_windows(texts: DataFrame, window: int, size: int) -> DataFrame:
    """Rows of TRAVELLING: what repeats inside a block of text, and the windows
    that are to meet those of other blocks in their bucket."""
    crowded = crowded_slots(texts, window, size)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _blocks(batches):
            yield from _send(docs, window, size, crowded)

    return texts.mapInArrow(send, TRAVELLING)


def repeated_windows(docs: DataFrame, window: int = WINDOW, size: int = MINIMISER) -> DataFrame:
    """(doc_id, version, start, stop): stretches of window starts, counted in
    words, whose windows stand elsewhere too. `docs` has doc_id, version (a
    hash of the text) and text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_ROWS:
                continue
            rows = pa.Table.from_batches(held)
            buckets = rows["bucket"].to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last may go on
            if whole:
                yield from _count(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield from _count(pa.Table.from_batches(held))

    texts = docs.select("doc_id", "version", F.col("text").cast("binary").alias("text"))
    sent = travelling_windows(texts, window, size).repartition("bucket").sortWithinPartitions("bucket")
    return sent.mapInArrow(count, TRAVELLING).select("doc_id", "version", "start", "stop")


KEPT = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
)


def _remover(window: int):
    @F.pandas_udf(KEPT)
    def remove(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, starts, stops):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            kept = words
            if first is not None and len(first):
                covers = np.zeros(len(words) + 1, np.int64)
                np.add.at(covers, first, 1)
                np.add.at(covers, last + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(covers[:-1]) == 0)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=KEPT.names)

    return remove


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` with n_words, n_removed and kept, the words that stay joined by
    single spaces. Windows are judged on the input, not on what is left."""
    keyed = docs.drop("n_words", "n_removed", "kept").withColumn("_version", F.hash("text"))
    keyed = keyed.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    found = repeated_windows(keyed.select(F.col("_id").alias("doc_id"), F.col("_version").alias("version"), "text"), window)
    places = found.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops")
    )
    marked = keyed.join(places, ["_id", "_version"], "left").withColumn("_made", _remover(window)("text", "_starts", "_stops"))
    return marked.select(*[F.col(f"`{c}`") for c in docs.columns if c not in KEPT.names], "_made.*")
