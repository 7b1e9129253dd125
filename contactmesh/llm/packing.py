"""Packing tokenized documents into training sequences of a fixed length.

Documents arrive in a stream and are placed at once, by the sum-of-squares
rule (Csirik et al., 2006): among the fill levels of the sequences that are
open, and a new sequence, choose the one after which the sum of the squared
numbers of open sequences per level is smallest. An array with the number of
open sequences at each level is all the rule needs. It keeps the levels
varied, so that a later piece finds a sequence it completes.

A document longer than a sequence first fills whole sequences, and only what
is left over is placed. When a partition ends, what its open sequences hold is
cut anew into full sequences; the last tokens go to sequences whose lengths
are powers of two, which need no padding.

Each Spark partition packs its own documents: no shuffle, no shared state, and
memory for the open sequences alone. Sequence ids carry the partition's number
in their upper bits.

Defined cases: a NULL or empty text is the end-of-document id alone; each row
is a document of its own, whatever its id; an empty table gives no rows; only
doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactmesh.llm.bytepairs import BytePairs, tokenizer_definition

LENGTH = 1024
END = 0

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class SequencePacker:
    """Open sequences and the number of them at each fill level."""

    def __init__(self, length: int = LENGTH, first_id: int = 0) -> None:
        self.length, self.next_id = length, first_id
        self.level = np.zeros(length + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(length)]
        self.levels = np.arange(length + 1)

    def best_level(self, size: int) -> int:
        """Level (0: a new sequence) that keeps the sum of squares least; on a
        tie the fullest."""
        room = self.length - size
        after = 2 * self.level[size:] + 1
        after[room] = 0  # a full sequence is open no longer
        cost = after - np.where(self.levels[: room + 1] > 0, 2 * self.level[: room + 1] - 1, 0)
        cost[(self.level[: room + 1] == 0) & (self.levels[: room + 1] > 0)] = np.iinfo(np.int64).max
        return int(room - np.argmin(cost[::-1]))

    def close(self, pieces: list) -> list[tuple]:
        rows, offset = [], 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1
        return rows

    def add(self, doc: int | None, ids: np.ndarray) -> list[tuple]:
        """Place a document; the pieces of the sequences that this completes."""
        total, rows = len(ids), []
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            rows += self.close([(doc, start, ids[start : start + self.length], total)])
        if whole == total:
            return rows
        size = total - whole
        at = self.best_level(size)
        pieces = self.open[at].pop() if at else []
        self.level[at] -= at > 0
        pieces.append((doc, whole, ids[whole:], total))
        if at + size == self.length:
            return rows + self.close(pieces)
        self.open[at + size].append(pieces)
        self.level[at + size] += 1
        return rows

    def finish(self) -> Iterator[tuple]:
        """Cut what is open into full sequences and lengths of powers of two."""
        rest = [piece for level in self.open for pieces in level for piece in pieces]
        left = sum(len(ids) for _, _, ids, _ in rest)
        pieces, room = [], 0
        for doc, start, ids, total in rest:
            while len(ids):
                room = room or min(self.length, 1 << (left.bit_length() - 1))
                take = ids[:room]
                pieces.append((doc, start, take, total))
                ids, start = ids[len(take) :], start + len(take)
                room, left = room - len(take), left - len(take)
                if not room:
                    yield from self.close(pieces)
                    pieces = []


_encoders: dict[str, BytePairs] = {}


def _encoder(definition: str) -> BytePairs:
    """The tokenizer, built once in each Python worker."""
    if definition not in _encoders:
        _encoders[definition] = BytePairs(definition)
    return _encoders[definition]


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = [part.split()[0] for part in PIECES.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pieces of documents in sequences of at most `length` token ids.

    `tokenizer` is a byte-level tokenizer file (default: byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names). A control string in a text is the one
    id that the file gives it. Returns, for each piece, doc_id, start (ids of
    its document before it), length, ids (little-endian unsigned 32-bit), doc_tokens (with
    the end id), sequence_id and offset in the sequence.
    """
    definition = tokenizer_definition(tokenizer)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition).ids
        packer = SequencePacker(length, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(end)
                rows += packer.add(doc, np.array(ids, "<u4"))
                if len(rows) >= 2000:
                    yield _table(rows)
                    rows = []
        for row in packer.finish():
            rows.append(row)
            if len(rows) >= 2000:
                yield _table(rows)
                rows = []
        if rows:
            yield _table(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
