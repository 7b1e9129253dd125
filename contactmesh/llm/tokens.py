"""Token counts of whole texts, by looking pre-tokens up instead of merging.

A byte-level tokenizer first cuts a text into pre-tokens (words with their
leading space, numbers, punctuation) and merges bytes inside each. The number
of ids of a text is thus the sum over its pre-tokens, and natural text repeats
few of them most of the time. Two tiers hold these numbers: a broadcast table
with the pre-tokens that are frequent in the whole corpus, and in each worker a
cache for the rest, which it encodes when it meets them.

The frequent ones are found in a pass over all texts. Every task sums up its
own words and sends one packed row with the most frequent, so no pre-token is
ever shuffled. The table only saves time: the counts are the tokenizer's
whatever it holds.

Defined cases: a NULL or empty text has no bytes and no tokens; each row is
counted on its own, whatever its id; an empty table gives no rows; other
columns of the input are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.llm.bytepairs import BytePairs, tokenizer_definition

LIMIT = 1024

#: Words that fill the broadcast table, and distinct words a task counts at once.
FREQUENT, COUNTED = 20_000, 400_000

#: Tasks that merge the summaries before these reach the driver.
MERGES = 32

SUMMARY = "part int, words array<string>, counts array<long>"


class FrequentWords:
    """The most frequent words of a stream, in bounded memory: when there are
    too many, the rarer half is forgotten."""

    def __init__(self) -> None:
        self.counts: Counter = Counter()

    def add(self, words: Iterable[str] | dict[str, int]) -> None:
        self.counts.update(words)
        if len(self.counts) > COUNTED:
            self.counts = Counter(dict(self.counts.most_common(COUNTED // 2)))

    def merge(self, batches: Iterable[pa.RecordBatch]) -> FrequentWords:
        for batch in batches:
            for words, counts in zip(batch.column("words").to_pylist(), batch.column("counts").to_pylist()):
                self.add(dict(zip(words, counts)))
        return self

    def summary(self, part: int) -> pa.RecordBatch:
        top = self.counts.most_common(FREQUENT)
        columns = [
            pa.array([part], pa.int32()),
            pa.array([[word for word, _ in top]], pa.list_(pa.string())),
            pa.array([[n for _, n in top]], pa.list_(pa.int64())),
        ]
        return pa.record_batch(columns, names=["part", "words", "counts"])


def frequent_words(docs: DataFrame) -> list[str]:
    """The words, cut at spaces, that all texts together have most often."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = FrequentWords()
        for batch in batches:
            for text in batch.column(0):
                found.add((text.as_py() or "").split(" "))
        yield found.summary(TaskContext.get().partitionId() % MERGES)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield FrequentWords().merge(batches).summary(0)

    summaries = docs.select(F.col("text").cast("string")).mapInArrow(count, SUMMARY)
    merged = summaries.repartition(MERGES, "part").mapInArrow(merge, SUMMARY)
    return [word for word, _ in FrequentWords().merge(merged.toArrow().to_batches()).counts.most_common(FREQUENT)]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of `docs`, by the
    tokenizer file at `tokenizer`."""
    definition = tokenizer_definition(tokenizer)
    pairs = BytePairs(definition)
    frequent = {piece: pairs.length(piece) for word in frequent_words(docs) for piece in pairs.pieces(f" {word}")}
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _counter(shared)(F.col("text").cast("string")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def _counter(shared: Broadcast) -> Callable[[Column], Column]:
    made: list[BytePairs] = []

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(BytePairs(*shared.value))
        return pd.Series([made[0].count(text) for text in texts], dtype="int64")

    return count
