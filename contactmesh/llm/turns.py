"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Blank turns and turns said before have to go; any turn may be
deleted, given the other role, or stand as it is, and empty turns may be
inserted. The cheapest repair is a shortest path over four states (what the
last turn put out was), found by the Viterbi recursion from the end: each turn
maps the costs still ahead in every state to the costs ahead before it.

A conversation can be longer than one task should hold, so it is cut into
chunks that run side by side. Each starts from speculative costs, as if the
conversation ended there. Fix-up passes then hand a chunk the costs of the one
behind it and rerun it from its end, up to the first turn at which old and new
costs differ by a constant: from there on the old ones hold, because only
differences matter. Few turns bring that about as a rule. With the costs of all
chunks stitched, a forward pass picks at every turn the edit that is first by
letter among the cheapest; chunks guess the state they begin in and are
corrected in the same way.

Turns are in order of turn (NULL first), then role, then text.

Defined cases: a NULL role or text counts as empty; roles go by their first
letter, and one with another letter than s, u or a can't stay; rows without a
conversation id are left out; repeated rows are turns of their own, of which
the later ones are duplicates; an empty table gives no rows; other columns are
not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.llm.words import WORD
from contactmesh.session import shared_dir

#: What was put out last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: A turn's code is its role plus four times its fault.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: Costs of edits, and of leaving a truncated turn in.
KEEP, INSERT, REROLE, DELETE, LEFT_TRUNCATED = 0, 2, 2, 3, 1

#: Edits by letter; a small one makes an assistant turn, a capital one a user turn.
LETTERS = {"D": "D", "I": "Ii", "K": "K", "R": "Rr"}

#: Turns of a chunk: two to the power of this.
CHUNK_BITS = 16

TRACED = T.StructType().add("edits", T.ArrayType(T.StringType())).add("state", T.IntegerType()).add("cost", T.LongType())

Costs = tuple[int, int, int, int]

#: Costs ahead at the end of a conversation: what is missing is inserted.
END: Costs = (0, 2 * INSERT, INSERT, 0)


def _answer(state: int) -> int:
    """The role that has to follow."""
    return ASSISTANT if state == USER else USER


def _moves(state: int, code: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of what can be done with a turn itself."""
    role, fault = code % 4, code // 4
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if role and role == (_answer(state) if role != SYSTEM or state != NOTHING else SYSTEM):
            yield "K", KEEP + extra, role
        yield "R", REROLE + extra, _answer(state)


@cache
def _ahead(code: int, after: Costs) -> Costs:
    """Costs ahead before a turn, from those after it."""
    costs = [min(cost + after[to] for _, cost, to in _moves(state, code)) for state in range(4)]
    for _ in range(2):  # at most two turns are inserted in a row
        costs = [min(cost, INSERT + costs[_answer(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


@cache
def _vectors() -> tuple[list[Costs], list[list[int]]]:
    """All costs that can lie ahead, up to a constant, and for each the number
    of the one before a turn of each code. There are sixteen."""
    found, before = [_relative(END)], []
    for costs in found:
        follow = [_relative(_ahead(code, costs)) for code in range(16)]
        found += [c for c in dict.fromkeys(follow) if c not in found]
        before.append([found.index(c) for c in follow])
    return found, before


def costs_ahead(codes: list[int], after: int, known: list[int] | None = None) -> list[int]:
    """Number of the costs before each turn and after the last. `known` is the
    result for another `after`; where both agree, the rest of it is taken over."""
    _, before = _vectors()
    costs = [after] * (len(codes) + 1)
    for i in range(len(codes) - 1, -1, -1):
        after = costs[i] = before[after][codes[i]]
        if known and known[i] == after:
            return known[: i + 1] + costs[i + 1 :]
    return costs


@cache
def _edit(state: int, code: int, after: int) -> tuple[str, int, int]:
    """(letters, next state, cost) of the first cheapest edits at a turn."""
    later = _vectors()[0][after]
    best, letters, spent = _ahead(code, later), "", 0
    while True:
        options = [(letter, cost, to) for letter, cost, to in _moves(state, code) if cost + later[to] == best[state]]
        if INSERT + best[_answer(state)] == best[state]:
            options.append(("I", INSERT, _answer(state)))
        letter, cost, to = min(options)
        letters += LETTERS[letter][to == ASSISTANT and letter in "IR"]
        state, spent = to, spent + cost
        if letter != "I":
            return letters, state, spent


def trace(codes: list[int], costs: list[int], state: int, last: bool) -> tuple[list[str], int, int]:
    """(letters of each turn, state at the end, cost) from a starting state."""
    edits, total = [], 0
    for code, after in zip(codes, costs[1:]):
        letters, state, cost = _edit(state, code, after)
        edits.append(letters)
        total += cost
    if last:
        missing = {SYSTEM: "Ii", USER: "i"}.get(state, "")
        edits[-1] += missing
        total += INSERT * len(missing)
    return edits, state, total


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(at, conv_id, turn, role, text, code): turns numbered by `at` in order,
    with their role and first fault. Long conversations span several tasks."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "role"))
    turns = rows.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text)
    order = ["conv_id", "turn", "role"]
    numbered = (
        turns.repartitionByRange(*order, F.substring("text", 1, 64))
        .sortWithinPartitions(*order, "text")
        .withColumn("at", F.monotonically_increasing_id())
        .checkpoint()
    )
    said = [F.col("conv_id"), F.col("role"), F.sha2("text", 256).alias("said")]
    first = numbered.groupBy(*said).agg(F.min("at").alias("first"))
    marked = numbered.select("*", said[2]).join(first, ["conv_id", "role", "said"])
    solid = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = (
        F.when(~F.col("text").rlike(WORD), BLANK)
        .when(F.col("at") > F.col("first"), DUPLICATE)
        .when(~solid.rlike(r"[.!?]\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    kind = F.coalesce(*[F.when(initial == letter, code) for letter, code in ROLES.items()], F.lit(0))
    return marked.select("at", "conv_id", "turn", "role", "text", (kind + 4 * fault).cast("int").alias("code"))


def _neighbours(chunks: DataFrame, value: Column, name: str) -> DataFrame:
    """`chunks` with a value of the chunk beside each; only the values move."""
    beside = chunks.select("conv_id", "chunk", value.alias(name))
    return chunks.join(beside, ["conv_id", "chunk"])


def _settle(chunks: DataFrame, run: Callable[[DataFrame], DataFrame], given: Column) -> DataFrame:
    """Run all chunks, then rerun those whose neighbour gives them something
    else (`given`) than they assumed, until all agree."""
    done = run(chunks).checkpoint()
    while True:
        told = _neighbours(done, given, "told")
        if told.where("told != assumed").isEmpty():
            return done
        done = run(told.withColumn("assumed", F.col("told")).drop("told")).checkpoint()


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _look_ahead(codes: pd.Series, assumed: pd.Series, known: pd.Series) -> pd.Series:
    return pd.Series(
        [costs_ahead(c.tolist(), int(a), None if k is None else k.tolist()) for c, a, k in zip(codes, assumed, known)], dtype=object
    )


@F.pandas_udf(TRACED)
def _trace(codes: pd.Series, costs: pd.Series, assumed: pd.Series, last: pd.Series) -> pd.DataFrame:
    found = [trace(c.tolist(), v.tolist(), int(a), bool(z)) for c, v, a, z in zip(codes, costs, assumed, last)]
    return pd.DataFrame(found, columns=["edits", "state", "cost"])


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """(conv_id, chunk, first, codes, edits, cost): for each chunk of a
    conversation the edits of its turns, `first` being the number of the first."""
    chunks = (
        turns.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk"))
        .agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "code"))).alias("coded"))
        .select("conv_id", "chunk", "first", F.col("coded.code").alias("codes"))
    )
    order = Window.partitionBy("conv_id").orderBy("chunk")
    ahead = _settle(
        chunks.select("*", F.lit(0).alias("assumed"), F.lit(None).cast("array<int>").alias("costs")),
        lambda c: c.withColumn("costs", _look_ahead("codes", "assumed", "costs")),
        F.coalesce(F.lead(F.col("costs")[0]).over(order), F.lit(0)),
    )
    placed = _neighbours(ahead, F.lead("chunk").over(order).isNull(), "last")
    placed = _neighbours(placed, F.lag("chunk").over(order).isNull(), "opens")
    guess = F.when(F.col("opens"), NOTHING).otherwise(ASSISTANT).alias("assumed")
    return _settle(
        placed.select("conv_id", "chunk", "first", "codes", "costs", "last", guess),
        lambda c: c.withColumn("traced", _trace("codes", "costs", "assumed", "last")),
        F.coalesce(F.lag("traced.state").over(order), F.lit(NOTHING)),
    ).select("conv_id", "chunk", "first", "codes", "traced.edits", "traced.cost")


def repaired_turns(turns: DataFrame, edited: DataFrame) -> DataFrame:
    """(conv_id, at, place, role, text) of the turns after the edits, in order
    of at and place."""
    edits = edited.select("first", F.posexplode("edits")).select((F.col("first") + F.col("pos")).alias("at"), F.col("col").alias("letters"))
    each = turns.join(edits, "at").select("*", F.posexplode(F.split("letters", "")).alias("place", "edit")).where("edit NOT IN ('', 'D')")
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("i", "r"), "assistant").otherwise(F.col("role"))
    text = F.when(F.upper("edit") == "I", "").otherwise(F.col("text"))
    return each.select("conv_id", "at", "place", role.alias("role"), text.alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over ``role:text`` lines. A digest has to see
    its lines in order, so a conversation goes through one task, line by line."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if digest is None or key != conv:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (conv, digest.hexdigest())))], schema)

    names = ["conv_id", "repaired_sha256"]
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    lines = turns.select(F.col("conv_id").cast("long"), "at", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")
    return sorted_lines.select("conv_id", "line").mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation of `rows` (conv_id, turn, role, text).

    gaps: turn numbers missing between the first and the last; blank,
    duplicate, truncated: turns by their first fault; illegal: neighbours whose
    roles can't follow each other; cost and audit: the cheapest repair, a letter
    an edit (Delete, Insert, Keep, Rerole); repaired_sha256: of its lines.
    """
    shared_dir(rows.sparkSession)
    turns = ordered_turns(rows).checkpoint()
    edited = cheapest_edits(turns)
    fault = F.shiftright("code", 2)
    gap = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(gap, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(fault == f).alias(name) for name, f in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
    )
    order = Window.partitionBy("conv_id").orderBy("chunk")
    joined = _neighbours(edited, F.lag(F.element_at("codes", -1)).over(order), "previous")
    roles = F.transform(F.filter(F.concat(F.array("previous"), "codes"), lambda c: c.isNotNull()), lambda c: c % 4)
    pairs = F.zip_with(F.slice(roles, F.lit(1), F.size(roles) - 1), F.slice(roles, F.lit(2), F.size(roles)), lambda a, b: 4 * a + b)
    legal = [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER]
    part = joined.select(
        "conv_id", "chunk", "cost", F.upper(F.array_join("edits", "")).alias("audit"), F.size(F.filter(pairs, lambda p: ~p.isin(legal))).alias("illegal")
    )
    repairs = part.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit"),
    )
    digests = text_digests(repaired_turns(turns, edited))
    return (
        counts.join(repairs, "conv_id")
        .join(digests, "conv_id", "left")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
    )
