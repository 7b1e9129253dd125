"""Conversation repair against a plain search over whole edit scripts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from contactmesh.llm import turns as T

ANSWER = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    said, found = set(), []
    for role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        kind = "blank" if not words else "duplicate" if (role, text) in said else "truncated" if words[-1][-1] not in ".!?" else ""
        found.append(kind)
        said.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, lines) by keeping the best script for each last role."""
    best = {"": (0, "", ())}
    for turn, fault in [*zip(rows, faults(rows)), (None, None)]:
        for _ in range(2):
            for last, (cost, audit, lines) in list(best.items()):
                new, made = ANSWER[last], NAMES[ANSWER[last]] + ":"
                best[new] = min(best.get(new, (99_999,)), (cost + 2, audit + "I", (*lines, made)))
        if turn is None:
            return min(best[last] for last in ("", "a") if last in best)
        (role, text), after = turn, {}
        for last, (cost, audit, lines) in best.items():
            options = [(last, (cost + 3, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if role[:1] == ANSWER[last] or (role[:1] == "s" and last == ""):
                    options.append((role[:1], (cost, audit + "K", (*lines, f"{role}:{text}"))))
                options.append((ANSWER[last], (cost + 2, audit + "R", (*lines, f"{NAMES[ANSWER[last]]}:{text}"))))
            for to, script in options:
                after[to] = min(after.get(to, (99_999,)), script)
        best = after


def conversations(seed: int, count: int, longest: int):
    """Made-up turns with wrong roles, blanks, repeats, NULLs and ties."""
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "no", f"Number {rng.randint(1, 99)}!", f"open {rng.random()}", " \n", "", None])
            rows.append((conv, rng.choice([turn, turn, None, turn + 1]), role, text))
    return rows


@pytest.mark.parametrize("bits, longest", [(16, 12), (2, 60), (0, 9)])
def test_report_equals_plain_search(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(T, "CHUNK_BITS", bits)  # short chunks: long conversations need fix-up passes
    rows = conversations(bits, 40, longest)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "Hello.")], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in T.repair_report(frame.repartition(3)).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn is not None, turn or 0, role is not None, role or "", text or ""))
    assert got.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        turns.sort()
        said, numbers = [t[3:] for t in turns], [t[1] for t in turns if t[0]]
        found, (cost, audit, lines) = faults(said), cheapest(said)
        r = got[conv]
        assert (r["cost"], r["audit"]) == (cost, audit)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [found.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        legal = [a[0][:1] + b[0][:1] in ("su", "ua", "au") for a, b in zip(said, said[1:])]
        assert r["illegal"] == legal.count(False)


def test_rerun_stops_where_costs_differ_by_a_constant():
    codes = [random.Random(1).randrange(16) for _ in range(500)]
    first, count = T.costs_ahead(codes, 0), len(T._vectors()[0])
    for after in range(count):
        assert T.costs_ahead(codes, after, first) == T.costs_ahead(codes, after)


def test_empty_table(spark):
    assert T.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string, cost long")).count() == 0
