from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from corpora import SCHEMA, documents

from contactmesh.llm.sharding import assign_shards, fill_slots, write_shards

SHARDS = [f"s{i}" for i in range(7)]


def test_slots_are_shared_evenly_and_few_move():
    owner = fill_slots(SHARDS, 1009)
    assert max(Counter(owner).values()) - min(Counter(owner).values()) <= 1
    fewer = fill_slots(SHARDS[:-1], 1009)
    stayed = sum(a == b for a, b in zip(owner, fewer) if a != 6)
    assert stayed > 0.8 * sum(a != 6 for a in owner)


def test_slots_match_turns_over_whole_preference_lists():
    for slots, shards in ((31, SHARDS), (7, SHARDS), (2, ["a"])):
        lists = []
        for name in shards:
            digest = hashlib.sha256(name.encode()).digest()
            start, step = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
            lists.append([(start + i * step) % slots for i in range(slots)])
            assert sorted(lists[-1]) == list(range(slots))
        claimed: dict[int, int] = {}
        for turn in range(slots):
            shard = turn % len(shards)
            claimed[next(s for s in lists[shard] if s not in claimed)] = shard
        assert fill_slots(shards, slots) == [claimed[s] for s in range(slots)]


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a"], 8)])
def test_bad_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        fill_slots(shards, slots)


def test_every_row_gets_the_shard_of_its_slot(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumnRenamed("lang", "shard")
    placed = assign_shards(docs, SHARDS, 1009).collect()
    owner = fill_slots(SHARDS, 1009)
    assert len(placed) == docs.count()
    assert all(r["shard"] == SHARDS[owner[r["slot"]]] for r in placed)
    assert assign_shards(docs.limit(0), SHARDS).count() == 0
    write_shards(docs, f"{tmp_path}/shards", SHARDS, 1009)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == docs.count()
