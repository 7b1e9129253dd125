from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from contactmesh.llm.chat import canonical_turns, conversation_records, format_chat, format_records, parse_chat, unescape
from contactmesh.llm.jobs import formatted_conversations

# Made-up turns, with control strings of several templates inside.
PARTS = st.lists(st.sampled_from(["<|im_end|>", "</s>", "[INST]", "<<SYS>>", "<", "[", "\\", "|", "s>", "\n", "ok", "<\\", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\\n\n<|b"]), PARTS), max_size=5))
def test_round_trip(turns):
    text, loss = format_chat(turns)
    assert parse_chat(text) == turns
    assert [unescape(text[a:b]) for a, b in loss] == [t for role, t in turns if role == "assistant"]
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    assert "</s>" not in text and "[INST]" not in text


@pytest.mark.parametrize(
    "record, turns",
    [
        ({"messages": [{"role": "user", "content": "a"}], "id": 4}, [("user", "a")]),
        ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]}, [("user", "a"), ("assistant", "")]),
        ({"instruction": "a", "input": "b", "output": "c"}, [("user", "a\n\nb"), ("assistant", "c")]),
        ({"system": "s", "prompt": "a", "completion": "c"}, [("system", "s"), ("user", "a"), ("assistant", "c")]),
        ({"data": {"dialog": [{"speaker": "bot", "utterance": "a"}]}}, [("assistant", "a")]),
        ({"messages": []}, []),
        ({"unknown": 1}, None),
        ("text", None),
    ],
)
def test_layouts(record, turns):
    assert canonical_turns(json.dumps(record)) == turns


def test_tables_of_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (2, 0, None, "x"), (None, 0, "user", "a"), (None, 0, "user", "b"), (1, 1, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(formatted_conversations(table).collect(), key=str)
    assert sorted((r["conv_id"] or -9, r["n_turns"]) for r in found) == [(-9, 1), (-9, 1), (1, 3), (2, 1)]
    assert formatted_conversations(table.limit(0)).count() == 0
    broken = spark.createDataFrame([("{",), (None,)], "record string")
    assert [r["formatted"] for r in format_records(broken).collect()] == [None, None]
    assert conversation_records(table).count() == 4
