from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from corpora import SCHEMA, documents
from tokenizers import Tokenizer

from contactmesh.llm.packing import SequencePacker, pack_documents


def test_ids_are_the_tokenizer_s_and_lie_in_one_piece_each(spark):
    rows = [*documents(), (900, "<|endoftext|> it's  \r\n 1234 ???  ", "en", "s", 1)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    for doc, text, *_ in rows:
        if doc in (None, 3):  # ids that several rows have
            continue
        ids = b"".join(bytes(p["ids"]) for p in sorted(found[doc], key=lambda p: p["start"]))
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert {p["doc_tokens"] for p in found[doc]} == {len(expected)}
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == at and p["length"] * 4 == len(p["ids"])
            at += p["length"]
        assert at <= 1024 and (at & (at - 1)) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_placement_keeps_the_sum_of_squares_least():
    rng, packer = np.random.default_rng(2), SequencePacker(64)
    for doc in range(500):
        size = int(rng.integers(1, 64))
        before = packer.level[1:64].copy()
        options = []
        for level in range(64 - size + 1):
            if level and not before[level - 1]:
                continue
            after = before.copy()
            if level:
                after[level - 1] -= 1
            if level + size < 64:
                after[level + size - 1] += 1
            options.append((after**2).sum())
        packer.add(doc, np.zeros(size, "<u4"))
        assert (packer.level[1:64] ** 2).sum() == min(options)
        assert [len(x) for x in packer.open[1:]] == packer.level[1:64].tolist()
