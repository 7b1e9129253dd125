"""Token counts against the tokenizer itself in its default setting."""

from __future__ import annotations

import os

from corpora import SCHEMA, documents
from tokenizers import Tokenizer

from contactmesh.llm import tokens
from contactmesh.llm.bytepairs import SETTLED, BytePairs, tokenizer_definition


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_are_the_tokenizer_s(spark, monkeypatch):
    monkeypatch.setattr(tokens, "FREQUENT", 50)  # most pre-tokens miss the table
    odd = ["<|endoftext|>", "a <|endoftext|><|endoftext|> it's\r\n\r\n  1234 ???  ", "՘ new ꟏ letters \U000187f8", "x" * 5000, " 　   "]
    rows = [*documents(), *((700 + i, t, None, None, None) for i, t in enumerate(odd))]
    got = sorted(map(tuple, tokens.count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()), key=str)
    tokenizer = library()
    expected = []
    for doc, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc, len((text or "").encode()), n, n > 1024))
    assert got == sorted(expected, key=str)


def test_settled_characters_are_cut_alike():
    pairs, cut = BytePairs(tokenizer_definition()), library().pre_tokenizer
    for low, high in SETTLED:
        for at in {low, high, *range(low, high, 97)} - set(range(0xD800, 0xE000)):
            text = "a{0}1{0}!{0} {0}{0}a  {0}.".format(chr(at))
            assert pairs.pieces(text) == [text[a:b] for _, (a, b) in cut.pre_tokenize_str(text)], hex(at)


def test_frequent_words_stay_in_a_bounded_counter(monkeypatch):
    monkeypatch.setattr(tokens, "COUNTED", 100)
    found = tokens.FrequentWords()
    for i in range(1000):
        found.add(["often", "often", f"rare{i}"])
    assert len(found.counts) <= 101 and found.counts.most_common(1) == [("often", 2000)]


def test_empty_table(spark):
    assert tokens.count_tokens(spark.createDataFrame([], SCHEMA)).count() == 0
