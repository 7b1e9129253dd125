"""Ids and token counts of a byte-level tokenizer file, computed fast.

The file's vocabulary is read as merge ranks, which `tiktoken` encodes several
times faster than the library the file is made for. Results are that library's:
control strings inside a text are one id each, and a text with characters from
blocks that Unicode still fills is left to the library, because each of the two
knows its own version of letters and numbers.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import regex

#: How a byte-level tokenizer cuts a text into pre-tokens before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First and last characters of blocks in which letters, numbers and spaces are settled.
SETTLED = ((0x0, 0x557), (0x590, 0x85F), (0x900, 0xC5B), (0xD00, 0x208E), (0x20A0, 0xA7CD), (0xAC00, 0xFFFF), (0x1F000, 0x2A6DF))

#: Pre-tokens that a counter remembers beside the ones it was given.
REMEMBERED = 500_000


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file (default: byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings with their ids. The file writes every byte as a printable
    character: bytes that are none follow in order from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, piece)): at for piece, at in vocabulary.items()}


class BytePairs:
    """Encodes and counts as the tokenizer file says. `frequent` are lengths of
    pre-tokens to begin with."""

    def __init__(self, definition: str, frequent: dict[str, int] | None = None) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        made = json.loads(definition)
        cut = made["pre_tokenizer"] or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        if not plain or made["normalizer"] or made["truncation"] or any(t["lstrip"] or t["rstrip"] for t in made["added_tokens"]):
            raise ValueError("not a byte-level tokenizer that leaves texts as they are")
        control = {t["content"]: t["id"] for t in made["added_tokens"]}
        vocabulary = {piece: at for piece, at in made["model"]["vocab"].items() if piece not in control}
        self.library = Tokenizer.from_str(definition)
        self.fast = tiktoken.Encoding("byte_pairs", pat_str=SPLIT, mergeable_ranks=merge_ranks(vocabulary), special_tokens=control)
        self.control = regex.compile("|".join(map(regex.escape, control)) or r"(?!)")
        self.unsettled = regex.compile("[^" + "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in SETTLED) + "]")
        self.pieces = regex.compile(SPLIT).findall
        self.frequent, self.rare = frequent or {}, {}

    def settled(self, text: str) -> bool:
        return text.isascii() or not self.unsettled.search(text)

    def ids(self, text: str) -> list[int]:
        if self.settled(text):
            return self.fast.encode(text, allowed_special="all")
        return self.library.encode(text, add_special_tokens=False).ids

    def length(self, piece: str) -> int:
        """Ids of a pre-token that isn't among the frequent ones."""
        found = self.rare.get(piece)
        if found is None:
            if len(self.rare) >= REMEMBERED:
                self.rare.clear()
            found = self.rare[piece] = len(self.fast.encode_ordinary(piece))
        return found

    def count(self, text: str | None) -> int:
        """Ids of a text, summed up over its pre-tokens."""
        if not text:
            return 0
        if not self.settled(text):
            return len(self.ids(text))
        parts = self.control.split(text)
        pieces = self.pieces(text) if len(parts) == 1 else list(chain.from_iterable(map(self.pieces, parts)))
        lengths = list(map(self.frequent.get, pieces))
        missed = [piece for piece, n in zip(pieces, lengths) if n is None]
        return len(parts) - 1 + sum(filter(None, lengths)) + sum(map(self.length, missed))
