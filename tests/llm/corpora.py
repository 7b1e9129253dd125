"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(words))


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Texts with exact and near copies and a passage that many share, then
    odd rows: NULL, empty and blank texts, NULL columns, a repeated row, other
    scripts and a long text."""
    rng = random.Random(seed)
    passage, texts = sentence(rng, 60), []
    for i in range(count):
        text = sentence(rng, rng.randint(1, 300))
        if i % 5 == 1:
            text = texts[-1]
        elif i % 5 == 2:
            words = texts[-1].split()
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        elif i % 5 == 3:
            text = f"{text}\n{passage}\t{sentence(rng, 20)}"
        texts.append(text)
    texts += [None, "", " \n\t ", "Ümlaut 漢字   　 x", "one two", "ONE two", sentence(rng, 20_000), "la " * 500]
    rows = [(i, t, "en", f"src{i % 4}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[0], None, None, None), (None, None, None, None, None)]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
