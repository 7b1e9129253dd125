"""Chat records of any layout as canonical turns, and turns as training text.

Datasets keep conversations under different field names and nestings: prompt
and completion, instruction with input and output, lists of messages. The
field paths of a record, as far as any layout knows them, are hashed into a
fingerprint, and the fingerprint picks the layout, a declarative mapping that
says where the turns lie. A new layout is one more entry in LAYOUTS.

The training text marks each turn with control strings. Control strings of
this and other templates inside a turn are escaped with a backslash, which
`parse_chat` takes back exactly. The loss mask covers each assistant text.

Defined cases: a NULL text is an empty text and a NULL role an empty role; a
record with an unknown layout or broken JSON has NULL turns and keeps its row;
a record without turns becomes an empty text; rows of a conversation are
ordered by turn, then role, then text; rows without a conversation id are
conversations of their own, equal ones together. One conversation becomes one
string, so it has to fit into a task.
"""

from __future__ import annotations

import hashlib
import json
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Each(NamedTuple):
    """Turns from a list of messages: the list's path and its two fields."""

    path: str
    role: str
    text: str


class One(NamedTuple):
    """One turn of a fixed role from fields, joined by an empty line."""

    role: str
    paths: tuple[str, ...]


class Layout(NamedTuple):
    steps: tuple[Each | One, ...]
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout((Each("messages", "role", "content"),)),
    Layout((Each("messages", "role", "text"),)),
    Layout((Each("turns", "role", "text"),)),
    Layout((One("system", ("system",)), Each("conversations", "from", "value")), ("system",)),
    Layout((Each("data.dialog", "speaker", "utterance"),)),
    Layout((One("system", ("system",)), One("user", ("instruction", "input")), One("assistant", ("output",))), ("system", "input")),
    Layout((One("system", ("system",)), One("user", ("prompt",)), One("assistant", ("completion",))), ("system",)),
    Layout((One("system", ("system",)), One("user", ("prompt",)), One("assistant", ("response",))), ("system",)),
    Layout((One("user", ("context", "question")), One("assistant", ("answer",))), ("context",)),
)

#: Names that datasets give to the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

#: What follows "<" or "[" in the control strings of common chat templates.
CONTROL = r"(?=/?s>|/?INST\]|/?SYS>>|\||/?(?:start|end)_of_turn>|[be]os>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)


def layout_paths(layout: Layout) -> set[str]:
    paths: set[str] = set()
    for step in layout.steps:
        paths |= {f"{step.path}[].{step.role}", f"{step.path}[].{step.text}"} if isinstance(step, Each) else set(step.paths)
    return paths


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves of a nested record; list items share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) if value else {f"{at}[]"}
    return {at}


def fingerprint_paths(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _fingerprints() -> dict[str, Layout]:
    found: dict[str, Layout] = {}
    for layout in LAYOUTS:
        variants = [layout_paths(layout)]
        for path in layout.optional:
            variants += [v - {path} for v in variants]
        for step in layout.steps:
            if isinstance(step, Each):
                variants.append({f"{step.path}[]"})
        for paths in variants:
            found.setdefault(fingerprint_paths(paths), layout)
    return found


KNOWN_PATHS = set().union(*(layout_paths(x) | {f"{s.path}[]" for s in x.steps if isinstance(s, Each)} for x in LAYOUTS))
BY_FINGERPRINT = _fingerprints()


def _get(record: object, path: str) -> object:
    for key in path.split("."):
        record = record.get(key) if isinstance(record, dict) else None
    return record


def _text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) turns of a JSON record, or None for an unknown layout."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return None
    layout = BY_FINGERPRINT.get(fingerprint_paths(field_paths(parsed) & KNOWN_PATHS))
    if layout is None:
        return None
    turns = []
    for step in layout.steps:
        if isinstance(step, Each):
            for message in _get(parsed, step.path) or []:
                role = _text(_get(message, step.role))
                turns.append((ROLES.get(role, role), _text(_get(message, step.text))))
        else:
            found = [_text(_get(parsed, p)) for p in step.paths if _get(parsed, p) is not None]
            if found or step.role != "system":
                turns.append((step.role, "\n\n".join(t for t in found if t)))
    return turns


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def format_chat(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Training text, and the (start, end) code points of assistant texts."""
    parts, at, loss = [], 0, []
    for role, text in turns:
        marked = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{OPEN}{marked}\n", escape(text)
        parts += [head, body, CLOSE, "\n"]
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), loss


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns that `format_chat` was given."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        head, _, body = part.partition("\n")
        role = re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(head))
        turns.append((role, unescape(body[: -len(CLOSE) - 1])))
    return turns


FORMATTED = T.StructType(
    [
        T.StructField("n_turns", T.LongType()),
        T.StructField("formatted", T.StringType()),
        T.StructField("loss_starts", T.ArrayType(T.LongType())),
        T.StructField("loss_ends", T.ArrayType(T.LongType())),
    ]
)


@F.pandas_udf(FORMATTED)
def _formatted(records: pd.Series) -> pd.DataFrame:
    rows = []
    for record in records:
        turns = canonical_turns(record)
        if turns is None:
            rows.append((None,) * 4)
            continue
        text, loss = format_chat(turns)
        rows.append((len(turns), text, [start for start, _ in loss], [end for _, end in loss]))
    return pd.DataFrame(rows, columns=FORMATTED.names).astype({"n_turns": "Int64"})


def format_records(records: DataFrame, column: str = "record") -> DataFrame:
    """`records` (one JSON record a row) with n_turns, formatted and the starts
    and ends of the loss mask."""
    made = records.drop(*[c for c in FORMATTED.names if c != column]).withColumn("_made", _formatted(F.col(column)))
    return made.select(*[F.col(f"`{c}`") for c in made.columns if c != "_made"], "_made.*")


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record of messages for each conversation of a table of turns."""
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id", alone.alias("_alone")).agg(F.array_sort(F.collect_list(message)).alias("messages"))
    return grouped.select("conv_id", F.to_json(F.struct("messages")).alias("record"))


READ_BACK = T.StructType(
    [
        T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
    ]
)


@F.pandas_udf(READ_BACK)
def read_back(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Digests of the turns and of the text under the loss mask, both read from
    the training text."""
    rows = []
    for text, first, last in zip(formatted, starts, ends):
        turns = parse_chat(text)
        under = "".join(unescape(text[a:b]) for a, b in zip(first, last))
        said = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append(
            (len(turns), *(x for t in (said, under) for x in (len(t), hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest())))
        )
    found = pd.DataFrame(rows, columns=["n_turns", "_", "turns_sha256", "loss_chars", "loss_sha256"])
    return found[READ_BACK.names]
