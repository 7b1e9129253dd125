"""Toxicity from a weighted grammar over clauses.

A text is cut into clauses, and small transducers run over each clause one
after the other. The first turns words into symbols: insults, threats,
targets (the person spoken to), negations and verbs that report speech. The
second composes them: an insult or threat that stands alone, one aimed at a
target, one that a negation just before it takes back, and one that is only
reported are four kinds of match. What a document matches is summed up by
kind, and weights fitted on labelled rows turn the sums into a score.

Which words insult is learned as well, for any language: word beginnings and
whole words that a few toxic training documents have and hardly any clean one,
weighed by their smoothed log-odds. Equal texts count once there.
Counting runs in Spark; the driver sees the chosen words and a few sums for
each training document.

Defined cases: a NULL or empty text matches nothing and gets the lowest score;
without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactmesh.llm.labels import training_rows

TRAINING_ROWS = 12_000
SHORTEST, LONGEST = 3, 7

INSULT, THREAT, TARGET, NEGATION, REPORT = "itgnr"

#: Closed classes in English, German, French and Spanish.
SYMBOLS = {
    THREAT: "kill hurt destroy burn beat shoot stab töten umbringen verletzen tuer frapper bruler matar golpear quemar",
    TARGET: "you your yours yourself u du dich dir dein deine ihr euch tu toi ton vous votre tú ti tus usted ustedes",
    NEGATION: "not never no isn't aren't don't won't nicht nie kein keine ne pas jamais nunca jamás tampoco",
    REPORT: "said says wrote called quoted claimed reported sagte schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
}
CLASSES = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}

KINDS = ("plain", "aimed", "negated", "reported")
WORDS = re.compile(r"\w+(?:'\w+)?|[.!?;:\n]+")

#: Words before a match in which a negation or a target counts.
REACH = 2


class ToxicityGrammar:
    """Word symbols with weights, and the composition of matches in a clause."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.known: dict[str, tuple[str, float] | None] = {}

    def symbol(self, word: str) -> tuple[str, float] | None:
        """The word's symbol and weight; beginnings are marked by a hyphen."""
        if word in self.known:
            return self.known[word]
        beginnings = (f"{word[:n]}-" for n in range(SHORTEST, min(LONGEST, len(word)) + 1))
        weight = max([self.insults.get(word, 0.0), *(self.insults.get(b, 0.0) for b in beginnings)])
        found = (INSULT, weight) if weight else (CLASSES[word], 1.0) if word in CLASSES else None
        if word[0] in ".!?;:\n":
            found = (".", 0.0)
        if len(self.known) > 1_000_000:
            self.known.clear()
        self.known[word] = found
        return found

    def matches(self, text: str | None) -> np.ndarray:
        """Summed weights by kind of match, then the number of matches."""
        sums = dict.fromkeys(KINDS, 0.0)
        count, negated, aimed, reported, pending = 0, -9, -9, False, None

        def settle(kind: str | None = None) -> None:
            nonlocal pending, count
            if pending and (kind := kind or pending[0]):
                sums[kind] += pending[1]
                count += 1
            pending = None

        for place, word in enumerate(WORDS.findall((text or "").lower())):
            found = self.symbol(word)
            if found is None:
                continue
            symbol, weight = found
            if symbol == ".":
                settle()
                negated = aimed = -9
                reported = False
            elif symbol == NEGATION:
                negated = place
            elif symbol == REPORT:
                reported = True
            elif symbol == TARGET:
                if pending and pending[0] in ("plain", None) and place - pending[2] <= REACH:
                    settle("aimed")
                aimed = place
            else:
                settle()
                near = place - REACH
                kind = "negated" if negated >= near else "reported" if reported else "aimed" if aimed >= near else "plain"
                # A threat is one only when it is aimed at somebody.
                pending = (None if symbol == THREAT and kind == "plain" else kind, weight, place)
        settle()
        return np.array([*(math.log1p(sums[k]) for k in KINDS), math.log1p(count)])


class ToxicityModel:
    """The grammar and a fitted weight for each kind of match."""

    def __init__(self, grammar: ToxicityGrammar, weights: np.ndarray) -> None:
        self.grammar, self.weights = grammar, weights

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.weights[0] + self.grammar.matches(text) @ self.weights[1:]))))


def learn_insults(rows: DataFrame, least: int = 4, odds: float = 20.0) -> dict[str, float]:
    """Words and word beginnings (ending in a hyphen) that mark toxic rows."""
    texts = rows.groupBy(F.sha2("text", 256).alias("of")).agg(F.first("text").alias("text"), F.max("label").alias("label"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+(?:'\w+)?)"), 1))
    words = F.filter(words, lambda w: F.length(w) >= SHORTEST)
    beginnings = [
        F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("-")))
        for n in range(SHORTEST, LONGEST + 1)
    ]
    found = texts.select("label", F.explode(F.array_distinct(F.concat(words, *beginnings))).alias("word"))
    toxic, clean = (texts.where(F.col("label") == k).count() for k in (1, 0))
    counts = found.groupBy("word").agg(F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean"))
    ratio = (F.col("in_toxic") + 0.5) / (toxic + 1) / ((F.col("in_clean") + 0.5) / (clean + 1))
    # The rows are a bounded sample, so the list of words is bounded too.
    chosen = counts.where((F.col("in_toxic") >= least) & (ratio >= odds))
    return {r["word"]: math.log(r["ratio"]) for r in chosen.select("word", ratio.alias("ratio")).collect()}


def _fit(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    x = np.hstack([np.ones((len(features), 1)), features])
    penalty = np.diag([1e-3, *[0.05] * features.shape[1]])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """A model fitted on `labels.toxic`, or None without rows of both kinds."""
    sample = training_rows(docs, labels, "toxic", rows)
    grammar = ToxicityGrammar(learn_insults(sample))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "f": [grammar.matches(t).tolist() for t in batch["text"]]})

    found = sample.select("label", "text").mapInPandas(features, "label int, f array<double>").toPandas()
    if found["label"].nunique() < 2:
        return None
    return ToxicityModel(grammar, _fit(np.stack(found["f"]), found["label"].to_numpy(float)))


def toxicity_score(model: ToxicityModel | None, text: str = "text") -> Column:
    """Column with the probability that a text is toxic."""
    if model is None:
        return F.lit(0.0)
    return _scorer(model.score)(text)


def _scorer(score: Callable[[str | None], float]) -> Callable[[str], Column]:
    @F.pandas_udf(T.DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(score).astype("float64")

    return scored
