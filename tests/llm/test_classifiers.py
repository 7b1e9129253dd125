from __future__ import annotations

import random
import zlib

import pytest
from corpora import SCHEMA, documents, sentence
from pyspark.sql import functions as F

from contactmesh.llm.labels import held_out, training_rows
from contactmesh.llm.quality import fit_quality, quality_score
from contactmesh.llm.toxicity import ToxicityGrammar, fit_toxicity, toxicity_score


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up clean texts, shouted junk, and texts with two made-up insults."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(900):
        text = sentence(rng, rng.randint(10, 200))
        junk, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            words = text.split()
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgul", "krantz" + sentence(rng, 1)]))
            text = " ".join(words)
        docs.append((i, text.upper().replace(" ", "!! ") if junk else text, "en", "s", len(text)))
        labels.append((i, int(not junk), int(toxic)))
    labels += [(None, 1, 1), (5000, 1, 0), (3, None, None)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label, fit, score", [("quality", fit_quality, quality_score), ("toxic", fit_toxicity, toxicity_score)])
def test_held_out_rows_are_told_apart(spark, labelled, label, fit, score):
    docs, labels = labelled
    model = fit(docs, labels)
    judged = docs.withColumn("score", score(model)).where(held_out()).join(labels, "doc_id").collect()
    right = sum((r["score"] >= 0.5) == r[label] for r in judged)
    assert len(judged) > 200 and right >= 0.97 * len(judged)
    odd = spark.createDataFrame(documents(count=5), SCHEMA)
    scores = [r["score"] for r in odd.withColumn("score", score(model)).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("label, fit, score, expected", [("quality", fit_quality, quality_score, 0.5), ("toxic", fit_toxicity, toxicity_score, 0.0)])
def test_without_labels(labelled, label, fit, score, expected):
    docs, labels = labelled
    for few in (labels.limit(0), labels.where(F.col(label) == 1)):
        assert docs.limit(3).withColumn("score", score(fit(docs, few))).first()["score"] == expected


def test_held_out_rows_are_never_fitted_on(labelled):
    docs, labels = labelled
    rows = training_rows(docs, labels, "toxic", 100).collect()
    assert len(rows) == 100 and all(zlib.crc32(str(r["doc_id"]).encode()) % 3 != 1 for r in rows)


@pytest.mark.parametrize(
    "text, kind",
    [("zorgul here", 0), ("you zorgul", 1), ("zorgul you", 1), ("not zorgul", 2), ("he said a zorgul", 3), ("kill you", 1), ("they kill time", None), ("not. zorgul", 0)],
)
def test_matches_by_kind(text, kind):
    found = ToxicityGrammar({"zorgul": 3.0}).matches(text)
    assert [i for i, v in enumerate(found[:4]) if v] == ([] if kind is None else [kind])
