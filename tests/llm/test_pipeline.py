from __future__ import annotations

import random

from corpora import SCHEMA, documents, sentence

import corpus_pipeline


def test_stages_keep_their_columns(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 9 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stored_rows_are_numbered_by_their_place(spark, tmp_path):
    rng = random.Random(5)
    one, two = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, one, "en", "s", 1), (1, one, "en", "s", 1), (1, two, "en", "s", 1), (None, two, "en", "s", 1), (4, "", "en", "s", 0)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    left = sorted((r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each(spark, stored, "").collect())
    assert left == sorted([(1, one), (1, two), (4, "")])
    assert len({r["_row"] for r in corpus_pipeline.numbered(spark, stored).collect()}) == len(rows)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, "the same few words again and again", "en", "s", 1) for i in (4, 2, 9)], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [2]


def test_a_repeated_row_keeps_its_text(spark):
    rng = random.Random(3)
    twice, unnamed, named, other = (sentence(rng, 80) for _ in range(4))
    rows = [(7, twice), (7, twice), (None, unnamed), (None, unnamed), (None, named), (3, named), (7, other), (8, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)
    once = corpus_pipeline.keep_one_of_each(spark, docs, "")
    left = {(r["doc_id"], r["text"]) for r in corpus_pipeline.cut_repeats(spark, once, "").collect()}
    assert once.count() == 5 and left == {(7, twice), (None, unnamed), (3, named), (7, other), (8, None)}
