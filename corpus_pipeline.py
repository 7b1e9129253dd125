"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents
the stage before it kept; `folder` holds the tables, of which the first stage
reads the labels. `run` writes each stage's result as Parquet under the shared
folder and reads it again, so a lost executor repeats one stage at most.

Defined cases: an empty or NULL text counts as a document without words, which
the quality score judges like any other; rows that repeat an id or have none
are documents of their own; a document that loses all its words to other copies
of its passages stays as an empty text; empty tables give an empty result; other
columns are carried through all stages but the last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contactmesh.llm.minhash import near_duplicates
from contactmesh.llm.mixing import mix_sources
from contactmesh.llm.packing import pack_documents
from contactmesh.llm.quality import fit_quality, quality_score
from contactmesh.llm.substrings import remove_repeats
from contactmesh.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    network = fit_quality(docs, labels)
    return docs.where(quality_score(network) >= 0.5)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row, the same whenever it is
    computed. A stored table gives it by file and position; other rows are
    written once, since a number that Spark deals out may change."""
    position = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return docs.withColumn("_row", position)
    except AnalysisException:
        rows = f"{run_folder(spark, 'corpus')}/numbered"
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(rows)
        return spark.read.parquet(rows)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near-duplicates.
    Rows are told apart by a number of their own, so rows that repeat an id or
    have none are judged like all others."""
    rows = numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too. A text that
    loses nothing stays as it is; one that loses all stays as an empty text."""
    cut = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    changed = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of at most 1024."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    base = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
