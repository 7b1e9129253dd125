"""The corpus operators applied to a folder of Parquet tables.

Each job takes (spark, folder) and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactmesh.llm.chat import conversation_records, format_records, read_back
from contactmesh.llm.filters import audit_filters
from contactmesh.llm.labels import held_out
from contactmesh.llm.minhash import near_duplicates
from contactmesh.llm.mixing import plan_mix
from contactmesh.llm.packing import pack_documents
from contactmesh.llm.quality import fit_quality, quality_score
from contactmesh.llm.sharding import assign_shards
from contactmesh.llm.substrings import remove_repeats
from contactmesh.llm.tokens import count_tokens
from contactmesh.llm.toxicity import fit_toxicity, toxicity_score
from contactmesh.llm.vectors import near_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    plan = plan_mix(table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, out of 64, that each document belongs to."""
    docs = table(spark, folder, "documents")
    return assign_shards(docs, [f"shard-{i:02d}" for i in range(64)]).select("doc_id", "slot", "shard")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids, packed into sequences of at most 1024."""
    pieces = pack_documents(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = table(spark, folder, "documents")
    network = fit_quality(docs, table(spark, folder, "labels"))
    return _judged(docs.withColumn("score", quality_score(network)), 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return _judged(docs.withColumn("score", toxicity_score(model)), 0.7)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= least).cast("int")
    )


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations as training text, checked by reading it back."""
    made = format_records(conversation_records(rows)).drop("n_turns")
    back = made.withColumn("_back", read_back("formatted", "loss_starts", "loss_ends"))
    return back.select("conv_id", "_back.*", F.length("formatted").cast("long").alias("formatted_chars"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages that occur elsewhere."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_duplicates(table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.9 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes, in every order of applying them."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a sequence."""
    return count_tokens(table(spark, folder, "documents"))
