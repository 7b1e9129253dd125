"""Contact data in a folder whose readers move to new files in one step.

Spark replaces the partitions of a catalog table one by one. Some jobs have to
replace rows of many partitions, or several tables, at once. They write
their files under ``data`` and then add one small file to ``log`` that names
the files that count from now on and those that no longer do. Readers take the
files that the log names, so they see all of a commit or nothing of it, and files
of a stopped job are never read. Replaced files stay on disk for readers that
began before; remove them by age.

Commits that only add files may run side by side. Jobs that replace files run
one at a time; files added meanwhile are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contactmesh.operators.lifecycle import BUCKET_COLUMN
from contactmesh.schema import CONTACT_SCHEMA

CONTACTS = "contacts"
LOG_SCHEMA = "batch string, part string, bucket int, file string, bytes bigint, live boolean, committed_at timestamp_ntz"


def log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The commit log; empty for a folder that nothing was published to."""
    try:
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def live_files(spark: SparkSession, folder: str, part: str = CONTACTS, buckets: Iterable[int] | None = None) -> dict[str, int]:
    """Files of `part` that count now, with their bytes; only those of `buckets`
    if given. The driver holds one entry for a file, as it does for any scan."""
    files = log_entries(spark, folder).where((F.col("part") == part) & F.col("file").isNotNull())
    if buckets is not None:
        files = files.where(F.col("bucket").isin(list(buckets)))
    found = files.groupBy("file").agg(F.bool_and("live").alias("live"), F.max("bytes").alias("bytes")).where("live")
    return {r["file"]: r["bytes"] for r in found.collect()}


def read_files(spark: SparkSession, files: Iterable[str], schema=CONTACT_SCHEMA) -> DataFrame:
    files = sorted(files)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, folder: str, part: str = CONTACTS, schema=CONTACT_SCHEMA) -> DataFrame:
    """Rows of `part` as of the latest commit."""
    return read_files(spark, live_files(spark, folder, part), schema)


def publish(
    spark: SparkSession, folder: str, parts: Mapping[str, DataFrame], replaced: Iterable[str] = (), batch: str | None = None
) -> bool:
    """Add the rows of each part and take the files `replaced` away, in one step.

    A `batch` that was published before adds nothing, and False is returned.
    Rows with a key bucket are stored by it.
    """
    if batch is not None and not log_entries(spark, folder).where(F.col("batch") == batch).isEmpty():
        return False
    commit = uuid.uuid4().hex
    data = f"{folder}/data/{commit}"
    for part, rows in parts.items():
        writer = rows.write.partitionBy(BUCKET_COLUMN) if BUCKET_COLUMN in rows.columns else rows.write
        writer.parquet(f"{data}/{part}")
    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(data)
    bucket = F.regexp_extract("path", f"/{BUCKET_COLUMN}=(\\d+)/", 1)
    added = written.select(
        F.regexp_extract("path", "/data/[0-9a-f]{32}/([^/]+)/", 1).alias("part"),
        F.when(bucket != "", bucket.cast("int")).alias("bucket"),
        F.col("path").alias("file"),
        F.col("length").alias("bytes"),
        F.lit(True).alias("live"),
    )
    gone = log_entries(spark, folder).where("live").join(
        spark.createDataFrame([(f,) for f in replaced], "file string"), "file", "left_semi"
    ).select("part", "bucket", "file", "bytes", F.lit(False).alias("live")) if replaced else None
    entries = added if gone is None else added.unionByName(gone)
    # A line of its own keeps a batch without rows.
    entries = entries.unionByName(spark.createDataFrame([(None, None, None, None, True)], entries.schema))
    stamped = entries.select(F.lit(batch).cast("string").alias("batch"), "*", F.localtimestamp().alias("committed_at"))
    # In a folder of its own, since jobs that write to one folder clear each other's unfinished files.
    stamped.coalesce(1).write.parquet(f"{folder}/log/{commit}")
    return True


def merge_small_files(spark: SparkSession, folder: str, target_mb: float = 128) -> dict[str, int]:
    """Merge contact files under half of `target_mb` into files of about that size.

    Afterwards at most one such file is left, so the contacts have at most twice
    their size divided by `target_mb` files, and one. Larger files are not read.
    Returns files and bytes before and after.
    """
    target = int(target_mb * 2**20)
    live = live_files(spark, folder)
    report = {"files_before": len(live), "bytes_before": sum(live.values())}
    while True:
        small = {f: size for f, size in live.items() if size < target / 2}
        wanted = max(1, sum(small.values()) // target)
        if wanted >= len(small):
            break
        rows = read_files(spark, small).repartitionByRange(wanted, "role_type", "list_id", "row_id")
        publish(spark, folder, {CONTACTS: rows}, small)
        live = live_files(spark, folder)
    return report | {"files_after": len(live), "bytes_after": sum(live.values())}
