"""Lifecycle of the contact table in the Spark catalog.

The contact table is a managed Parquet table partitioned by ``role_type``
(and optionally by a hash bucket of list_id). Partitioning lets readers prune
by role and lets a rewrite replace partitions through dynamic partition
overwrite: new files are staged and swapped in only when the write job
commits, so a failed rewrite leaves the old rows readable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contactmesh.schema import CONTACT_COLUMNS, CONTACT_SCHEMA

DEFAULT_CONTACT_TABLE = "t_party_contact"


BUCKET_COLUMN = "key_bucket"
BUCKETS_PROPERTY = "contactmesh.key_buckets"

#: Names the append that wrote a row, in tables created with `batches`.
BATCH_COLUMN = "load_batch"
#: The batch of rows that were written without one.
NO_BATCH = "none"

STORAGE_COLUMNS = (BATCH_COLUMN, BUCKET_COLUMN)


def contact_ddl(table: str, key_buckets: int | None = None, batches: bool = False) -> str:
    cols = [f"{f.name} {f.dataType.simpleString()}" for f in CONTACT_SCHEMA.fields]
    parts, properties = ["role_type"], ""
    if batches:
        cols.append(f"{BATCH_COLUMN} string")
        parts.insert(0, BATCH_COLUMN)
    if key_buckets:
        cols.append(f"{BUCKET_COLUMN} int")
        parts.append(BUCKET_COLUMN)
        properties = f" TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{int(key_buckets)}')"
    return f"CREATE TABLE {table} ({', '.join(cols)}) USING parquet PARTITIONED BY ({', '.join(parts)}){properties}"


def create_table(
    spark: SparkSession,
    table: str = DEFAULT_CONTACT_TABLE,
    key_buckets: int | None = None,
    batches: bool = False,
) -> None:
    """Create the empty contact table; fails when it already exists.

    With `key_buckets`, each role partition is split further by a hash
    bucket of list_id (a storage column readers never see through
    `read_contacts`), so that an upsert rewrites only the buckets its keys
    fall in. With `batches`, every named append has partitions of its own, so
    `append_batch` can repeat one that was stopped.
    """
    spark.sql(contact_ddl(table, key_buckets, batches))


def ensure_table(
    spark: SparkSession,
    table: str = DEFAULT_CONTACT_TABLE,
    key_buckets: int | None = None,
    batches: bool = False,
) -> None:
    """Create the contact table when it is missing."""
    if not spark.catalog.tableExists(table):
        create_table(spark, table, key_buckets, batches)


def key_buckets(spark: SparkSession, table: str) -> int | None:
    """Number of list_id buckets of a bucketed contact table, else None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where(f"key = '{BUCKETS_PROPERTY}'").collect()
    return int(rows[0]["value"]) if rows else None


def key_bucket(buckets: int, key: str = "list_id"):
    """Bucket of a key: a hash modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def as_stored(df: DataFrame, table: str) -> DataFrame:
    """`df` with the table's storage columns, in the table's column order."""
    spark = df.sparkSession
    cols = table_columns(spark, table)
    if BUCKET_COLUMN in cols and BUCKET_COLUMN not in df.columns:
        df = df.withColumn(BUCKET_COLUMN, key_bucket(key_buckets(spark, table)))
    if BATCH_COLUMN in cols and BATCH_COLUMN not in df.columns:
        df = df.withColumn(BATCH_COLUMN, F.lit(NO_BATCH))
    return df.select(*cols)


def staged(df: DataFrame, table: str) -> DataFrame:
    """Contact rows computed and kept in the shared folder, ready to replace
    partitions of `table` that they were read from. The rows of a key bucket are
    brought together, so that each is written as one file."""
    rows = as_stored(df.select(*CONTACT_COLUMNS), table)
    if BUCKET_COLUMN in rows.columns:
        rows = rows.repartition("role_type", BUCKET_COLUMN)
    return rows.checkpoint()


def drop_table(spark: SparkSession, table: str = DEFAULT_CONTACT_TABLE) -> None:
    """Drop the contact table; fails when it is missing."""
    spark.sql(f"DROP TABLE {table}")


def truncate_table(spark: SparkSession, table: str = DEFAULT_CONTACT_TABLE) -> None:
    """Remove every row and keep the table definition."""
    spark.sql(f"TRUNCATE TABLE {table}")


def table_columns(spark: SparkSession, table: str) -> list[str]:
    """Column order of the stored table (partition column last)."""
    return [f.name for f in spark.table(table).schema.fields]


def read_contacts(spark: SparkSession, table: str = DEFAULT_CONTACT_TABLE) -> DataFrame:
    """The contact table with its columns in contact order."""
    return spark.table(table).select(*CONTACT_COLUMNS)


def append_contacts(
    df: DataFrame, table: str = DEFAULT_CONTACT_TABLE, name: str = "append"
) -> int:
    """Append contact rows; no upsert, no de-duplication. Returns the count.

    The count is observed on the written rows inside the write job itself,
    so the rows are computed once.
    """
    spark = df.sparkSession
    observation = Observation(name)
    observed = df.select(*CONTACT_COLUMNS).observe(
        observation, F.count(F.lit(1)).alias("rows")
    )
    as_stored(observed, table).write.insertInto(table)
    return int(observation.get["rows"])


def replace_contacts(df: DataFrame, table: str = DEFAULT_CONTACT_TABLE, name: str = "replace") -> int:
    """Replace the table's rows with `df` in one write job.

    Dynamic partition overwrite stages the new files and swaps each partition
    at commit; partitions (roles, or their key buckets) without a row in `df`
    are dropped after it. The old content stays readable until the write commits.
    """
    return swap_partitions(df.select(*CONTACT_COLUMNS), table, partition_names(df.sparkSession, table), name)


def append_batch(df: DataFrame, table: str, batch: str) -> int:
    """Append contact rows under the name `batch`, once however often it runs.

    A repeated append replaces what an earlier one of that name has left, and
    touches no other row. The table must have been created with `batches`;
    `batch` holds letters, digits, ``-`` and ``_`` only.
    """
    if BATCH_COLUMN not in table_columns(df.sparkSession, table):
        raise ValueError(f"{table} was created without load batches, so an append to it can't be repeated")
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch):
        raise ValueError(f"not a batch name: {batch!r}")
    own = partition_names(df.sparkSession, table, f"PARTITION ({BATCH_COLUMN} = '{batch}')")
    return swap_partitions(df.select(*CONTACT_COLUMNS, F.lit(batch).alias(BATCH_COLUMN)), table, own, "batch")


def partition_names(spark: SparkSession, table: str, within: str = "") -> set[str]:
    """Names of the table's partitions, or of those in a partition clause."""
    return {row[0] for row in spark.sql(f"SHOW PARTITIONS {table} {within}").collect()}


def swap_partitions(rows: DataFrame, table: str, replaced: set[str], name: str = "swap") -> int:
    """Make `rows` the content of the partitions `replaced`; all of the rows
    must belong there or to new partitions. Files of others are not touched."""
    spark, stored = rows.sparkSession, as_stored(rows, table)
    observation = Observation(name)
    order = (BATCH_COLUMN, "role_type", BUCKET_COLUMN)
    parts = [F.concat(F.lit(f"{c}="), F.col(c)) for c in order if c in stored.columns]
    observed = stored.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.concat_ws("/", *parts)).alias("partitions"),
    )
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        observed.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    result = observation.get
    stale = replaced - set(result["partitions"])
    if stale:
        specs = ", ".join(f"PARTITION ({re.sub('=([^/]*)', r"='\1'", p).replace('/', ', ')})" for p in sorted(stale))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return int(result["rows"])


def describe_table(spark: SparkSession, table: str = DEFAULT_CONTACT_TABLE) -> DataFrame:
    """One row: table name, current row count and number of columns."""
    n_cols = len([c for c in spark.table(table).columns if c not in STORAGE_COLUMNS])
    return spark.table(table).agg(
        F.lit(table.split(".")[-1]).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(n_cols).cast("int").alias("column_count"),
    )


#: Rows that a key bucket should hold, and the fewest buckets of a role.
BUCKET_ROWS, LEAST_BUCKETS = 1_000_000, 32


def buckets_for(rows: int) -> int:
    """Key buckets a role should have for a table of so many rows. A small batch
    then falls in few of them, and none takes long to rewrite."""
    return max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))


def of_partitions(names: set[str]):
    """Filter selecting the rows of the named (role, bucket) partitions."""
    by_role: dict[str, list[str]] = {}
    for name in sorted(names):
        role, *bucket = (part.split("=")[1] for part in name.split("/"))
        by_role.setdefault(role, []).extend(bucket)
    cond = F.lit(False)
    for role, buckets in by_role.items():
        of_role = F.col("role_type") == int(role)
        cond = cond | (of_role & F.col(BUCKET_COLUMN).isin([int(b) for b in buckets]) if buckets else of_role)
    return cond


def partitions_with(rows: DataFrame, table: str) -> set[str]:
    """Names of the partitions that rows with these keys fall in. At most roles
    x buckets names reach the driver. Raises for a table with load batches,
    where rows of one key lie in several partitions."""
    columns = table_columns(rows.sparkSession, table)
    if BATCH_COLUMN in columns:
        raise ValueError(f"{table} has load batches; rows can be appended to it, not merged")
    names = [F.concat(F.lit("role_type="), F.col("role_type"))]
    if BUCKET_COLUMN in columns:
        names.append(F.concat(F.lit(f"{BUCKET_COLUMN}="), key_bucket(key_buckets(rows.sparkSession, table))))
    return {r[0] for r in rows.select(F.concat_ws("/", *names)).distinct().collect()}


def touched_partitions(df: DataFrame, table: str):
    """Filter selecting the table partitions that rows of `df` fall in."""
    return of_partitions(partitions_with(df, table))
