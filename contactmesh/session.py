"""Spark session settings and the shared work folder.

Jobs that write intermediate tables or checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path, so that a lost executor or a restarted driver finds them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (a side under the broadcast threshold is broadcast, others
# shuffle) and splits skewed shuffle partitions, such as the rows of one large
# group contract, into several tasks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen log ids, the latest version per party) grows with
    # the number of parties; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Plans are built from many column expressions; capturing a Python call
    # site for each one costs driver time and only helps interactive work.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOAD_TS_CONF = "contactmesh.load_ts"


def build_session(
    master: str | None = None,
    app_name: str = "contactmesh",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings (cluster settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the plans rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every "
            "executor and the driver can reach"
        )
    return found.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{shared_dir(spark)}/contactmesh/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_database(spark: SparkSession, purpose: str) -> str:
    """A fresh catalog database whose managed tables live in the shared folder."""
    name = f"cm_{purpose}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, purpose)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def job_load_ts(spark: SparkSession, load_ts: dt.datetime | str | None) -> dt.datetime:
    """Audit time of a job, taken once: the argument, else the session setting
    ``contactmesh.load_ts``, else the time at which the job starts."""
    from contactmesh.operators.project import load_timestamp

    return load_timestamp(load_ts or spark.conf.get(LOAD_TS_CONF, None))
