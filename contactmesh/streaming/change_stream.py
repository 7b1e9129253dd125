"""Contact changes passed on once their policy change is completed.

Log rows and policy changes arrive as two streams, and either may be the first.
Both sides wait in the join's state, without a watermark, since a counterpart
may come at any later time: the state grows with the committed log rows and
completed changes, of which it keeps only the columns that are passed on, and
belongs in the RocksDB state store that `build_session` sets up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contactmesh.operators.gates import filter_last_committed
from contactmesh.schema import COMPLETED_CHANGE_STATUS

CHANGE_SCHEMA = "policy_chg_id bigint, policy_chg_status int, finish_time timestamp_ntz"


def change_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Policy changes as they arrive in files in `folder`."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def completed_log_changes(log: DataFrame, changes: DataFrame, status: int = COMPLETED_CHANGE_STATUS) -> DataFrame:
    """Last-committed log rows with the completed policy change they belong to.

    Copies of a log row, or of a policy change, count once, in whatever batch
    they arrive: their ids are kept in state as well."""
    ids = ["role_type", "log_id"]
    committed = filter_last_committed(log).where(F.col("policy_chg_id").isNotNull())
    committed = committed.select(*ids, "list_id", "policy_id", "policy_chg_id").dropDuplicates(ids)
    done = changes.where(F.col("policy_chg_status") == status).select("policy_chg_id", "finish_time")
    return committed.join(done.dropDuplicates(["policy_chg_id"]), "policy_chg_id").select(
        *ids, "list_id", "policy_id", "policy_chg_id", "finish_time"
    )


def stream_completed_changes(
    log: DataFrame, changes: DataFrame, sink: str, checkpoint: str, trigger_seconds: float | None = None
) -> StreamingQuery:
    """Start the stream that appends each completed change to the Parquet folder
    `sink`, once: the folder's own log says which micro-batches it holds, so one
    that is repeated after a stop adds nothing. Without `trigger_seconds` it ends
    when all that has arrived is processed."""
    writer = (
        completed_log_changes(log, changes)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    timing = {"availableNow": True} if trigger_seconds is None else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**timing).start()
