"""A full load made of key ranges, of which a restart repeats few.

A unit is a key range of a party table that holds a row. Neighbouring units are
loaded together, in a wave, because a job for each range would cost more than
its rows; a wave is committed whole. It is appended as a load batch under its
own name, its units are listed, and a last record makes both count. A stop
before that leaves a batch that the next run replaces and a list that nobody
reads; recorded waves are never run again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contactmesh.operators.gates import key_in_range
from contactmesh.operators.lifecycle import append_batch, ensure_table
from contactmesh.operators.project import load_timestamp
from contactmesh.operators.ranges import collect_bounds, int_div, range_count, range_id_of
from contactmesh.plans.loads import contacts
from contactmesh.schema import CONTACT_COLUMNS, RANGE_STEP, PartyTable, party_table
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)

#: Rows that a wave should read, and the most waves of one party table. Each wave
#: matches its rows with all contracts or policy changes and all addresses, so the
#: cost of a load grows with the number of waves; a stop loses one wave at most.
WAVE_ROWS, MOST_WAVES = 20_000_000, 8

RUNS = "run_no int, load_ts timestamp_ntz, step bigint, table_name string, first bigint, last bigint, width bigint"
UNITS = "table_name string, range_id bigint, start_key bigint, end_key bigint, rows_loaded bigint, run_no int, batch string"
WAVES = "table_name string, start bigint, batch string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing recorded so far
        return spark.createDataFrame([], schema)


def _load_wave(
    sources: Sources, table: str, party: PartyTable, first: int, start: int, end: int, step: int, ts: dt.datetime
) -> DataFrame:
    """Append the rows with start <= key < end; returns the units they make up,
    ranges being counted from the table's `first` key."""
    source = sources(party.name).where(key_in_range(party.key, start, end))
    rows = contacts(sources.with_table(party.name, source), [party], ts, lineage=True).checkpoint()
    append_batch(rows.select(*CONTACT_COLUMNS), table, f"{party.name}-{start}")
    loaded = rows.groupBy(range_id_of({party.name: (first, 0)}, step).alias("range_id")).agg(F.count(F.lit(1)).alias("rows"))
    held = source.select(int_div(F.col(party.key) - F.lit(first), step).alias("range_id")).distinct()
    start_key = F.lit(first) + F.col("range_id") * step
    return held.join(loaded, "range_id", "left").select(
        F.lit(party.name).alias("table_name"),
        "range_id",
        start_key.alias("start_key"),
        (start_key + step).alias("end_key"),
        F.coalesce("rows", F.lit(0)).alias("rows_loaded"),
    )


def _plan(sources: Sources, step: int, wave_rows: int) -> list[tuple]:
    """(table_name, first key, last key, keys of a wave) of each party table."""
    plan = []
    for name, (first, last) in collect_bounds(sources).items():
        waves = min(MOST_WAVES, -(-sources(name).count() // wave_rows) or 1)
        plan.append((name, first, last, step * -(-range_count((first, last), step) // waves)))
    return plan


def load_range_units(
    sources: Sources,
    table: str,
    work_dir: str,
    load_ts: dt.datetime | str | None = None,
    step: int = RANGE_STEP,
    wave_rows: int = WAVE_ROWS,
    max_waves: int | None = None,
) -> DataFrame:
    """Run a full load, or go on with the one recorded in `work_dir`, and return
    the record of its units: bounds, rows loaded and the run that committed them.

    The first run fixes the load time and the ranges, which later ones follow.
    `max_waves` ends this run after so many waves. A missing `table` is created;
    an existing one must have been created with `batches`.
    """
    spark = sources.spark
    ensure_table(spark, table, batches=True)
    runs = _stored(spark, f"{work_dir}/runs", RUNS).collect()  # a row for each party table and run
    ts = runs[0]["load_ts"] if runs else load_timestamp(load_ts)
    if load_ts is not None and load_timestamp(load_ts) != ts:
        raise ValueError(f"the load in {work_dir} was started with load_ts {ts}")
    step = runs[0]["step"] if runs else step
    plan = sorted({tuple(r)[3:] for r in runs}) or _plan(sources, step, wave_rows)
    run_no = 1 + max((r["run_no"] for r in runs), default=0)

    def record(rows: DataFrame, name: str) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{work_dir}/{name}")

    record(spark.createDataFrame([(run_no, ts, step, *p) for p in plan], RUNS), "runs")
    done = {(r["table_name"], r["start"]) for r in _stored(spark, f"{work_dir}/waves", WAVES).collect()}
    open_waves = [(n, first, at, at + width) for n, first, last, width in plan for at in range(first, last + 1, width) if (n, at) not in done]
    for name, first, start, end in open_waves[:max_waves]:
        batch = uuid.uuid4().hex
        units = _load_wave(sources, table, party_table(name), first, start, end, step, ts)
        record(units.select("*", F.lit(run_no).alias("run_no"), F.lit(batch).alias("batch")), "units")
        record(spark.createDataFrame([(name, start, batch)], WAVES), "waves")
        log.info("keys %d to %d of %s committed", start, end, name)
    units = _stored(spark, f"{work_dir}/units", UNITS)
    return units.join(_stored(spark, f"{work_dir}/waves", WAVES).select("batch"), "batch", "left_semi").drop("batch")
