"""Jobs on a contact table that stays: build, purge, mend and merge batches."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from contactmesh.jobs import tables as J
from contactmesh.jobs.loading import contact_rows, fresh_contact_table
from contactmesh.jobs.ranges import RANGE_COUNTS_SQL
from contactmesh.operators.lifecycle import append_contacts, read_contacts
from contactmesh.plans import range_units
from contactmesh.schema import PARTY_TABLES
from contactmesh.session import run_database, run_folder
from contactmesh.sources.tables import Sources

from conftest import assert_same_rows, rows_of

TS = "2024-01-01 00:00:00"


def files(spark, table) -> set[str]:
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[0][1]
    return set(glob.glob(os.path.join(location.replace("file:", ""), "**", "*.parquet"), recursive=True))


def test_build_reports_every_action(spark, odd, duck_odd):
    table = f"{run_database(spark, 'built')}.people"
    assert_same_rows(J.build_stored_contact_table(spark, odd, table), duck_odd, J.BUILT_TABLE_SQL)
    assert_same_rows(read_contacts(spark, table), duck_odd, J.FULL_LOAD_SQL)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        J.build_stored_contact_table(spark, odd, table)


def test_mend_corrects_only_what_differs(spark, odd):
    """Made-up damage: rows lost, doubled, changed, swapped between NULLs, and foreign."""
    expected = contact_rows(spark, odd, TS)
    keys = [r["list_id"] for r in expected.where("email IS NOT NULL AND certi_code IS NOT NULL AND list_id > 0").select("list_id").distinct().orderBy("list_id").limit(5).collect()]
    lost, doubled, changed, moved, foreign = keys
    n = F.when(F.col("list_id") == lost, 0).when(F.col("list_id") == doubled, 2).otherwise(1)
    old = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    rows = expected.withColumn("_n", F.explode(F.array_repeat(F.lit(1), n.cast("int")))).withColumn("insert_timestamp", old)
    rows = rows.withColumn("scn", F.when(F.col("list_id") == changed, F.col("scn") + 1).otherwise(F.col("scn")))
    # The code stands in the place of the name, which is NULL there.
    here = F.col("list_id") == moved
    rows = rows.withColumn("name", F.when(here, F.col("certi_code")).otherwise(F.col("name")))
    rows = rows.withColumn("certi_code", F.when(~here, F.col("certi_code")))
    table = fresh_contact_table(spark, "mend", 8)
    append_contacts(rows, table)
    append_contacts(expected.where(F.col("list_id") == foreign).withColumn("row_id", F.lit(None).cast("string")), table)
    report = J.mend_contact_table(spark, odd, table, TS)
    status = {(r["list_id"], r["row_id"] is None): r["status"] for r in report.where(F.col("list_id").isin(keys)).collect()}
    assert status == {(lost, False): "missing", (doubled, False): "surplus", (changed, False): "altered", (moved, False): "altered", (foreign, True): "surplus"}
    mended = read_contacts(spark, table)
    assert rows_of(mended.drop("insert_timestamp")) == rows_of(expected.drop("insert_timestamp"))
    untouched = mended.join(report.select("role_type", "list_id"), ["role_type", "list_id"], "left_anti")
    assert untouched.where(F.col("insert_timestamp") != old).isEmpty()
    before = files(spark, table)
    assert J.mend_contact_table(spark, odd, table, TS).isEmpty() and files(spark, table) == before


def test_range_units_survive_stops(spark, odd, duck_odd, monkeypatch):
    table, work = fresh_contact_table(spark, "units", batches=True), run_folder(spark, "test-units")

    def run(**options):
        return J.load_range_units(spark, odd, TS, table, work, wave_rows=1000, **options)

    first = rows_of(run(max_waves=2))
    with monkeypatch.context() as m:  # stopped after a batch is appended, before it is recorded
        def stop(*_):
            raise RuntimeError("stopped")
        m.setattr(range_units, "range_id_of", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    units = run()
    assert_same_rows(read_contacts(spark, table), duck_odd, J.FULL_LOAD_SQL)
    assert first and not first - rows_of(units)
    assert {r["run_no"] for r in units.collect()} == {1, 3}
    counts = duck_odd.execute(f"SELECT table_name, range_id, start_key, end_key, row_count FROM ({RANGE_COUNTS_SQL}) WHERE row_count > 0").fetchall()
    assert {tuple(r)[:5] for r in units.where("rows_loaded > 0").collect()} == set(counts)
    assert rows_of(run()) == rows_of(units)  # nothing is left to do
    with pytest.raises(ValueError, match="load_ts"):
        J.load_range_units(spark, odd, "2025-01-01", table, work)


def test_range_units_take_few_waves_of_a_table(spark, odd):
    table, work = fresh_contact_table(spark, "waves", batches=True), run_folder(spark, "test-waves")
    sources = Sources(spark, odd)
    for t in PARTY_TABLES:  # keys spread over 80 ranges
        spread = F.pmod(F.xxhash64(t.key), F.lit(8_000_000))
        sources = sources.with_table(t.name, sources(t.name).withColumn(t.key, spread))
    units = range_units.load_range_units(sources, table, work, TS, wave_rows=1, max_waves=1)
    name, loaded, rows = units.groupBy("table_name").agg(F.count(F.lit(1)), F.sum("rows_loaded")).first()
    key = next(t.key for t in PARTY_TABLES if t.name == name)
    first, last = sources(name).agg(F.min(key), F.max(key)).first()
    end = units.agg(F.max("end_key")).first()[0]
    assert loaded > 1 and (end - first) * 8 > (last - first) * 0.9  # an eighth of the keys
    assert rows == read_contacts(spark, table).count() > 0
