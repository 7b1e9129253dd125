"""Contacts published in one step: refresh, merge of small files, nightly runs."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import pytest
from conftest import assert_same_rows, rows_of
from pyspark.sql import functions as F

from contactmesh.jobs import published as J
from contactmesh.jobs.loading import contact_rows
from contactmesh.operators import published as P
from contactmesh.plans import nightly
from contactmesh.plans.nightly import run_nightly_update
from contactmesh.schema import CHANGE_TABLE, LOG_TABLES
from contactmesh.session import run_folder
from contactmesh.sources.tables import Sources


def stop(*_, **__):
    raise RuntimeError("stopped")


def test_refresh_replaces_all_rows_or_none(spark, odd, duck_odd, monkeypatch):
    store = run_folder(spark, "test-refresh")
    P.publish(spark, store, {P.CONTACTS: contact_rows(spark, odd).limit(7)})
    before = rows_of(P.read_published(spark, store))
    with monkeypatch.context() as m:  # stopped after the files are written
        m.setattr(P.F, "regexp_extract", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            J.refresh_contact_table(spark, odd, target=store)
    assert rows_of(P.read_published(spark, store)) == before
    for _ in range(2):
        assert_same_rows(J.refresh_contact_table(spark, odd, target=store), duck_odd, J.PUBLISHED_CONTACTS_SQL)


def test_small_files_merge_once(spark, odd, monkeypatch):
    store = run_folder(spark, "test-merge")
    rows = contact_rows(spark, odd).withColumn("_part", F.pmod(F.xxhash64("row_id"), F.lit(12))).checkpoint()

    def part(i: int):
        return {P.CONTACTS: rows.where(F.col("_part") == i).drop("_part").coalesce(1)}

    with ThreadPool(5) as pool:  # loads may run side by side
        assert all(pool.map(lambda i: P.publish(spark, store, part(i), batch=f"b{i}"), range(10)))
    want = rows_of(P.read_published(spark, store))
    # Files of about a tenth of the whole, so that some are left alone later.
    mb = sum(P.live_files(spark, store).values()) / 2**20 / 3
    read = P.read_files
    with monkeypatch.context() as m:  # a load arrives while files are merged
        def late(*args):
            P.publish(spark, store, part(10), batch="b10")
            return read(*args)
        m.setattr(P, "read_files", late)
        report = P.merge_small_files(spark, store, mb)
    want += rows_of(part(10)[P.CONTACTS])
    live = P.live_files(spark, store)
    assert rows_of(P.read_published(spark, store)) == want
    assert report["files_before"] == 10 and report["files_after"] == len(live) <= 2 * sum(live.values()) / 2**20 / mb + 1
    P.merge_small_files(spark, store, mb)
    assert P.live_files(spark, store) == live
    assert not P.publish(spark, store, part(3), batch="b3") and not P.publish(spark, store, part(10), batch="b10")
    assert P.publish(spark, store, part(11), batch="b11")
    large = {f for f, size in live.items() if size >= mb * 2**19}
    P.merge_small_files(spark, store, mb)
    assert large and large <= set(P.live_files(spark, store))
    assert rows_of(P.read_published(spark, store)) == rows_of(rows.drop("_part"))


def test_nightly_runs_equal_one_merge_of_valid_rows(spark, odd, duck_odd, monkeypatch):
    store, sources = run_folder(spark, "test-nightly"), Sources(spark, odd)
    ts = "2024-01-01 00:00:00"
    open_changes = sources(CHANGE_TABLE).withColumn("policy_chg_status", F.when(F.col("policy_chg_id") % 2 == 0, F.col("policy_chg_status")))
    early = sources.with_table(CHANGE_TABLE, open_changes)
    for t in LOG_TABLES:
        middle = sources(t.name).agg(F.percentile_approx("log_id", 0.5)).first()[0]
        early = early.with_table(t.name, sources(t.name).where(F.col("log_id") <= middle))
    first, second = run_nightly_update(early, store, ts), run_nightly_update(early, store, ts)
    assert first.rows_merged and second.rows_merged and second.rows_waiting
    before = rows_of(P.read_published(spark, store))
    with monkeypatch.context() as m:  # stopped before the commit
        m.setattr(nightly, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run_nightly_update(sources, store, ts)
    assert rows_of(P.read_published(spark, store)) == before
    assert_same_rows(J.nightly_contact_update(spark, odd, ts, store), duck_odd, J.NIGHTLY_CONTACTS_SQL)
    assert run_nightly_update(sources, store, "2025-01-01").rows_merged == 0
    assert_same_rows(P.read_published(spark, store), duck_odd, J.NIGHTLY_CONTACTS_SQL)
    runs = P.read_published(spark, store, nightly.RUNS, nightly.RUNS_SCHEMA)
    rejected = P.read_published(spark, store, nightly.QUARANTINE, nightly.QUARANTINE_SCHEMA)
    assert runs.count() == 4 and runs.agg(F.sum("rows_quarantined")).first()[0] == rejected.count()
    want = duck_odd.execute(f"SELECT count(*) FROM ({J.PUBLISHED_CONTACTS_SQL}) WHERE {J.VIOLATION_SQL}").fetchone()[0]
    assert rejected.count() == want > 0
