"""Contact-table lifecycle: truncate, refresh, resume, incremental load,
upsert, lookup layout, lookups and partitioned export."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from contactmesh.jobs import tables as J
from contactmesh.jobs.loading import fresh_contact_table
from contactmesh.operators.lifecycle import (
    create_table,
    drop_table,
    read_contacts,
    replace_contacts,
)
from contactmesh.plans.loads import contacts
from contactmesh.schema import  PARTY_TABLES
from contactmesh.session import run_folder
from contactmesh.sources.tables import Sources

from conftest import assert_same_rows, rows_of

TS = "2024-01-01 00:00:00"


def test_create_and_drop_fail_when_repeated(spark):
    db = f"cm_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    create_table(spark, f"{db}.c")
    with pytest.raises(Exception):
        create_table(spark, f"{db}.c")
    drop_table(spark, f"{db}.c")
    with pytest.raises(Exception):
        drop_table(spark, f"{db}.c")


def test_replacing_a_bucketed_table_leaves_no_old_bucket(spark, sf0001):
    table = fresh_contact_table(spark, "buckets") + "_keyed"
    create_table(spark, table, key_buckets=8)
    rows = contacts(Sources(spark, sf0001), PARTY_TABLES, TS)
    assert replace_contacts(rows, table) == read_contacts(spark, table).count()
    few = rows.where("role_type = 1").orderBy("list_id", "row_id").limit(3).checkpoint()
    assert replace_contacts(few, table) == 3
    assert rows_of(read_contacts(spark, table)) == rows_of(few)
    assert replace_contacts(few.limit(0), table) == 0
    assert read_contacts(spark, table).isEmpty()


def test_lookup_layout_keeps_rows_and_rejects_other_columns(spark, odd, duck_odd):
    with pytest.raises(ValueError):
        J.lookup_layout(spark, odd, columns=("name",))
    out = J.lookup_layout(spark, odd, columns=("EMAIL", "policy_id"))
    assert_same_rows(out, duck_odd, J.FULL_LOAD_SQL)


def _table_bytes(spark, table):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[0][1]
    files = glob.glob(os.path.join(location.replace("file:", ""), "role_type=*", "*.parquet"))
    return sum(os.path.getsize(f) for f in files)


def test_lookup_contacts_matches_sql(spark, odd, duck_odd):
    assert_same_rows(J.lookup_contacts(spark, odd), duck_odd, J.LOOKUP_TOP_MOBILE_SQL)


def test_export_partitioned_round_trip(spark, odd, duck_odd):
    path = run_folder(spark, "export-test") + "/contacts"
    out = J.export_contacts_partitioned(spark, odd, path=path)
    assert_same_rows(out, duck_odd, J.FULL_LOAD_SQL)
    one = spark.read.parquet(f"{path}/role_type=2")
    assert one.count() == out.where("role_type = 2").count()
    assert sorted(os.path.basename(p) for p in glob.glob(path.replace("file:", "") + "/role_type=*")) == [
        "role_type=1", "role_type=2", "role_type=3"
    ]


def test_append_contacts_returns_the_count_and_keeps_repeats(spark, sf0001):
    from contactmesh.operators.lifecycle import append_contacts

    table = fresh_contact_table(spark, "append")
    rows = contacts(Sources(spark, sf0001), load_ts=TS)
    n = rows.count()
    assert append_contacts(rows, table) == n
    assert append_contacts(rows, table) == n
    assert read_contacts(spark, table).count() == 2 * n
    assert rows_of(read_contacts(spark, table).distinct()) == rows_of(rows.distinct())
