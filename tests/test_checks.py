"""Constraint checks against reference SQL and hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from contactmesh.jobs import checks as J
from contactmesh.operators import checks as C
from contactmesh.schema import CONTACT_SCHEMA

from conftest import assert_same_rows

CASES = [
    (J.check_primary_key, J.REPEATED_KEYS_SQL),
    (J.check_schema, J.SCHEMA_VIOLATIONS_SQL),
    (J.pre_append_key_check, J.PRE_APPEND_CLASHES_SQL),
    (J.contact_field_quality, J.FIELD_QUALITY_SQL),
    (J.quarantine_invalid_contacts, J.VALID_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


# Made-up contact rows for the tests.
def _contact(spark, rows):
    base = dict.fromkeys(CONTACT_SCHEMA.fieldNames())
    full = [tuple({**base, **r}.values()) for r in rows]
    nullable = CONTACT_SCHEMA.fromJson(CONTACT_SCHEMA.jsonValue())
    for f in nullable.fields:
        f.nullable = True
    return spark.createDataFrame(full, nullable)


def test_name_width_is_bytes_not_characters(spark):
    df = _contact(spark, [
        {"role_type": 1, "list_id": 1, "name": "台" * 100},
        {"role_type": 1, "list_id": 2, "name": "台" * 101},
        {"role_type": None, "list_id": 3},
    ])
    got = sorted((r.list_id, r.column_name, r.violation, r.byte_length) for r in C.check_schema(df).collect())
    assert got == [(2, "name", "too_long", 303), (3, "role_type", "null", None)]


def test_primary_key_counts_identical_rows_and_ignores_other_roles(spark):
    df = _contact(spark, [
        {"role_type": 1, "list_id": 7}, {"role_type": 1, "list_id": 7},
        {"role_type": 2, "list_id": 7},
    ])
    assert [tuple(r) for r in C.check_primary_key(df).collect()] == [(1, 7, 2)]
    with pytest.raises(C.ConstraintViolation) as raised:
        C.check_primary_key(df, enforce=True)
    report = str(raised.value).rpartition(" ")[2]
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [(1, 7, 2)]


def test_enforce_schema_fails_the_consuming_job(spark):
    df = _contact(spark, [{"role_type": 1, "list_id": None}])
    with pytest.raises(Exception):
        C.enforce_schema(df).collect()
    ok = _contact(spark, [{"role_type": 1, "list_id": 1}])
    assert C.enforce_schema(ok).count() == 1


def test_quarantine_keeps_whole_input(spark, odd):
    from contactmesh.jobs.loading import contact_rows

    valid = J.quarantine_invalid_contacts(spark, odd).count()
    bad = contact_rows(spark, odd).where(C.has_violation(contact_rows(spark, odd))).count()
    total = contact_rows(spark, odd).count()
    assert valid < total and valid + bad == total


def test_validate_source_schemas(spark, odd):
    out = J.validate_source_schemas(spark, odd)
    rows = out.collect()
    assert all(r.present and r.matches for r in rows)
    assert len(rows) == 10 * 3 + 13 * 3 + 6


def test_validate_source_schemas_reports_mistyped_column(spark, odd):
    from pyspark.sql import functions as F
    from contactmesh.sources.tables import Sources, validate_source_schemas

    src = Sources(spark, odd)
    bad = src("t_address").withColumn("address_id", F.col("address_id").cast("string")).drop("address_1")
    patched = src.with_table("t_address", bad)
    rows = {(r.table_name, r.column_name): r for r in validate_source_schemas(patched).collect()}
    assert rows[("t_address", "address_id")].actual_type == "string"
    assert not rows[("t_address", "address_1")].present
    with pytest.raises(ValueError):
        validate_source_schemas(patched, enforce=True)


def test_enforced_append_writes_nothing_when_a_row_is_too_wide(spark, odd):
    from contactmesh.jobs.loading import append_loads, fresh_contact_table
    from contactmesh.operators.lifecycle import read_contacts
    from contactmesh.schema import PARTY_TABLES
    from contactmesh.sources.tables import Sources

    table = fresh_contact_table(spark, "enforced")
    with pytest.raises(Exception):
        append_loads(Sources(spark, odd), table, PARTY_TABLES, dt.datetime(2024, 1, 1), enforce=True)
    assert read_contacts(spark, table).count() == 0


def test_guarded_append_refuses_clashing_keys(spark, odd):
    from contactmesh.jobs.loading import fresh_contact_table
    from contactmesh.operators.lifecycle import read_contacts

    table = fresh_contact_table(spark, "guard")
    clashes = J.pre_append_key_check(spark, odd, target=table)
    assert clashes.count() > 0
    base_only = read_contacts(spark, table).count()
    from contactmesh.jobs.operators import load_base

    assert base_only == load_base(spark, odd).count()
