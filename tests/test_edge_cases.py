"""Load rules on small hand-built source tables, one rule per test, and
plan properties of the load."""

from __future__ import annotations

import datetime as dt

import pytest

from contactmesh.operators.checks import check_primary_key
from contactmesh.plans.loads import contacts, load_base, load_log
from contactmesh.schema import BASE_ROW_COLUMNS, LOG_ROW_COLUMNS
from contactmesh.sources.tables import Sources

TS = dt.datetime(2024, 1, 1)
BASE_DDL = ", ".join(
    f"{c} {t}" for c, t in (
        ("list_id", "bigint"), ("policy_id", "bigint"), ("name", "string"), ("certi_code", "string"),
        ("mobile_tel", "string"), ("email", "string"), ("update_time", "timestamp_ntz"),
        ("address_id", "bigint"), ("src_rowid", "string"), ("src_scn", "bigint"),
    )
)
LOG_DDL = BASE_DDL + ", log_id bigint, policy_chg_id bigint, last_cmt_flg string"


# Made-up party rows for the tests: names, codes, phones and addresses are invented.
def party(list_id, policy_id=100, name="Lin", email="a@b.c", address_id=7, scn=5, when=None, rowid=None):
    return (list_id, policy_id, name, "A123", "0912345678", email, when or dt.datetime(2020, 5, 6, 10, 20, 30),
            address_id, rowid or f"R{list_id}", scn)


def log(list_id, log_id, chg=900, flag="Y", **kw):
    return party(list_id, **kw) + (log_id, chg, flag)


def make_sources(spark, base=(), logs=(), masters=((100, 0),), changes=((900, 2),), addresses=((7, " Rd 1 "),)):
    frames = {
        "t_policy_holder": spark.createDataFrame(list(base), BASE_DDL),
        "t_insured_list": spark.createDataFrame([], BASE_DDL),
        "t_contract_bene": spark.createDataFrame([], BASE_DDL),
        "t_policy_holder_log": spark.createDataFrame(list(logs), LOG_DDL),
        "t_insured_list_log": spark.createDataFrame([], LOG_DDL),
        "t_contract_bene_log": spark.createDataFrame([], LOG_DDL),
        "t_contract_master": spark.createDataFrame(list(masters), "policy_id bigint, liability_state int"),
        "t_policy_change": spark.createDataFrame(list(changes), "policy_chg_id bigint, policy_chg_status int"),
        "t_address": spark.createDataFrame(list(addresses), "address_id bigint, address_1 string"),
    }
    return Sources(spark, frames=frames)


def base_rows(spark, **kw):
    return [r.asDict() for r in load_base(make_sources(spark, **kw), "t_policy_holder", TS).collect()]


def log_rows(spark, **kw):
    return [r.asDict() for r in load_log(make_sources(spark, **kw), "t_policy_holder_log", TS).collect()]


def test_fields_of_one_base_row(spark):
    [r] = base_rows(spark, base=[party(1, name=" Lin ", email="\t A@B.COM \r\n")])
    assert r["name"] == " Lin "
    assert r["email"] == "a@b.com"
    assert r["address_1"] == "Rd 1"
    assert r["update_time"] == dt.datetime(2020, 5, 6)
    assert r["insert_timestamp"] == r["update_timestamp"] == TS
    assert (r["role_type"], r["scn"], r["commit_scn"], r["row_id"]) == (1, 5, 5, "R1")


def test_keep_time_keeps_the_time_of_day(spark):
    src = make_sources(spark, base=[party(1)])
    [r] = load_base(src, "t_policy_holder", TS, keep_time=True).collect()
    assert r.update_time == dt.datetime(2020, 5, 6, 10, 20, 30)


def test_blank_values_become_null(spark):
    [r] = base_rows(spark, base=[party(1, name="", email=" \t")], addresses=((7, "   "),))
    assert r["name"] is None and r["email"] is None and r["address_1"] is None


def test_wide_padding_is_kept(spark):
    [r] = base_rows(spark, base=[party(1)], addresses=((7, "　台北市 "),))
    assert r["address_1"] == "　台北市 "


def test_address_null_or_unmatched_keeps_row(spark):
    rows = base_rows(spark, base=[party(1, address_id=None), party(2, address_id=8)])
    assert sorted((r["list_id"], r["address_id"], r["address_1"]) for r in rows) == [(1, None, None), (2, 8, None)]


def test_base_gate(spark):
    rows = base_rows(
        spark,
        base=[party(1, policy_id=None), party(2, policy_id=101), party(3, policy_id=102),
              party(4, policy_id=103), party(5)],
        masters=((100, 0), (102, None), (103, 1)),
    )
    assert [r["list_id"] for r in rows] == [5]


def test_repeated_contract_multiplies_rows(spark):
    rows = base_rows(spark, base=[party(1)], masters=((100, 0), (100, 0)))
    assert len(rows) == 2


def test_repeated_address_multiplies_rows(spark):
    rows = base_rows(spark, base=[party(1)], addresses=((7, "a"), (7, "b")))
    assert sorted(r["address_1"] for r in rows) == ["a", "b"]


def test_log_gate_and_flags(spark):
    rows = log_rows(
        spark,
        logs=[log(1, 11, flag="y"), log(2, 12, flag="N"), log(3, 13, flag=None), log(4, 14, flag="Y "),
              log(5, 15, chg=901), log(6, 16, chg=902), log(7, 17, chg=None), log(8, 18)],
        changes=((900, 2), (901, None), (902, 1)),
    )
    assert [r["list_id"] for r in rows] == [8]


def test_log_ignores_contract_and_keeps_null_policy(spark):
    rows = log_rows(spark, logs=[log(1, 11, policy_id=None), log(2, 12, policy_id=999)], masters=())
    assert sorted((r["list_id"], r["policy_id"]) for r in rows) == [(1, None), (2, 999)]


def test_null_keys(spark):
    assert base_rows(spark, base=[party(None)]) == []
    rows = log_rows(spark, logs=[log(None, 11), log(3, None)])
    assert [(r["list_id"]) for r in rows] == [0]


def test_null_scn_becomes_zero(spark):
    [r] = base_rows(spark, base=[party(1, scn=None)])
    assert (r["scn"], r["commit_scn"]) == (0, 0)


def test_beneficiary_email_is_null(spark):
    frames = make_sources(spark)
    src = frames.with_table("t_contract_bene", spark.createDataFrame([party(1)], BASE_DDL))
    src = src.with_table("t_contract_bene_log", spark.createDataFrame([log(1, 11)], LOG_DDL))
    rows = contacts(src, ["t_contract_bene", "t_contract_bene_log"], TS).collect()
    assert len(rows) == 2 and all(r.email is None and r.role_type == 3 for r in rows)


def test_two_flagged_versions_fail_key_check_but_roles_do_not(spark):
    src = make_sources(spark, base=[party(1)], logs=[log(1, 11), log(1, 12)])
    src = src.with_table("t_insured_list", spark.createDataFrame([party(1)], BASE_DDL))
    rows = contacts(src, load_ts=TS)
    assert rows.count() == 4
    assert [tuple(r) for r in check_primary_key(rows).collect()] == [(1, 1, 3)]


def test_union_keeps_every_row(spark):
    src = make_sources(spark, base=[party(1)], logs=[log(1, 11), log(1, 11)])
    assert contacts(src, load_ts=TS).count() == 3


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_plan_has_no_python_and_pushes_gates(spark, sf001):
    plan = _plan(contacts(Sources(spark, sf001), load_ts=TS))
    assert "Python" not in plan
    assert "EqualTo(liability_state,0)" in plan
    assert "EqualTo(policy_chg_status,2)" in plan
    assert "EqualTo(last_cmt_flg,Y)" in plan


def test_projection_prunes_columns(spark, sf001):
    plan = _plan(contacts(Sources(spark, sf001), load_ts=TS).select("role_type", "email"))
    assert "ReadSchema" in plan
    for unused in ("certi_code", "src_rowid", "src_scn", "mobile_tel"):
        assert unused not in plan


def test_base_and_log_columns_line_up():
    assert set(BASE_ROW_COLUMNS) < set(LOG_ROW_COLUMNS)


@pytest.mark.parametrize("name", ["t_Policy_Holder", "T_POLICY_HOLDER_LOG"])
def test_table_names_ignore_case(name):
    from contactmesh.schema import party_table

    assert party_table(name).name == name.lower()
