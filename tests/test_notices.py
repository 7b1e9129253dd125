"""Contact details from before a policy change."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from contactmesh.jobs import history as J
from contactmesh.operators.notices import contacts_before_changes
from contactmesh.operators.ordered import carry_forward


def test_contacts_before_changes_match_sql(spark, odd, sf001, duck_odd, duck_sf001):
    assert_same_rows(J.change_notice_contacts(spark, odd), duck_odd, J.NOTICE_CONTACTS_SQL)
    assert_same_rows(J.change_notice_contacts(spark, sf001), duck_sf001, J.NOTICE_CONTACTS_SQL)


def test_rows_of_the_change_itself_are_left_out(spark):
    """Made-up versions: one change has brought the two latest before its end."""
    party = "policy_id long, list_id long, name string, mobile_tel string, email string, address_id long, src_rowid string, update_time string"
    holders = spark.createDataFrame([(1, 5, "a", "1", None, None, "r0", "2020-01-01")], party)
    logs = spark.createDataFrame(
        [(1, 5, "a", str(n), None, None, f"r{n}", f"2020-0{n}-01", n, c) for n, c in [(2, 70), (3, 71), (4, 71), (6, 72)]],
        party + ", log_id long, policy_chg_id long",
    )
    ends = [(70, 1, 2, "2020-02-01"), (71, 1, 2, "2020-05-01"), (72, 1, 2, "2020-07-01"), (73, None, 2, "2020-07-01"), (74, 1, 1, "2020-07-01"), (75, 1, 2, "2019-01-01")]
    changes = spark.createDataFrame(ends, "policy_chg_id long, policy_id long, policy_chg_status int, finish_time string")
    addresses = spark.createDataFrame([], "address_id long, address_1 string")
    found = contacts_before_changes(changes, holders, logs, addresses)
    assert {r["policy_chg_id"]: r["mobile_tel"] for r in found.collect()} == {70: "1", 71: "2", 72: "4", 73: None, 75: None}
    assert contacts_before_changes(changes.limit(0), holders, logs, addresses).isEmpty()
    assert contacts_before_changes(changes, holders.limit(0), logs.limit(0), addresses).count() == 5


@pytest.mark.parametrize("partitions", [1, 16])
def test_carry_forward_crosses_partitions(spark, partitions):
    rows = spark.range(2000).select(
        F.when(F.col("id") < 1500, 1).otherwise(F.col("id") % 7).alias("g"), "id", F.when(F.col("id") % 600 == 3, F.col("id")).alias("v")
    )
    got = {(r["g"], r["id"]): r["last_v"] for r in carry_forward(rows, ["g"], ["g", "id"], ["v"], partitions).collect()}
    last, want = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r["g"], r["id"])):
        last[r["g"]] = r["v"] if r["v"] is not None else last.get(r["g"])
        want[r["g"], r["id"]] = last[r["g"]]
    assert got == want
