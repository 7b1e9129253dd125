"""Key bounds, range plans, counts, load report and balanced ranges."""

from __future__ import annotations

import pytest

from contactmesh.jobs import ranges as J
from contactmesh.plans.loads import contacts
from contactmesh.sources.tables import Sources

from conftest import assert_same_rows


def test_key_bounds(spark, sf001, duck_sf001):
    assert_same_rows(J.key_bounds(spark, sf001), duck_sf001, J.KEY_BOUNDS_SQL)


def test_key_range_plan(spark, sf001, duck_sf001):
    assert_same_rows(J.key_range_plan(spark, sf001), duck_sf001, J.KEY_RANGE_PLAN_SQL)


@pytest.mark.parametrize("step", [100_000, 7_777])
def test_range_counts(spark, odd, duck_odd, step):
    assert_same_rows(J.range_counts(spark, odd, step=step), duck_odd, J.range_counts_sql(step))


def test_range_counts_sum_to_load_count_whatever_the_step(spark, sf001):
    totals = set()
    for step in (1_000, 100_000, 10_000_000):
        df = J.range_counts(spark, sf001, step=step)
        totals.add(df.groupBy().sum("row_count").collect()[0][0])
    n = contacts(Sources(spark, sf001)).count()
    assert totals == {n}


def test_load_report(spark, odd, duck_odd):
    assert_same_rows(J.load_report(spark, odd), duck_odd, J.LOAD_REPORT_SQL)


@pytest.mark.parametrize("max_rows", [100_000, 97, 1])
def test_balanced_key_ranges(spark, odd, duck_odd, max_rows):
    assert_same_rows(
        J.balanced_key_ranges(spark, odd, max_rows=max_rows), duck_odd, J.balanced_key_ranges_sql(max_rows)
    )
