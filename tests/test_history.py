"""Change-log history jobs against reference SQL, and the skew-safe ordered
operators against a plain window on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contactmesh.jobs import history as J
from contactmesh.operators.ordered import predecessor, prior_running_max

from conftest import assert_same_rows, rows_of

CASES = [
    (J.latest_log_version, J.LATEST_LOG_VERSION_SQL),
    (J.as_of_contacts, J.AS_OF_CONTACTS_SQL),
    (J.contact_snapshot_diff, J.SNAPSHOT_DIFF_SQL),
    (J.contact_change_history, J.CHANGE_HISTORY_SQL),
    (J.rapid_contact_changes, J.RAPID_CHANGES_SQL),
    (J.flag_consistency_report, J.FLAG_CONSISTENCY_SQL),
    (J.duplicate_log_deliveries, J.DUPLICATE_DELIVERIES_SQL),
    (J.late_log_rows, J.LATE_LOG_ROWS_SQL),
    (J.contact_history_scd2, J.CONTACT_HISTORY_SCD2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("as_of", ["2016-06-30 12:00:00", "2030-01-01 00:00:00"])
def test_as_of_other_times(spark, sf001, duck_sf001, as_of):
    assert_same_rows(J.as_of_contacts(spark, sf001, as_of=as_of), duck_sf001, J.as_of_sql(as_of))


def _skewed(spark):
    # One hot group holding most rows, a few small groups, NULL order values
    # and ties, spread over many range partitions.
    rows = [(1, 7, (i * 37) % 500 if i % 11 else None, i) for i in range(3000)]
    rows += [(g, g, i, 10_000 + g * 10 + i) for g in range(2, 40) for i in range(3)]
    return spark.createDataFrame(rows, "g int, k int, t int, id int")


def test_predecessor_matches_window_under_skew(spark):
    df = _skewed(spark)
    got = predecessor(df, ["g", "k"], ["g", "k", "t", "id"], ["id"], partitions=16)
    w = Window.partitionBy("g", "k").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.select("g", "k", "t", "id", F.lag("id").over(w).alias("prev_id"))
    assert rows_of(got.select("g", "k", "t", "id", "prev_id")) == rows_of(want)


def test_prior_running_max_matches_window(spark):
    df = _skewed(spark).select(F.col("g").cast("string").alias("grp"), "id", "t")
    got = prior_running_max(df, ["grp"], "id", "t", partitions=16)
    w = Window.partitionBy("grp").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("grp", "id", "t", F.max("t").over(w).alias("prior_max"))
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("t", ["2018-03-01 00:00:00", "2023-01-01 00:00:00"])
def test_history_slices_are_as_of_snapshots(spark, odd, t):
    from pyspark.sql import functions as F

    from contactmesh.schema import CONTACT_COLUMNS

    hist = J.contact_history_scd2(spark, odd)
    at = F.lit(t).cast("timestamp_ntz")
    valid = hist.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    assert rows_of(valid.select(*CONTACT_COLUMNS)) == rows_of(J.as_of_contacts(spark, odd, as_of=t))


@pytest.mark.parametrize("days,least", [(1, 2), (30, 2), (2000, 4)])
def test_rapid_changes_with_other_windows(spark, odd, duck_odd, days, least):
    assert_same_rows(J.rapid_contact_changes(spark, odd, days, least), duck_odd, J.rapid_changes_sql(days, least))
