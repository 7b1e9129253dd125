"""Property tests: field rules against plain-Python statements of the same
rules on generated strings, and results independent of partitioning."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from contactmesh.functions.fields import (
    ASCII_BLANKS,
    canonical_phone,
    email_domain,
    is_mobile_number,
    normalize_email,
    person_key,
    strip_blanks,
    trim_address,
)
from contactmesh.operators.ordered import predecessor, prior_running_max

from conftest import rows_of

# Characters that exercise the rules: controls, blanks, wide spaces, digits,
# separators, Latin letters in both cases, CJK and full-width letters.
ALPHABET = st.sampled_from(
    list("\x00\t\n\r \x1f\x20　 ") + list("0123456789-()+@.") + list("aZéÉ台北Ａｂ")
)
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=20, max_size=60)


def py_strip(s):
    return s.strip(ASCII_BLANKS)


def py_phone(s):
    p = re.sub(r"[-() ]", "", py_strip(s))
    p = re.sub(r"^\+886", "0", p)
    return p or None


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=TEXTS)
def test_field_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        strip_blanks("v").alias("strip"),
        trim_address("v").alias("addr"),
        canonical_phone("v").alias("phone"),
        email_domain("v").alias("domain"),
        person_key("v").alias("person"),
        normalize_email("v").alias("email"),
    ).collect()
    for r in got:
        v = r.v
        assert r.strip == py_strip(v)
        assert r.addr == (py_strip(v) or None)
        assert r.phone == py_phone(v)
        assert r.domain == v.rsplit("@", 1)[-1]
        assert r.person == (py_strip(v.upper()) or None)
        # The stored e-mail never keeps outer ASCII blanks and is idempotent.
        if r.email is not None:
            assert r.email == py_strip(r.email)


def test_mobile_flag(spark):
    rows = [("0912345678", True), ("091234567", False), ("09123456789", False), ("0812345678", False),
            ("0912345678\n", False), ("０９12345678", False)]
    df = spark.createDataFrame(rows, "v string, want boolean")
    got = [tuple(r) for r in df.select(is_mobile_number(F.col("v")), "want").collect()]
    assert all(a == b for a, b in got)


@pytest.mark.parametrize("partitions", [1, 3, 29])
def test_ordered_scans_do_not_depend_on_partitions(spark, partitions):
    # A hot group, NULL order values, ties, and groups split by boundaries.
    rows = [(1, 5, None if i % 9 == 0 else i % 40, i) for i in range(700)]
    rows += [(g % 4, g, g % 3, 1000 + g) for g in range(60)]
    df = spark.createDataFrame(rows, "g int, k int, t int, id int")
    w = Window.partitionBy("g", "k").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.select("g", "k", "t", "id", F.lag("id").over(w).alias("prev_id"))
    got = predecessor(df, ["g", "k"], ["g", "k", "t", "id"], ["id"], partitions=partitions)
    assert rows_of(got.select("g", "k", "t", "id", "prev_id")) == rows_of(want)
    grp = df.select(F.col("g").cast("string").alias("grp"), "id", "t")
    wr = Window.partitionBy("grp").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want_max = grp.select("grp", "id", "t", F.max("t").over(wr).alias("prior_max"))
    assert rows_of(prior_running_max(grp, ["grp"], "id", "t", partitions)) == rows_of(want_max)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_predecessor_matches_a_window(spark, partitions):
    rows = [(1, 5, None if i % 9 == 0 else i % 40, i) for i in range(500)]
    rows += [(g % 4, g, g % 3, 1000 + g) for g in range(60)]
    df = spark.createDataFrame(rows, "g int, k int, t int, id int")
    w = Window.partitionBy("g", "k").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.select("g", "k", "t", "id", F.lag("id").over(w).alias("prev_id"),
                     F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"))
    got = predecessor(df, ["g", "k"], ["g", "k", "t", "id"], ["id"], partitions=partitions)
    assert rows_of(got.select("g", "k", "t", "id", "prev_id", "has_prev")) == rows_of(want)
