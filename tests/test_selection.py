"""Row selection and field-rule jobs against their reference SQL."""

from __future__ import annotations

import pytest

from contactmesh.jobs import selection as J

from conftest import assert_same_rows

CASES = [
    (J.in_force_party_rows, J.IN_FORCE_PARTY_ROWS_SQL),
    (J.committed_log_rows, J.COMMITTED_LOG_ROWS_SQL),
    (J.attach_address, J.ATTACHED_ADDRESS_SQL),
    (J.project_contact, J.PROJECTED_BASE_CONTACTS_SQL),
    (J.normalize_email, J.NORMALIZED_EMAILS_SQL),
    (J.trim_address, J.TRIMMED_ADDRESSES_SQL),
    (J.normalize_mobile, J.NORMALIZED_MOBILES_SQL),
    (J.filter_key_range, J.FIRST_RANGE_POLICY_HOLDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


# The e-mails, addresses and phone numbers below are made up for the tests.
def test_email_rule_examples(spark):
    from contactmesh.functions.fields import normalize_email

    df = spark.createDataFrame([("\t A@B.COM \r\n",), (" \t",), ("x　",), (None,)], "e string")
    got = [r[0] for r in df.select(normalize_email("e")).collect()]
    assert got == ["a@b.com", None, "x　", None]


def test_email_rule_is_idempotent(spark, odd):
    out = J.normalize_email(spark, odd)
    from contactmesh.functions.fields import normalize_email

    again = out.where(out.email.isNotNull()).select("email", normalize_email("email").alias("twice"))
    assert again.where("email <> twice").count() == 0


def test_address_rule_examples(spark):
    from contactmesh.functions.fields import trim_address

    rows = [("\t 台北市 X Rd \n",), ("　台北市",), ("   ",), ("a ",), ("\x00b\x1f",)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(trim_address("a")).collect()]
    assert got == ["台北市 X Rd", "　台北市", None, "a ", "b"]


def test_mobile_rule_examples(spark):
    from contactmesh.functions.fields import canonical_phone, is_mobile_number

    rows = [(" 0912-345-678\t",), ("+886-912345678",), ("(02)2345-6789",), ("0912345678 ",), ("",)]
    df = spark.createDataFrame(rows, "m string").select(canonical_phone("m").alias("p"))
    got = [tuple(r) for r in df.select("p", is_mobile_number(df.p)).collect()]
    assert got == [
        ("0912345678", True),
        ("0912345678", True),
        ("0223456789", False),
        ("0912345678 ", False),
        (None, False),
    ]


def test_key_range_is_half_open(spark):
    from contactmesh.operators.gates import filter_key_range

    df = spark.createDataFrame([(5,), (100004,), (100005,), (None,)], "list_id long")
    got = sorted(r[0] for r in filter_key_range(df, "list_id", 5, 100005).collect())
    assert got == [5, 100004]
