"""Person, policy and source-report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from contactmesh.jobs import analytics as J

from conftest import assert_same_rows

CASES = [
    (J.party_counts_per_policy, J.PARTY_COUNTS_PER_POLICY_SQL),
    (J.top_policies_by_parties, J.TOP_POLICIES_SQL),
    (J.persons_multi_role, J.PERSONS_MULTI_ROLE_SQL),
    (J.person_contact_profile, J.PERSON_PROFILE_SQL),
    (J.monthly_contact_updates, J.MONTHLY_UPDATES_SQL),
    (J.stale_contacts, J.STALE_CONTACTS_SQL),
    (J.shared_mobile_numbers, J.SHARED_MOBILES_SQL),
    (J.shared_email_addresses, J.SHARED_EMAILS_SQL),
    (J.email_domain_counts, J.EMAIL_DOMAINS_SQL),
    (J.address_households, J.HOUSEHOLDS_SQL),
    (J.contacts_per_role, J.CONTACTS_PER_ROLE_SQL),
    (J.contact_reachability, J.REACHABILITY_SQL),
    (J.base_log_divergence, J.BASE_LOG_DIVERGENCE_SQL),
    (J.dropped_rows_report, J.DROPPED_ROWS_SQL),
    (J.orphan_references, J.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_dropped_rows_add_up(spark, sf001):
    for r in J.dropped_rows_report(spark, sf001).collect():
        assert r.rows_read == r.null_key + r.bad_flag + r.no_gate + r.wrong_state + r.kept


def test_email_domain_edges(spark):
    from contactmesh.functions.fields import email_domain

    df = spark.createDataFrame([("a@b@c.org",), ("plain",), ("x@",)], "email string")
    assert [r[0] for r in df.select(email_domain("email")).collect()] == ["c.org", "plain", ""]
