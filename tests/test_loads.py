"""Load jobs against their reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from contactmesh.jobs import analytics, approx, checks, loading, operators, ranges


def test_load_table_by_name_rejects_unknown_name(spark, sf001):
    before = {d.name for d in spark.catalog.listDatabases()}
    with pytest.raises(ValueError):
        loading.load_table_by_name(spark, sf001, "t_party")
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_loading_twice_doubles_rows_and_repeats_every_key(spark, sf0001):
    from contactmesh.operators.checks import check_primary_key
    from contactmesh.operators.lifecycle import read_contacts

    once = loading.load_all_contacts(spark, sf0001, report_keys=False)
    table = loading.fresh_contact_table(spark, "twice")
    loading.load_all_contacts(spark, sf0001, target=table, report_keys=False)
    loading.load_all_contacts(spark, sf0001, target=table, report_keys=False)
    twice = read_contacts(spark, table)
    assert twice.count() == 2 * once.count()
    keys = once.select("role_type", "list_id").distinct().count()
    assert check_primary_key(twice).count() == keys


@pytest.mark.parametrize(
    "job",
    [
        analytics.party_counts_per_policy, analytics.persons_multi_role, analytics.monthly_contact_updates,
        analytics.stale_contacts, analytics.shared_mobile_numbers, analytics.shared_email_addresses,
        analytics.email_domain_counts, analytics.contacts_per_role, analytics.contact_reachability,
        checks.check_primary_key, ranges.range_counts, operators.coerce_ids, operators.stamp_audit_times,
        operators.attach_lineage, approx.approx_distinct_persons, approx.approx_top_shared_mobiles,
        approx.approx_update_time_quantiles, approx.approx_parties_per_policy,
    ],
)
def test_addresses_are_read_only_where_they_are_used(spark, sf001, job):
    assert "t_address" not in "".join(job(spark, sf001).inputFiles())


def test_audit_time_ignores_the_machine_s_time_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from contactmesh.operators.project import audit_time

    monkeypatch.setenv("TZ", "Asia/Taipei")
    time.tzset()
    try:
        found = spark.range(1).select(audit_time(dt.datetime(2024, 1, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert found == "2024-01-01 00:00:00"


def test_recommended_settings_can_be_applied(spark):
    from contactmesh.session import RECOMMENDED_CONF, apply_recommended_conf

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    apply_recommended_conf(spark)
    for key, value in before.items():
        if spark.conf.isModifiable(key):
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
