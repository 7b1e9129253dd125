"""Single-operator jobs against their reference SQL."""

from __future__ import annotations

import pytest

from contactmesh.jobs import operators as J

from conftest import assert_same_rows

CASES = [
    (J.source_scan, J.SOURCE_SCAN_SQL),
    (J.tag_role, J.TAG_ROLE_SQL),
    (J.filter_liability_state, J.IN_FORCE_CONTRACTS_SQL),
    (J.filter_change_status, J.COMPLETED_CHANGES_SQL),
    (J.filter_last_committed, J.FLAGGED_LOG_ROWS_SQL),
    (J.join_policy_change, J.CHANGE_MATCHED_LOG_ROWS_SQL),
    (J.suppress_beneficiary_email, J.ROLE_EMAILS_SQL),
    (J.empty_to_null, J.BLANKS_SQL),
    (J.coerce_ids, J.COERCED_IDS_SQL),
    (J.convert_update_time, J.UPDATE_TIMES_SQL),
    (J.stamp_audit_times, J.AUDIT_TIMES_SQL),
    (J.attach_lineage, J.LINEAGE_SQL),
    (J.load_base, J.BASE_LOAD_SQL),
    (J.load_log, J.LOG_LOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)
