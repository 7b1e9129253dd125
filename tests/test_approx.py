"""Approximate summaries checked against exact answers within their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from contactmesh.functions.fields import canonical_mobile, person_key
from contactmesh.jobs import approx as J
from contactmesh.jobs.loading import contact_rows
from contactmesh.operators import approx as A


def _rows(spark, folder):
    return contact_rows(spark, folder).select(
        "role_type", "list_id", "policy_id", "update_time",
        person_key("certi_code").alias("person"), canonical_mobile("mobile_tel").alias("mobile"),
    ).collect()


def test_distinct_persons_within_5_percent(spark, sf001):
    exact = defaultdict(set)
    for r in _rows(spark, sf001):
        if r.person:
            exact[r.role_type].add(r.person)
    got = {r.role_type: r.persons_estimate for r in J.approx_distinct_persons(spark, sf001).collect()}
    assert set(got) == {1, 2, 3}
    for role, people in exact.items():
        assert abs(got[role] - len(people)) <= 0.05 * len(people)


def test_quantiles_within_rank_bound(spark, sf001):
    by_role = defaultdict(list)
    for r in _rows(spark, sf001):
        if r.update_time is not None:
            by_role[r.role_type].append(r.update_time)
    out = J.approx_update_time_quantiles(spark, sf001).collect()
    assert len(out) == 9
    for r in out:
        values = sorted(by_role[r.role_type])
        n = len(values)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_mobiles_within_bounds(spark, sf001):
    counts = Counter(r.mobile for r in _rows(spark, sf001) if r.mobile)
    n = sum(counts.values())
    k = 20
    ck = sorted(counts.values(), reverse=True)[k - 1]
    out = {r.mobile: r.rows_estimate for r in J.approx_top_shared_mobiles(spark, sf001).collect()}
    assert len(out) == k
    for m, c in counts.items():
        if c > ck + 0.002 * n:
            assert m in out
    for m, est in out.items():
        assert counts[m] >= ck - 0.002 * n
        assert abs(est - counts[m]) <= 0.001 * n


def test_parties_per_policy(spark, sf001):
    exact = defaultdict(set)
    for r in _rows(spark, sf001):
        if r.policy_id is not None:
            exact[r.policy_id].add((r.role_type, r.list_id))
    out = A.approx_parties_per_policy(contact_rows(spark, sf001)).collect()
    assert len(out) == len(exact)
    assert {r.policy_id: r.parties_estimate for r in out} == {p: len(parties) for p, parties in exact.items()}
