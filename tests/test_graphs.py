"""Connected components against a brute-force union-find on the driver."""

from __future__ import annotations

from collections import defaultdict

from contactmesh.functions.fields import canonical_mobile, person_key
from contactmesh.jobs import graphs as J
from contactmesh.jobs.loading import contact_rows
from contactmesh.operators.graph import connected_components


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_of_chains_and_stars(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]  # a long chain
    edges += [("hub", f"s{i:03d}") for i in range(200)]  # a hot node
    edges += [("x", "y"), ("y", "x"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    uf = UnionFind()
    for a, b in edges:
        if a != b:
            uf.union(a, b)
    assert got == {n: uf.find(n) for n in uf.parent}


def _contacts(spark, folder):
    df = contact_rows(spark, folder)
    return df.select(
        person_key("certi_code").alias("person"),
        canonical_mobile("mobile_tel").alias("mobile"),
        "email",
        "policy_id",
    ).collect()


def test_person_clusters_brute_force(spark, odd):
    rows = _contacts(spark, odd)
    persons = {r.person for r in rows if r.person}
    by_value = defaultdict(set)
    for r in rows:
        if r.person:
            if r.mobile:
                by_value[("m", r.mobile)].add(r.person)
            if r.email:
                by_value[("e", r.email)].add(r.person)
    uf = UnionFind()
    for p in persons:
        uf.find(p)
    for members in by_value.values():
        if 2 <= len(members) <= 20:
            first, *rest = sorted(members)
            for m in rest:
                uf.union(first, m)
    size = defaultdict(int)
    for p in persons:
        size[uf.find(p)] += 1
    want = {(p, uf.find(p), size[uf.find(p)]) for p in persons}
    got = {tuple(r) for r in J.person_clusters(spark, odd).collect()}
    assert got == want


def test_policy_components_brute_force(spark, odd):
    rows = [r for r in _contacts(spark, odd) if r.policy_id is not None]
    uf = UnionFind()
    by_person = defaultdict(set)
    for r in rows:
        uf.find(r.policy_id)
        if r.person:
            by_person[r.person].add(r.policy_id)
    for pols in by_person.values():
        first, *rest = sorted(pols)
        for p in rest:
            uf.union(first, p)
    size = defaultdict(int)
    for p in uf.parent:
        size[uf.find(p)] += 1
    want = {(p, uf.find(p), size[uf.find(p)]) for p in uf.parent}
    got = {tuple(r) for r in J.policy_network_components(spark, odd).collect()}
    assert got == want
