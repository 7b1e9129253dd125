"""Connected components of large graphs with DataFrame operations.

The alternating large-star / small-star algorithm (Kiveris et al., 2014,
"Connected Components in MapReduce and Beyond") rewrites an edge list until
every component is a star around its smallest node. Each step is a min
aggregation per node (combined on the map side, so a node with a huge
neighbourhood reaches the shuffle as partial minima) and one equi-join of
edges with those minima; adaptive execution splits a hot node's join
partition. The number of rounds grows with the logarithm of the component
size, not its diameter. The edge list is checkpointed every round, so the
lineage stays short and a lost executor costs at most one round.

Persons linked by a shared value are joined through a node for the value
(a star), never by emitting all pairs of persons that share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import canonical_mobile
from contactmesh.operators.persons import with_person


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalised(u: Column, v: Column) -> list[Column]:
    return [F.greatest(u, v).alias("a"), F.least(u, v).alias("b")]


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u")
    return out.select(*_normalised(F.col("v"), F.col("m"))).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m"))
    out = smaller.join(mins, "u").select(F.col("v"), F.col("m")).unionByName(
        mins.select(F.col("u").alias("v"), F.col("m"))
    )
    return out.where(F.col("v") != F.col("m")).select(*_normalised(F.col("v"), F.col("m"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every leaf has one centre and no centre is a leaf."""
    centres = edges.select(F.col("b").alias("a")).distinct()
    if not edges.join(centres, "a", "left_semi").isEmpty():
        return False
    return edges.groupBy("a").count().where("count > 1").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every node that has an edge: (node, component), where
    component is the smallest node id of the component.

    `edges` has string columns src and dst; direction is ignored.
    """
    e = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(*_normalised(F.col("src"), F.col("dst")))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        e = small_star(large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return (
        e.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(e.select(F.col("b").alias("node"), F.col("b").alias("component")))
        .distinct()
    )


def label_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """`nodes` (column node) with their component; isolated nodes are alone."""
    comps = connected_components(edges)
    return nodes.join(comps, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def person_clusters(contacts: DataFrame, max_persons: int = 20) -> DataFrame:
    """Persons linked, transitively, by a shared mobile number or e-mail.

    A value shared by more than `max_persons` persons (an agent's number, a
    company mailbox) links nobody. Every person appears, singletons too;
    cluster_id is the smallest certi_code of the cluster.
    """
    # The three columns needed, staged once so the load behind `contacts`
    # runs once for the values and the persons below.
    people = (
        with_person(contacts)
        .where(F.col("person").isNotNull())
        .select("person", canonical_mobile("mobile_tel").alias("mobile"), "email")
        .checkpoint()
    )
    values = people.select(
        "person", F.concat(F.lit("m"), F.col("mobile")).alias("value")
    ).unionByName(people.select("person", F.concat(F.lit("e"), F.col("email")).alias("value")))
    values = values.where(F.col("value").isNotNull()).distinct()
    sizes = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    linking = values.join(sizes.where((F.col("n") >= 2) & (F.col("n") <= max_persons)), "value", "left_semi")
    edges = linking.select(
        F.concat(F.lit("p"), F.col("person")).alias("src"), F.concat(F.lit("v"), F.col("value")).alias("dst")
    )
    persons = people.select(F.concat(F.lit("p"), F.col("person")).alias("node"), "person").distinct()
    labelled = label_nodes(persons.select("node"), edges).join(persons, "node")
    per_cluster = labelled.groupBy("component").agg(
        F.min("person").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return labelled.join(per_cluster, "component").select(
        F.col("person").alias("certi_code"), "cluster_id", F.col("cluster_size").cast("long")
    )


def policy_network_components(contacts: DataFrame) -> DataFrame:
    """Contracts connected through persons who appear on both, in any role.

    component_id is the smallest policy_id of the component; a contract
    without persons is its own component.
    """
    rows = with_person(contacts).where(F.col("policy_id").isNotNull()).select("policy_id", "person").checkpoint()
    policies = rows.select(
        F.concat(F.lit("c"), F.col("policy_id").cast("string")).alias("node"), "policy_id"
    ).distinct()
    edges = (
        rows.where(F.col("person").isNotNull())
        .select(
            F.concat(F.lit("c"), F.col("policy_id").cast("string")).alias("src"),
            F.concat(F.lit("p"), F.col("person")).alias("dst"),
        )
        .distinct()
    )
    labelled = label_nodes(policies.select("node"), edges).join(policies, "node")
    per_component = labelled.groupBy("component").agg(
        F.min("policy_id").alias("component_id"), F.count(F.lit(1)).alias("component_size")
    )
    return labelled.join(per_component, "component").select(
        "policy_id", "component_id", F.col("component_size").cast("long")
    )
