"""Graph structure of the registry: centrality, cycles, build order and shared-ownership groups.

``edges`` point from a package (``src``) to its dependency (``dst``). ``crates`` contains every package ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.marts.owners import OWNER_KEY, distinct_ownerships
from tallyhouse.operators.components import connected_components, cyclic_components
from tallyhouse.operators.propagation import PropagationGraph, make_aggregate_merge
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import skew_join


def pagerank(
    crates: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Compute each package's PageRank ``score``, within a relative ``tolerance``, and direct ``dependents`` count.

    Teleportation and dangling nodes both distribute score uniformly, so they only scale the result
    and a final normalization accounts for them. Every package starts with a score of 1 and
    propagates only its residual. Once no residual exceeds ``tolerance``, no score is
    underestimated by more than that fraction.
    """
    edges = materialize(edges, "edges")
    edge_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    graph = PropagationGraph(
        skew_join(edges, edge_weights, ["src"]).selectExpr(
            "src AS node", "dst AS target", "share"
        )
    )
    residual = (
        "sum(CASE WHEN sent THEN pending * share WHEN active THEN 0D ELSE pending END)"
    )
    merge = make_aggregate_merge(
        ["node"],
        "sum(IF(sent, pending * share, score)) AS score",
        f"{residual} AS pending",
        f"{residual} > {tolerance}D AS active",
    )
    scores = graph.settle(
        crates.selectExpr(
            "id AS node", "1D AS score", "1D AS pending", "true AS active"
        ),
        merge,
    )
    dependents = edges.groupBy(F.col("dst").alias("crate_id")).agg(
        F.count("*").alias("dependents")
    )
    normalized_score = F.col("score") / scores.select(F.sum("score")).scalar()
    ranks = scores.select(
        F.col("node").alias("crate_id"), normalized_score.alias("score")
    )
    return ranks.join(dependents, "crate_id", "left").fillna(0, "dependents")


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Return packages in dependency cycles, with the smallest id and size of their strongly connected component."""
    members = materialize(
        cyclic_components(edges).toDF("crate_id", "cycle_id"), "cycles"
    )
    sizes = members.groupBy("cycle_id").agg(F.count("*").alias("cycle_size"))
    return skew_join(members, sizes, ["cycle_id"]).select(
        "crate_id", "cycle_id", "cycle_size"
    )


def build_levels(crates: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each package's topological level: 0 with no dependencies, otherwise their maximum level plus 1.

    Packages that are in a cycle or transitively depend on one get a null ``level``.
    """
    reverse_graph = PropagationGraph(edges.selectExpr("dst AS node", "src AS target"))
    dep_counts = reverse_graph.edges.groupBy(F.col("target").alias("crate_id")).agg(
        F.count("*").alias("required_crates")
    )
    levels = reverse_graph.peel(crates.selectExpr("id AS node")).withColumnRenamed(
        "node", "crate_id"
    )
    return levels.join(dep_counts, "crate_id", "left").fillna(0, "required_crates")


def ownership_groups(crates: DataFrame, owners: DataFrame) -> DataFrame:
    """Find connected components of packages linked by shared owners, identified by their smallest package id.

    Each package is linked only to the lowest-id package of each of its owners, which gives the same
    components as linking all pairs. Each owner is counted once, on that lowest-id package.
    """
    crates = crates.selectExpr("id AS crate_id")
    ownerships = materialize(
        distinct_ownerships(owners).join(crates, "crate_id"), "ownerships"
    )
    min_crate_ids = ownerships.groupBy(*OWNER_KEY).agg(F.min("crate_id").alias("first"))
    edges = skew_join(ownerships, min_crate_ids, OWNER_KEY).selectExpr(
        "crate_id AS src", "first AS dst"
    )
    owner_counts = min_crate_ids.groupBy(F.col("first").alias("crate_id")).agg(
        F.count("*").alias("owners")
    )
    members = materialize(
        connected_components(edges).toDF("crate_id", "component"), "groups"
    )
    groups = (
        members.join(owner_counts, "crate_id", "left")
        .groupBy("component")
        .agg(
            F.min("crate_id").alias("first"),
            F.count("*").alias("crates"),
            sum_or_zero("owners").alias("owners"),
        )
    )
    return crates.join(
        skew_join(members, groups, ["component"]), "crate_id", "left"
    ).selectExpr(
        "crate_id",
        "coalesce(first, crate_id) AS group_id",
        "coalesce(crates, 1) AS group_crates",
        "coalesce(owners, 0) AS group_owners",
    )
