"""Reachability in the package dependency graph.

``edges`` point from a package (``src``) to its dependency (``dst``). ``crates`` contains every package ``id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import reachability
from tallyhouse.operators.propagation import PropagationGraph, make_aggregate_merge
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import skew_join
from tallyhouse.operators.subgraphs import Report, Subgraphs

# 4,096 HyperLogLog registers give a 1.6% standard error and use at most 4 KB per package.
SKETCH_BITS = 12
# Fall back to a shuffle-based search if any task's reachable subgraph has more edges than this.
MOST_EDGES_IN_TASK = 10_000_000


def transitive_dependents(crates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each package's exact transitive dependent and dependency counts and maximum dependency distance."""
    edges = materialize(edges.select("src", "dst"), "edges")
    origins = (
        edges.selectExpr("src AS crate_id")
        .distinct()
        .withColumn("origin", F.monotonically_increasing_id())
    )
    origins = materialize(origins, "origins")
    seeds = reachability.origins_at(origins, "origin", "crate_id")
    subgraphs = Subgraphs(edges.toDF("node", "target"), seeds)
    if subgraphs.largest() > MOST_EDGES_IN_TASK:
        return _count_reachable_with_shuffles(crates, edges)
    counts = materialize(
        subgraphs.search(
            seeds, _make_count_report(), "id bigint, count bigint, distance bigint"
        ),
        "counts",
    )
    # Every origin reaches itself, so exclude it from both counts.
    dependencies = origins.join(
        counts.filter("distance IS NOT NULL"), F.expr("origin = id")
    ).selectExpr(
        "crate_id",
        "count - 1 AS transitive_dependencies",
        "distance AS max_distance",
        "1 AS own",
    )
    dependents = (
        counts.filter("distance IS NULL")
        .groupBy(F.expr("id AS crate_id"))
        .agg(F.expr("sum(count) AS origins"))
    )
    return (
        crates.selectExpr("id AS crate_id")
        .join(dependents, "crate_id", "left")
        .join(dependencies, "crate_id", "left")
        .fillna(0)
        .selectExpr(
            "crate_id",
            "origins - own AS transitive_dependents",
            "transitive_dependencies",
            "max_distance",
        )
    )


def _make_count_report() -> Report:
    """Build a callback that yields node counts and maximum distances per origin, then origin counts per node."""

    def unpack_bits(bitmasks: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            bitmasks.astype("<i8").view(np.uint8), bitorder="little"
        ).reshape(-1, 64)

    def to_record_batch(
        ids: np.ndarray, counts: np.ndarray, distances: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"id": ids, "count": counts.astype(np.int64), "distance": distances}
        ).filter(counts > 0)

    def report_counts(
        nodes: np.ndarray, _: np.ndarray, searches: Iterator[tuple]
    ) -> Iterator[pa.RecordBatch]:
        origin_counts = np.zeros(len(nodes), np.int64)
        for word_index, node_indices, origin_masks, step_masks in searches:
            reached = unpack_bits(origin_masks)
            origin_counts[node_indices] += reached.sum(axis=1, dtype=np.uint8)
            distances = unpack_bits(step_masks).sum(axis=0, dtype=np.int64) - 1
            yield to_record_batch(
                64 * word_index + np.arange(64),
                reached.sum(axis=0, dtype=np.int32),
                distances,
            )
        yield to_record_batch(nodes, origin_counts, pa.nulls(len(nodes), pa.int64()))

    return report_counts


def _count_reachable_with_shuffles(crates: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute transitive counts without per-task subgraphs, shuffling all discovered pairs on every iteration."""
    reverse_graph = PropagationGraph(edges.selectExpr("dst AS node", "src AS target"))
    origins = _index_by_popularity(reverse_graph.edges)
    reached = reachability.reach(
        reverse_graph, reachability.origins_at(origins, "origin", "crate_id")
    )
    # Every origin reaches itself, so exclude it from both counts.
    dependents = origins.join(
        reachability.nodes_per_origin(reached), "origin"
    ).selectExpr("crate_id", "nodes - 1 AS transitive_dependents", "1 AS own")
    dependencies = reached.groupBy(F.col("node").alias("crate_id")).agg(
        F.sum(F.bit_count("origins")).alias("origins"),
        F.max("distance").alias("max_distance"),
    )
    return (
        crates.selectExpr("id AS crate_id")
        .join(dependents, "crate_id", "left")
        .join(dependencies, "crate_id", "left")
        .fillna(0)
        .selectExpr(
            "crate_id",
            "transitive_dependents",
            "origins - own AS transitive_dependencies",
            "max_distance",
        )
    )


def _index_by_popularity(reverse_edges: DataFrame) -> DataFrame:
    """Assign an ``origin`` index to each package with dependents, by descending one- and two-hop dependent count.

    This packs the most popular dependencies into a few bitset words, which keeps the search state small.
    """
    direct_counts = reverse_edges.groupBy(F.col("node").alias("target")).count()
    weights = (
        skew_join(reverse_edges, direct_counts, ["target"], "left")
        .groupBy(F.col("node").alias("crate_id"))
        .agg(F.expr("count(*) + coalesce(sum(count), 0) AS weight"))
    )
    sort_keys = F.desc("weight"), "crate_id"
    sorted_weights = weights.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(
        sorted_weights.select(
            "crate_id", F.monotonically_increasing_id().alias("origin")
        ),
        "origins",
    )


def approx_transitive_dependents(
    crates: DataFrame, edges: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate each package's transitive dependent count, with state linear in the number of packages.

    Each package propagates a HyperLogLog sketch of its dependents to its dependencies until
    its estimate stops increasing (Boldi, Rosa and Vigna, "HyperANF", WWW 2011).
    """
    graph = PropagationGraph(edges.selectExpr("src AS node", "dst AS target"))
    initial_state = (
        crates.groupBy(F.col("id").alias("node"))
        .agg(F.hll_sketch_agg("id", sketch_bits).alias("sketch"))
        .selectExpr("*", "1L AS estimate", "true AS active")
    )
    new_estimate = "hll_sketch_estimate(hll_union_agg(sketch))"
    previous_estimate = "max(IF(sent, NULL, estimate))"
    merge = make_aggregate_merge(
        ["node"],
        "hll_union_agg(sketch) AS sketch",
        f"greatest({new_estimate}, {previous_estimate}) AS estimate",
        f"{new_estimate} > {previous_estimate} AS active",
    )
    direct_counts = graph.edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("direct_dependents")
    )
    return (
        graph.settle(initial_state, merge)
        .join(direct_counts, "node", "left")
        .fillna(0, "direct_dependents")
        .selectExpr(
            "node AS crate_id",
            "direct_dependents",
            "greatest(estimate - 1, direct_dependents) AS estimated_dependents",
        )
    )


def find_exposed_packages(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find all transitive dependents of ``sources`` (``crate_id``), with the distance to the nearest source.

    Ties are broken by the smallest source id.
    """
    initial_state = sources.selectExpr(
        "crate_id AS node", "0L AS distance", "crate_id AS source", "true AS active"
    )
    # Breadth-first search: all messages in an iteration have the same distance, and visited nodes keep their state.
    merge = make_aggregate_merge(
        ["node"],
        "coalesce(min(IF(sent, NULL, distance)), min(distance) + 1) AS distance",
        "coalesce(min(IF(sent, NULL, source)), min(source)) AS source",
        "bool_and(sent) AS active",
    )
    exposed = PropagationGraph(edges.selectExpr("dst AS node", "src AS target")).settle(
        initial_state, merge
    )
    return exposed.selectExpr(
        "node AS crate_id", "distance", "source AS nearest_source_id"
    )
