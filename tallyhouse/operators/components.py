"""Connected and strongly connected components of a graph with integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.propagation import (
    STEPS_PER_CHECKPOINT,
    Merge,
    PropagationGraph,
    make_aggregate_merge,
)
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import skew_join


def _min_label_merge(*keys: str) -> Merge:
    return make_aggregate_merge(
        list(keys),
        "min(label) AS label",
        "min(label) < min(IF(sent, NULL, label)) AS active",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``src``, ``dst``) with an arbitrary id for its ``component``.

    Each iteration contracts nodes into the node with the smallest hash within a few hops. This shrinks
    even a long chain by a constant factor, so the number of iterations is logarithmic in its length.
    """
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    # xxhash64 is collision-free on 64-bit integers, so the hash can serve as the node id.
    current_edges = edges.selectExpr(
        "xxhash64(bigint(src)) AS node", "xxhash64(bigint(dst)) AS target"
    )
    label_maps = []
    while True:
        symmetric_edges = current_edges.filter("node != target").selectExpr(
            "stack(2, node, target, target, node) AS (node, target)"
        )
        graph = PropagationGraph(symmetric_edges.distinct())
        if graph.is_empty:
            break
        initial_state = graph.edges.selectExpr(
            "node", "node AS label", "true AS active"
        ).distinct()
        label_map = materialize(
            graph.step(
                initial_state, _min_label_merge("node"), STEPS_PER_CHECKPOINT
            ).drop("active"),
            "merges",
        )
        label_maps.append(label_map)
        current_edges = (
            graph.edges.filter("node < target")
            .join(label_map, "node")
            .join(label_map.toDF("target", "target_label"), "target")
            .selectExpr("label AS node", "target_label AS target")
        )

    # Later iterations produce smaller mappings, so resolve labels in reverse order.
    labels = nodes.selectExpr("node", "xxhash64(bigint(node)) AS label")
    resolved, *earlier_maps = reversed([labels, *label_maps])
    for label_map in earlier_maps:
        resolved = label_map.join(resolved.toDF("label", "final"), "label", "left")
        resolved = resolved.selectExpr("node", "coalesce(final, label) AS label")
    return resolved.toDF("node", "component")


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a multi-node cycle with the smallest node id in its strongly connected ``component``.

    Sources and sinks are pruned first, leaving only nodes on or between cycles. Each iteration
    propagates labels in both directions to find every node's smallest ancestor and smallest descendant.
    If the two are equal, they identify its component. An edge between nodes with different labels cannot
    be on a cycle and is dropped, so few edges remain for the next iteration.
    """
    components = [edges.selectExpr("src AS node", "src AS component").filter("false")]
    graph = _bidirectional_edges(edges.filter("src != dst"))
    nodes = (
        graph.edges.select("node")
        .distinct()
        .selectExpr("node", "explode(array(true, false)) AS forward")
    )
    core_nodes = (
        graph.peel(nodes)
        .filter("level IS NULL")
        .groupBy("node")
        .count()
        .filter("count = 2")
        .select("node")
    )
    edges = graph.edges.filter("forward").selectExpr("node AS src", "target AS dst")
    edges = skew_join(
        skew_join(edges, core_nodes.toDF("src"), ["src"]),
        core_nodes.toDF("dst"),
        ["dst"],
    )
    while True:
        graph = _bidirectional_edges(edges)
        if graph.is_empty:
            return union_all(components).distinct()
        endpoints = graph.edges.select("node").distinct()
        initial_state = endpoints.selectExpr(
            "node",
            "explode(array(true, false)) AS forward",
            "node AS label",
            "true AS active",
        )
        labels = materialize(
            graph.settle(initial_state, _min_label_merge("node", "forward"))
            .groupBy("node")
            .agg(
                F.expr("min(IF(forward, label, NULL)) AS above"),
                F.expr("min(IF(forward, NULL, label)) AS below"),
            ),
            "labels",
        )
        same_label_edges = (
            graph.edges.filter("forward")
            .join(labels, "node")
            .join(
                labels.withColumnRenamed("node", "target"), ["target", "above", "below"]
            )
        )
        components.append(
            same_label_edges.filter("above = below").selectExpr(
                "node", "above AS component"
            )
        )
        edges = same_label_edges.filter("above != below").selectExpr(
            "node AS src", "target AS dst"
        )


def _bidirectional_edges(edges: DataFrame) -> PropagationGraph:
    return PropagationGraph(
        edges.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (node, target, forward)"
        )
    )
