"""Propagate values along the edges of a graph until convergence."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.broadcasts import broadcast_limit, estimate_broadcast_size
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.scratch import TempParquet, materialize
from tallyhouse.operators.skew import skew_join

Merge = Callable[[DataFrame], DataFrame]

# Steps between state checkpoints. They run as one query plan and reuse one shuffle or broadcast of the edges.
STEPS_PER_CHECKPOINT = 4


class PropagationGraph:
    """Pregel-style message passing over materialized ``node`` to ``target`` edges, with optional extra columns.

    The state has ``node``, ``active`` and its own value columns. In each step, every active row is sent as
    a message to its node's targets. A merge function then aggregates the existing rows (``sent`` false) and
    the messages (``sent`` true) into the next state. Map-side aggregation keeps nodes with a high in-degree
    cheap, and AQE splits the skewed partitions of nodes with a high out-degree.
    Any other columns shared by the state and the edges are also used as join keys.
    """

    def __init__(self, edges: DataFrame):
        edges = edges.withColumn("sent", F.lit(True))
        checkpoint = TempParquet(
            edges, "routes", observe={"bytes": estimate_broadcast_size(edges)}
        )
        self.edges = checkpoint.rows
        self.is_empty = not checkpoint.observed["bytes"]
        self._broadcast = checkpoint.observed["bytes"] <= broadcast_limit(
            edges.sparkSession
        )

    def step(self, state: DataFrame, merge: Merge, num_steps: int = 1) -> DataFrame:
        """Return the state after ``num_steps`` steps. Each step reads its input once, so the plan grows linearly."""
        edges = F.broadcast(self.edges) if self._broadcast else self.edges
        join_keys = [
            name for name in [*state.columns, "sent"] if name in self.edges.columns
        ]
        sent = F.expr("explode(IF(active, array(false, true), array(false)))")
        for _ in range(num_steps):
            joined_df = (
                state.withColumn("sent", sent)
                .join(edges, join_keys, "left")
                .filter("NOT sent OR target IS NOT NULL")
            )
            state = merge(
                joined_df.withColumn("node", F.expr("coalesce(target, node)"))
            )
        return state

    def settle(self, state: DataFrame, merge: Merge) -> DataFrame:
        """Iterate until no row is active. There is no iteration limit."""
        checkpoint = self._advance(state, merge)
        while checkpoint.observed["unsettled"]:
            with checkpoint as previous:
                checkpoint = self._advance(previous.rows, merge)
        return checkpoint.rows

    def settle_lanes(
        self, state: DataFrame, merge: Merge, traversal_key: str
    ) -> DataFrame:
        """Run independent traversals, identified by the ``traversal_key`` column, until no row is active.

        Converged traversals are excluded from later steps. Rows are shuffled by traversal and node, so
        even the largest traversal is distributed across all tasks.
        """
        with ExitStack() as stack:
            converged_dfs = []
            while True:
                checkpoint = stack.enter_context(self._advance(state, merge))
                if not checkpoint.observed["unsettled"]:
                    return materialize(
                        union_all([*converged_dfs, checkpoint.rows]), "state"
                    )
                active_keys = (
                    checkpoint.rows.filter("active").select(traversal_key).distinct()
                )
                converged_dfs.append(
                    skew_join(
                        checkpoint.rows, active_keys, [traversal_key], "left_anti"
                    )
                )
                state = skew_join(
                    checkpoint.rows, active_keys, [traversal_key], "left_semi"
                )

    def peel(self, nodes: DataFrame) -> DataFrame:
        """Add ``level``, the length of the longest path to each ``node``, or null if on or downstream of a cycle.

        After k steps, only nodes with an incoming path of k edges are active. The others have their final
        level and are removed from the state. Iteration stops when a step deactivates no nodes, since no
        later step would. Any extra columns identify independent graphs.
        """
        merge = make_aggregate_merge(
            nodes.columns,
            "max(IF(sent, level + 1, level)) AS level",
            "bool_or(sent) AS active",
            "bool_or(active) AND NOT bool_or(sent) AS retired",
        )
        state = nodes.selectExpr("*", "0L AS level", "true AS active")
        finished_dfs = []
        while True:
            checkpoint = self._advance(state, merge, "retired")
            finished_dfs.append(checkpoint.rows.filter("NOT active"))
            state = checkpoint.rows.filter("active")
            if not checkpoint.observed["unsettled"]:
                return union_all([*finished_dfs, state]).selectExpr(
                    *nodes.columns, "IF(active, NULL, level) AS level"
                )

    def _advance(
        self, state: DataFrame, merge: Merge, continue_condition: str = "active"
    ) -> TempParquet:
        next_state = self.step(state, merge, STEPS_PER_CHECKPOINT)
        return TempParquet(
            next_state,
            "state",
            observe={"unsettled": F.count_if(F.expr(continue_condition))},
        )


def make_aggregate_merge(keys: list[str], *agg_exprs: str) -> Merge:
    """Return a merge function that groups by ``keys`` and computes the SQL aggregate expressions."""
    return lambda df: df.groupBy(*keys).agg(*map(F.expr, agg_exprs))
