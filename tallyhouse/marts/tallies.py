"""Shared helpers for marts that join download rows to versions and aggregate them.

A partial aggregate holds ``records``, ``downloads``, ``first_seen`` and ``last_seen``. Marts merge
partial aggregates at their own grain, so the result is the same whether each covers one row or many.
This lets the join use the cheaper of two strategies:

* If the versions table is small enough, it is broadcast and joined during the scan. Rows are then
  aggregated map-side to the mart's grain, so the raw history is never shuffled.
* Otherwise rows are pre-aggregated by version and period, so hot versions do not skew the join.

Daily aggregates are the exception. They already have about one row per version and day, so pre-aggregating would
only buffer a task's entire input in memory. They are streamed through a hash join instead, with versions as the
build side: each task holds either a small broadcast or its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.broadcasts import fits_broadcast
from tallyhouse.operators.skew import skew_join

_MEASURES = {
    "records": F.sum,
    "downloads": F.sum,
    "first_seen": F.min,
    "last_seen": F.max,
}
_DAILY_BROADCAST_BYTES = 64 * 2**20


def to_partial_aggregates(downloads: DataFrame, **periods: Column) -> DataFrame:
    """Convert each download row to a partial aggregate with its ``version_id`` and the ``periods`` columns."""
    df = downloads.withColumns(periods)
    return df.selectExpr(
        "version_id",
        *periods,
        "1L AS records",
        "downloads",
        "date first_seen",
        "date last_seen",
    )


def merge(
    partials: DataFrame, *keys: Column | str, **extra_aggregates: Column
) -> DataFrame:
    """Merge partial aggregates into one row per key, also computing any ``extra_aggregates``."""
    aggregates = {
        name: agg_func(name) for name, agg_func in _MEASURES.items()
    } | extra_aggregates
    return partials.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def join_versions(
    partials: DataFrame, versions: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Inner join to ``versions``, which must be unique on ``version_id``, dropping unknown versions.

    If counting ``versions`` would be expensive, pass an upper bound on its row count as ``at_most``.
    """
    if "date" in partials.columns:
        can_broadcast = fits_broadcast(versions, at_most, _DAILY_BROADCAST_BYTES)
        return skew_join(
            partials,
            versions.hint("broadcast" if can_broadcast else "shuffle_hash"),
            ["version_id"],
        )
    if fits_broadcast(versions, at_most):
        return partials.join(F.broadcast(versions), "version_id")
    group_keys = [name for name in partials.columns if name not in _MEASURES]
    return merge(partials, *group_keys).join(versions, "version_id")


def aggregate_by_crate(
    downloads: DataFrame, versions: DataFrame, **periods: Column
) -> DataFrame:
    """Aggregate downloads by ``crate_id`` and ``periods``. Unknown versions have no package and are dropped."""
    matched = join_versions(
        to_partial_aggregates(downloads, **periods),
        versions.selectExpr("id AS version_id", "crate_id"),
    )
    return merge(matched, "crate_id", *periods)
