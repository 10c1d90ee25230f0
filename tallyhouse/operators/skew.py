"""Joins and window operations for skewed data, where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.scratch import materialize


def skew_join(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a DataFrame that was just aggregated by the join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but an aggregate on
    the join keys would have its partitioning reused instead. Wrapping its keys in a no-op expression
    forces a separate shuffle, or a broadcast if it turns out to be small.
    """
    return rows.join(
        aggregated_df.withColumns({key: F.greatest(key, key) for key in keys}),
        list(keys),
        how,
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark also applies the limit before the shuffle, so a group receives at most ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = rows.withColumn("position", row_number).filter(F.col("position") <= n)
    return ranked_df.withColumn("position", F.col("position").cast("bigint"))


def assign_range_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized blocks and add the partition id as ``block``.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()),
        "blocks",
    )


def sum_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``before``: the running sum of ``value`` over the group's preceding rows, or 0 for its first row.

    ``rows`` must have a ``block`` column that is non-decreasing when sorted by ``order``.
    """
    return _prefix_scan(
        rows, keys, order, value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def max_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``before``: the running maximum of ``value`` over the group's preceding rows, or null if there is none.

    With the sort key as ``value``, this acts as a lag or an as-of lookup. ``rows`` must have a ``block``
    column that is non-decreasing when sorted by ``order``.
    """
    return _prefix_scan(rows, keys, order, value, F.max, F.greatest)


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run an exclusive prefix scan per block and merge in preceding block totals, so no task sorts a whole group."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        rows.groupBy(*keys, "block")
        .agg(aggregate(value).alias("carried"))
        .withColumn("carried", aggregate(F.col("carried")).over(preceding_blocks))
        .filter(F.col("carried").isNotNull())
    )
    return (
        rows.withColumn("before", aggregate(value).over(preceding_rows))
        .join(block_prefixes, [*keys, "block"], "left")
        .withColumn("before", combine(F.col("carried"), F.col("before")))
        .drop("carried")
    )


def count_values_descending(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the ``count`` of each integer ``value`` per group, bucketed into log-scale blocks, largest first."""
    return (
        rows.groupBy(*keys, value)
        .count()
        .withColumn("block", F.floor(-16 * F.asinh(value)))
    )


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a larger integer ``value``.

    Only distinct values are sorted. ``rows`` is read more than once.
    """
    ranks = sum_before(
        count_values_descending(rows, keys, value),
        keys,
        [F.desc(value)],
        F.col("count"),
    )
    return skew_join(
        rows,
        ranks.select(*keys, value, (F.col("before") + 1).alias(rank_col)),
        [*keys, value],
    )
