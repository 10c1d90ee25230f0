"""Approximate aggregations using mergeable sketches whose size is independent of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_start
from tallyhouse.marts.orphans import flag_orphans

# 16,384 registers give a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def approx_active_versions(history: DataFrame) -> DataFrame:
    """Estimate the number of distinct versions downloaded per day, month and year, and overall.

    The history is scanned once to build daily HyperLogLog sketches, which are merged for coarser grains.
    """
    daily_sketches = (
        history.filter("downloads > 0")
        .groupBy("date")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("version_id", SKETCH_BITS).alias("sketch"),
        )
    )
    grains_sql = "stack(4, 'day', date, 'month', trunc(date, 'month'), 'year', trunc(date, 'year'), 'all', NULL)"
    return (
        daily_sketches.selectExpr("*", f"{grains_sql} AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("date")).alias("period_start"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_versions"),
        )
        .drop("period")
    )


def approx_download_quantiles(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of daily download counts by month and orphan status."""
    quantiles = F.percentile_approx(
        "downloads", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        flag_orphans(history, versions)
        .groupBy(month_start("date").alias("month"), "is_orphan")
        .agg(
            F.count("*").alias("records"),
            F.max("downloads").alias("max_downloads"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_requirements(
    dependencies: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the (package, requirement) pairs that account for at least ``min_share`` of all rows.

    A heavy-hitter sketch yields at most ``2 / min_share`` candidates with no false negatives.
    A second scan counts only those candidates, so the long tail is never shuffled.
    """
    items = dependencies.select(
        "crate_id", "req", F.xxhash64("crate_id", "req").alias("item")
    )
    candidates = items.freqItems(["item"], min_share / 2).select(
        F.explode("item_freqItems").alias("item")
    )
    return (
        items.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("crate_id", "req")
        .agg(F.count("*").alias("estimated_uses"))
        .withColumn("total_rows", dependencies.select(F.count("*")).scalar())
        .filter(F.col("estimated_uses") / F.col("total_rows") >= min_share)
    )
