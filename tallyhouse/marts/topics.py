"""Package and download metrics by category and keyword. Duplicate link table rows are counted once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import growth_percent, sum_or_zero
from tallyhouse.marts.tallies import aggregate_by_crate
from tallyhouse.operators.skew import skew_join, top_n_per_group

LEVEL_SEPARATOR = "::"
TREND_PERIOD_DAYS = 28


def top_crates_by_category(
    downloads: DataFrame,
    versions: DataFrame,
    crates: DataFrame,
    crate_categories: DataFrame,
    categories: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Return the most downloaded packages assigned directly to each category, breaking ties by lowest id."""
    totals = aggregate_by_crate(downloads, versions).join(
        crates.selectExpr("id AS crate_id", "name AS crate_name"), "crate_id"
    )
    candidates = crate_categories.distinct().join(totals, "crate_id")
    return (
        top_n_per_group(
            candidates, ["category_id"], [F.desc("downloads"), "crate_id"], count
        )
        .join(categories.selectExpr("id AS category_id", "category"), "category_id")
        .select(
            "category_id", "position", "category", "crate_id", "crate_name", "downloads"
        )
    )


def keyword_trends(
    downloads: DataFrame,
    versions: DataFrame,
    crate_keywords: DataFrame,
    keywords: DataFrame,
    end_date: Column | dt.date,
) -> DataFrame:
    """Compare downloads in the 28 days up to ``end_date`` (exclusive) with the previous 28, per keyword in use."""
    recent_start = F.date_sub(F.lit(end_date), TREND_PERIOD_DAYS)
    in_range = downloads.filter(
        (F.col("date") >= F.date_sub(recent_start, TREND_PERIOD_DAYS))
        & (F.col("date") < end_date)
    )
    period_totals = (
        aggregate_by_crate(in_range, versions, recent=F.col("date") >= recent_start)
        .groupBy("crate_id")
        .agg(
            sum_or_zero("downloads", F.col("recent")).alias("recent"),
            sum_or_zero("downloads", ~F.col("recent")).alias("earlier"),
        )
    )
    trends = (
        skew_join(crate_keywords.distinct(), period_totals, ["crate_id"], "left")
        .groupBy("keyword_id")
        .agg(
            F.count("*").alias("crates"),
            sum_or_zero("recent").alias("recent_downloads"),
            sum_or_zero("earlier").alias("earlier_downloads"),
        )
        .withColumn(
            "growth_pct", growth_percent("recent_downloads", "earlier_downloads")
        )
    )
    return keywords.selectExpr("id AS keyword_id", "keyword").join(trends, "keyword_id")


def category_rollup(
    categories: DataFrame, crate_categories: DataFrame, packages: DataFrame
) -> DataFrame:
    """Count distinct packages and sum their lifetime downloads for each category, including its descendants."""
    memberships = (
        crate_categories.join(_category_ancestors(categories), "category_id")
        .groupBy("ancestor_id", "crate_id")
        .agg(F.bool_or(F.col("ancestor_id") == F.col("category_id")).alias("direct"))
        .join(packages.selectExpr("id AS crate_id", "downloads"), "crate_id")
    )
    totals = memberships.groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.count_if("direct").alias("direct_crates"),
        F.count("*").alias("total_crates"),
        sum_or_zero("downloads").alias("total_downloads"),
    )
    depth = F.size(F.split("category", LEVEL_SEPARATOR)).cast("bigint")
    hierarchy = categories.select(
        F.col("id").alias("category_id"), "category", depth.alias("depth")
    )
    return hierarchy.join(totals, "category_id", "left").fillna(0)


def _category_ancestors(categories: DataFrame) -> DataFrame:
    """Build a closure table pairing each category with itself and its ancestors, matched by path prefix."""
    path = F.col("category")
    separator_positions = F.filter(
        F.sequence(F.lit(1), F.length(path)),
        lambda pos: F.substring(path, pos, len(LEVEL_SEPARATOR)) == LEVEL_SEPARATOR,
    )
    prefixes = F.explode(
        F.transform(separator_positions, lambda pos: F.left(path, pos - 1))
    )
    return (
        categories.select(F.col("id").alias("category_id"), prefixes.alias("prefix"))
        .join(
            categories.selectExpr("id AS ancestor_id", "category AS prefix"), "prefix"
        )
        .drop("prefix")
        .unionByName(categories.selectExpr("id AS category_id", "id AS ancestor_id"))
    )
