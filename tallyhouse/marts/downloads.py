"""Download time series per package.

Downloads of unknown versions cannot be mapped to a package and are excluded. Window functions run
over a package's days or months, so partition size is bounded by the date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    growth_percent,
    percent_of_positive,
    sum_or_zero,
)
from tallyhouse.functions.times import month_start
from tallyhouse.marts.tallies import (
    join_versions,
    merge,
    aggregate_by_crate,
    to_partial_aggregates,
)
from tallyhouse.operators.broadcasts import broadcast_if_small
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import (
    rank_descending,
    sum_before,
    count_values_descending,
)

SPIKE_BASELINE_DAYS = 28
SPIKE_FACTOR = 5
SPIKE_MINIMUM = 100
CONCENTRATION_PERCENTS = (50, 90)


def crate_download_trends(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute monthly downloads per package, with month-over-month growth, running total and rank."""
    crate_window = Window.partitionBy("crate_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(crate_window) == F.add_months(
        "month", -1
    )
    trends = (
        aggregate_by_crate(history, versions, month=month_start("date"))
        .select("crate_id", "month", "downloads")
        .withColumn(
            "previous_downloads",
            F.when(
                is_consecutive_month, F.lag("downloads").over(crate_window)
            ).otherwise(0),
        )
        .withColumn("growth_pct", growth_percent("downloads", "previous_downloads"))
        .withColumn("cumulative_downloads", F.sum("downloads").over(crate_window))
    )
    ranked = rank_descending(
        materialize(trends, "trends"), ["month"], "downloads", "month_rank"
    )
    return ranked.select(*trends.columns, "month_rank")


def download_concentration(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each month's Gini coefficient and the minimum number of packages covering 50% and 90% of downloads.

    Only packages with a positive total are included. ``gini`` is 0 if all are equal and approaches 1 if one dominates.
    """
    monthly = aggregate_by_crate(history, versions, month=month_start("date")).filter(
        "downloads > 0"
    )
    value_counts = materialize(
        count_values_descending(monthly, ["month"], "downloads"), "ties"
    )
    crate_count = F.col("count")
    preceding_sum = F.col("before")
    group_sum = F.col("count") * F.col("downloads")

    def count_crates_to_reach(percent: int) -> Column:
        remaining_downloads = F.expr(
            f"(CAST(total AS decimal(20)) * {percent} + 99) DIV 100 - before"
        )
        crates_needed = F.call_function(
            "div", remaining_downloads + F.col("downloads") - 1, F.col("downloads")
        )
        return F.sum(F.least(crate_count, F.greatest(crates_needed, F.lit(0)))).alias(
            f"crates_for_{percent}_pct"
        )

    # Twice the area under the cumulative download share curve, with packages sorted by downloads descending.
    doubled_area = F.sum(
        crate_count * ((2 * preceding_sum + group_sum) / F.col("total"))
    ) / F.sum(crate_count)
    monthly_totals = F.broadcast(
        value_counts.groupBy("month").agg(F.sum(group_sum).alias("total"))
    )
    return (
        sum_before(value_counts, ["month"], [F.desc("downloads")], group_sum)
        .join(monthly_totals, "month")
        .groupBy("month")
        .agg(
            F.sum(crate_count).alias("crates"),
            F.sum(group_sum).alias("downloads"),
            *map(count_crates_to_reach, CONCENTRATION_PERCENTS),
            (doubled_area - 1).alias("gini"),
        )
    )


def download_spikes(
    downloads: DataFrame, versions: DataFrame, start_date: Column | dt.date
) -> DataFrame:
    """Find days on which a package had at least 100 downloads and over five times its prior 28-day mean.

    Missing days count as 0. A day qualifies only if its baseline window begins on or after ``start_date``.
    """
    crate_window = Window.partitionBy("crate_id").orderBy("day")

    def cumulative_sum(lag_days: int) -> Column:
        return F.zeroifnull(
            F.sum("downloads").over(
                crate_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    baseline = F.col("earlier") / SPIKE_BASELINE_DAYS
    return (
        aggregate_by_crate(downloads, versions, date=F.col("date"))
        .withColumn("day", F.unix_date("date"))
        .withColumn(
            "earlier", cumulative_sum(1) - cumulative_sum(SPIKE_BASELINE_DAYS + 1)
        )
        .filter(F.col("date") >= F.date_add(F.lit(start_date), SPIKE_BASELINE_DAYS))
        .filter(F.col("downloads") >= SPIKE_MINIMUM)
        .filter(
            F.col("downloads") * SPIKE_BASELINE_DAYS > F.col("earlier") * SPIKE_FACTOR
        )
        .select("crate_id", "date", "downloads", baseline.alias("baseline"))
        .withColumn("ratio", F.try_divide("downloads", "baseline"))
    )


def newest_version_adoption(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Sum each package's monthly downloads of its newest release as of the download date, and of yanked releases.

    Each release is the newest for at most one contiguous date range. Attaching that validity interval
    to the release turns the as-of join into an equi-join on version.
    """
    validity_intervals = (
        versions.groupBy(
            "crate_id", F.col("created_at").cast("date").alias("newest_from")
        )
        .agg(F.max_by("id", F.struct("created_at", "id")).alias("version_id"))
        .withColumn(
            "replaced_on",
            F.lead("newest_from").over(
                Window.partitionBy("crate_id").orderBy("newest_from")
            ),
        )
        .drop("crate_id")
    )
    releases = versions.selectExpr("id AS version_id", "crate_id", "yanked").join(
        validity_intervals, "version_id", "left"
    )
    is_newest = F.expr(
        "date >= newest_from AND (replaced_on IS NULL OR date < replaced_on)"
    )
    return (
        join_versions(
            to_partial_aggregates(history, date=F.col("date")),
            releases,
            at_most=versions.count(),
        )
        .groupBy("crate_id", month_start("date").alias("month"))
        .agg(
            sum_or_zero("downloads").alias("downloads"),
            sum_or_zero("downloads", is_newest).alias("newest_downloads"),
            sum_or_zero("downloads", F.col("yanked")).alias("yanked_downloads"),
        )
        .withColumn("newest_pct", percent_of_positive("newest_downloads", "downloads"))
    )


def edition_usage(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute monthly version counts, package counts and download share per language edition (0 if unspecified)."""
    editions = versions.selectExpr(
        "id AS version_id", "crate_id", "coalesce(edition, 0) AS edition"
    )
    return (
        merge(
            to_partial_aggregates(history, month=month_start("date")),
            "version_id",
            "month",
        )
        .join(broadcast_if_small(editions), "version_id")
        .groupBy("month", "edition")
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("crate_id").alias("crates"),
            F.sum("downloads").alias("downloads"),
        )
        .withColumn(
            "month_downloads", F.sum("downloads").over(Window.partitionBy("month"))
        )
        .withColumn("share_pct", percent_of_positive("downloads", "month_downloads"))
        .drop("month_downloads")
    )
