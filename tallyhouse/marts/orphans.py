"""Metrics for orphans: download records whose version no longer exists.

Orphans occur because the history is retained while the versions table is overwritten by every dump.
Yanked versions remain in that table and are not orphans.

Metrics derive from ``months``: the partial aggregates from ``flagged_months``, optionally compacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    growth_percent,
    percent,
    percent_of_positive,
    sum_or_zero,
)
from tallyhouse.functions.times import month_start
from tallyhouse.marts.tallies import merge, to_partial_aggregates
from tallyhouse.operators.membership import IdLookup
from tallyhouse.operators.words import pack_ids
from tallyhouse.quality.checks import check_relationship

TOP_ORPHANS = 30


def orphan_rows(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the orphan records, including duplicates."""
    return check_relationship(history, "version_id", versions)


def flag_orphans(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Add an ``is_orphan`` flag to every record."""
    return IdLookup(versions).flag_unknown(history, "version_id", "is_orphan")


def flagged_months(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Return partial aggregates with ``month``, ``is_orphan`` and a version id bitmap (``word`` and ``bits``).

    ``orphan_id`` is the version id for orphans and 0 otherwise, since grouping on 0 is much faster than on null.
    """
    version_lookup = IdLookup(versions)
    months = to_partial_aggregates(history, month=month_start("date"))
    if not version_lookup.is_broadcast:
        months = merge(months, "version_id", "month")
    flagged = version_lookup.flag_unknown(months, "version_id", "is_orphan")
    return flagged.withColumns(
        {"orphan_id": F.expr("IF(is_orphan, version_id, 0)"), **pack_ids("version_id")}
    )


def compact_aggregates(months: DataFrame) -> DataFrame:
    """Merge partial aggregates to the coarsest grain that supports every metric, for reuse across reports."""
    return merge(
        months, "month", "is_orphan", "orphan_id", "word", bits=F.bit_or("bits")
    )


def monthly_totals(months: DataFrame) -> DataFrame:
    """Sum records and downloads per month, overall and for orphans."""
    return months.groupBy("month").agg(*totals())


def monthly_coverage(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the days, records, total downloads and orphan downloads in each month of the history."""
    day_counts = history.groupBy(month_start("date").alias("month")).agg(
        F.count_distinct("date").alias("days")
    )
    sums = monthly_totals(flagged_months(history, versions)).withColumnRenamed(
        "total_records", "records"
    )
    return day_counts.join(sums, "month").select(
        "month", "days", "records", "total_downloads", "orphan_downloads"
    )


def monthly_valid_vs_orphan(months: DataFrame) -> DataFrame:
    """Split each month's downloads between existing and orphan versions."""
    return monthly_totals(months).select(
        "month",
        "orphan_downloads",
        (F.col("total_downloads") - F.col("orphan_downloads")).alias("valid_downloads"),
        "total_downloads",
        percent("orphan_downloads", "total_downloads", 3).alias("orphan_pct"),
    )


def monthly_orphan_ids(months: DataFrame) -> DataFrame:
    """Count orphan versions, records and downloads by month, omitting months without orphans."""
    return (
        months.filter("is_orphan")
        .groupBy("month")
        .agg(
            F.count_distinct("orphan_id").alias("distinct_orphan_ids"),
            sum_or_zero("records").alias("orphan_records"),
            sum_or_zero("downloads").alias("orphan_downloads"),
        )
    )


def monthly_orphan_summary(months: DataFrame) -> DataFrame:
    """Compute the peak and mean monthly orphan version counts, and mean records per version per month."""
    return monthly_orphan_ids(months).agg(
        F.max("distinct_orphan_ids").alias("peak_ids"),
        F.avg("distinct_orphan_ids").alias("avg_ids"),
        F.try_divide(F.sum("orphan_records"), F.sum("distinct_orphan_ids")).alias(
            "records_per_id"
        ),
    )


def monthly_orphan_rate(months: DataFrame) -> DataFrame:
    """Compute the percentage of each month's records that are orphans."""
    rate = F.col("orphan_records") * 100 / F.col("total_records")
    return monthly_totals(months).select(
        "month", "total_records", "orphan_records", rate.alias("orphan_percentage")
    )


def orphan_rate_summary(months: DataFrame) -> DataFrame:
    """Compute the latest, unweighted mean and peak monthly orphan rates."""
    return monthly_orphan_rate(months).agg(
        F.max_by("orphan_percentage", "month").alias("current_rate"),
        F.avg("orphan_percentage").alias("avg_rate"),
        F.max("orphan_percentage").alias("peak_rate"),
    )


def top_orphans(months: DataFrame, count: int = TOP_ORPHANS) -> DataFrame:
    """Return the orphan versions with the most downloads, breaking ties by lowest id."""
    orphans = merge(months.filter("is_orphan"), "orphan_id").select(
        F.col("orphan_id").alias("version_id"),
        F.col("records").alias("record_count"),
        F.col("downloads").alias("total_downloads"),
        "first_seen",
        "last_seen",
        F.datediff("last_seen", "first_seen").cast("bigint").alias("days_active"),
    )
    return orphans.orderBy(F.desc("total_downloads"), "version_id").limit(count)


def yearly_orphan_comparison(months: DataFrame) -> DataFrame:
    """Compare each year's orphan version count and downloads with the totals for all downloaded versions."""
    year = F.year("month").cast("bigint").alias("year")
    id_counts = sum_or_zero("ids").alias("total_version_ids"), sum_or_zero(
        "ids", F.col("is_orphan")
    ).alias("orphan_version_ids")
    return (
        merge(months, year, "is_orphan", "word", ids=F.bit_count(F.bit_or("bits")))
        .groupBy("year")
        .agg(*id_counts, *totals())
        .select(
            "year",
            "total_version_ids",
            "orphan_records",
            "orphan_version_ids",
            "orphan_downloads",
            "total_downloads",
            percent("orphan_version_ids", "total_version_ids", 2).alias(
                "orphan_id_pct"
            ),
            percent("orphan_downloads", "total_downloads", 4).alias(
                "orphan_download_pct"
            ),
        )
    )


def warehouse_totals(
    history: DataFrame, crates: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row with total counts of packages, releases, downloads and download records."""
    registry_counts = _registry_counts(crates, versions)
    sums = history.agg(
        sum_or_zero("downloads").alias("total_downloads"),
        F.count("*").alias("total_records"),
    )
    return sums.withColumns(registry_counts).select(*registry_counts, *sums.columns)


def headline(months: DataFrame, crates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return a one-row summary of registry totals and orphan metrics.

    ``pct_of_versions`` is relative to the versions that still exist, so it can exceed 100.
    """
    is_orphan = F.col("is_orphan")
    metrics = merge(months, "is_orphan", "orphan_id").agg(
        *totals(),
        F.count_if(is_orphan).alias("orphan_versions"),
        F.min(F.when(is_orphan, F.col("first_seen"))).alias("earliest"),
        F.max(F.when(is_orphan, F.col("last_seen"))).alias("latest"),
    )
    registry_counts = _registry_counts(crates, versions)
    percentages = [
        F.zeroifnull(
            percent_of_positive(f"orphan_{measure}", f"total_{measure}")
        ).alias(f"pct_of_{measure}")
        for measure in ("records", "downloads", "versions")
    ]
    return (
        metrics.withColumns(registry_counts)
        .select(
            *registry_counts,
            "total_records",
            "total_downloads",
            "orphan_records",
            "orphan_downloads",
            "orphan_versions",
            *percentages,
            "earliest",
            "latest",
            F.zeroifnull(F.datediff("latest", "earliest"))
            .cast("bigint")
            .alias("span_days"),
            F.zeroifnull(F.try_divide("orphan_downloads", "orphan_records")).alias(
                "avg_orphan"
            ),
            F.zeroifnull(F.try_divide("total_downloads", "total_records")).alias(
                "avg_all"
            ),
        )
        .withColumn(
            "pct_diff",
            F.when(F.col("avg_orphan") != 0, growth_percent("avg_orphan", "avg_all")),
        )
    )


def totals() -> list[Column]:
    """Return expressions that sum records and downloads across partial aggregates, overall and for orphans."""
    is_orphan = F.col("is_orphan")
    return [
        sum_or_zero("records").alias("total_records"),
        sum_or_zero("downloads").alias("total_downloads"),
        sum_or_zero("records", is_orphan).alias("orphan_records"),
        sum_or_zero("downloads", is_orphan).alias("orphan_downloads"),
    ]


def _registry_counts(crates: DataFrame, versions: DataFrame) -> dict[str, Column]:
    return {
        "total_crates": crates.select(F.count("*")).scalar(),
        "total_versions": versions.select(F.count("*")).scalar(),
    }
