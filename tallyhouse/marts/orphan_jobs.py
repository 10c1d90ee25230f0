"""Jobs that build the sections of the orphan report from a warehouse or Parquet export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import orphans
from tallyhouse.models.declarations import CRATES
from tallyhouse.plans.orphan_report import save_orphan_report
from tallyhouse.registry import open_registry


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save every section as a mart and return the summary metrics."""
    return save_orphan_report(open_registry(spark, folder))["orphan_headline"]


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the download records whose version no longer exists."""
    registry = open_registry(spark, folder)
    return orphans.orphan_rows(registry.history, registry.versions)


def warehouse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total counts of packages, releases, downloads and download records."""
    registry = open_registry(spark, folder)
    return orphans.warehouse_totals(
        registry.history, registry.table(CRATES), registry.versions
    )


def orphan_version_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of orphan versions, also as a percentage of existing versions."""
    return _load_summary(spark, folder).select("orphan_versions", "pct_of_versions")


def orphan_download_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return total orphan downloads and their percentage of all downloads."""
    return _load_summary(spark, folder).select("orphan_downloads", "pct_of_downloads")


def orphan_record_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of orphan records and their percentage of all records."""
    return _load_summary(spark, folder).select("orphan_records", "pct_of_records")


def orphan_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest orphan record dates and the number of days between them."""
    return _load_summary(spark, folder).select("earliest", "latest", "span_days")


def orphan_avg_vs_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mean downloads per orphan record with the mean across all records."""
    return _load_summary(spark, folder).select("avg_orphan", "avg_all", "pct_diff")


def monthly_valid_vs_orphan(spark: SparkSession, folder: str) -> DataFrame:
    """Split each month's downloads between existing and orphan versions."""
    return orphans.monthly_valid_vs_orphan(_load_flagged_months(spark, folder)).orderBy(
        "month"
    )


def monthly_orphan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan versions, records and downloads by month."""
    return orphans.monthly_orphan_ids(_load_flagged_months(spark, folder)).orderBy(
        "month"
    )


def monthly_orphan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak and mean monthly orphan version counts, and mean records per version per month."""
    return orphans.monthly_orphan_summary(_load_flagged_months(spark, folder))


def top_orphans(
    spark: SparkSession, folder: str, count: int = orphans.TOP_ORPHANS
) -> DataFrame:
    """Return the orphan versions with the most downloads."""
    return orphans.top_orphans(_load_flagged_months(spark, folder), count)


def monthly_orphan_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each month's download records that are orphans."""
    return orphans.monthly_orphan_rate(_load_flagged_months(spark, folder)).orderBy(
        "month"
    )


def orphan_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current, mean and peak monthly orphan rates."""
    return orphans.orphan_rate_summary(_load_flagged_months(spark, folder))


def yearly_orphan_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare orphan versions with all downloaded versions by year."""
    return orphans.yearly_orphan_comparison(
        _load_flagged_months(spark, folder)
    ).orderBy("year")


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days, records and downloads in each month of the history, and save the result as a mart."""
    registry = open_registry(spark, folder)
    coverage = orphans.monthly_coverage(registry.history, registry.versions)
    return registry.warehouse.save_mart("monthly_coverage", coverage)


def _load_flagged_months(spark: SparkSession, folder: str) -> DataFrame:
    registry = open_registry(spark, folder)
    return orphans.flagged_months(registry.history, registry.versions)


def _load_summary(spark: SparkSession, folder: str) -> DataFrame:
    registry = open_registry(spark, folder)
    months = orphans.flagged_months(registry.history, registry.versions)
    return orphans.headline(months, registry.table(CRATES), registry.versions)
