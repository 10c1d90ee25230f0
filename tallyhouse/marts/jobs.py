"""Jobs that build the download, owner, release and dependency marts from a warehouse or Parquet export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF
from tallyhouse.marts import (
    audits,
    dependencies,
    downloads,
    estimates,
    features,
    names,
    owners,
    releases,
    requirements,
    topics,
)
from tallyhouse.models import declarations as models
from tallyhouse.registry import open_registry


def crate_download_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the mart of monthly downloads per package, with growth, running total and rank."""
    registry = open_registry(spark, folder)
    trends = downloads.crate_download_trends(registry.history, registry.versions)
    return registry.warehouse.save_mart("crate_download_trends", trends)


def download_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each month's downloads are among the top packages."""
    registry = open_registry(spark, folder)
    return downloads.download_concentration(
        registry.history, registry.versions
    ).orderBy("month")


def download_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a package's downloads far exceeded its trailing four-week baseline."""
    registry = open_registry(spark, folder)
    return downloads.download_spikes(
        registry.recent_downloads, registry.versions, registry.first_dump_day
    )


def newest_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each package's monthly downloads of its newest release and of yanked releases."""
    registry = open_registry(spark, folder)
    return downloads.newest_version_adoption(registry.history, registry.versions)


def edition_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each language edition's share of downloads by month."""
    registry = open_registry(spark, folder)
    return downloads.edition_usage(registry.history, registry.versions)


def top_crates_by_category(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the most downloaded packages in each category over the dump's date range."""
    registry = open_registry(spark, folder)
    tables = map(
        registry.table, (models.CRATES, models.CRATES_CATEGORIES, models.CATEGORIES)
    )
    return topics.top_crates_by_category(
        registry.recent_downloads, registry.versions, *tables, count
    )


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each keyword's downloads in the last four full weeks with the previous four."""
    registry = open_registry(spark, folder)
    tables = map(registry.table, (models.CRATES_KEYWORDS, models.KEYWORDS))
    return topics.keyword_trends(
        registry.recent_downloads, registry.versions, *tables, registry.last_dump_day
    )


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up package counts and lifetime downloads through the category hierarchy."""
    registry = open_registry(spark, folder)
    tables = map(registry.table, (models.CATEGORIES, models.CRATES_CATEGORIES))
    return topics.category_rollup(*tables, registry.packages)


def owners_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each ownership to its user or team, flagging unknown and deleted owners."""
    registry = open_registry(spark, folder)
    tables = map(
        registry.table, (models.CRATE_OWNERS, models.USERS, models.TEAMS, models.CRATES)
    )
    return owners.owners_resolved(*tables)


def owner_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Sum recent downloads per owner, for all owned packages and for solely owned ones."""
    registry = open_registry(spark, folder)
    return owners.owner_downloads(
        registry.recent_downloads,
        registry.versions,
        registry.table(models.CRATE_OWNERS),
    )


def stored_counter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the registry's stored counters that differ from their recomputed values."""
    registry = open_registry(spark, folder)
    tables = map(
        registry.table,
        (
            models.CATEGORIES,
            models.CRATES_CATEGORIES,
            models.KEYWORDS,
            models.CRATES_KEYWORDS,
        ),
    )
    return audits.stored_counter_audit(*tables, registry.packages, registry.versions)


def default_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each package's stored default with its preferred release by semantic version."""
    registry = open_registry(spark, folder)
    return audits.default_version_audit(registry.packages, registry.versions)


def keyword_copy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the keywords on a package's default release and the link table."""
    registry = open_registry(spark, folder)
    tables = map(registry.table, (models.CRATES_KEYWORDS, models.KEYWORDS))
    return audits.keyword_copy_audit(registry.packages, registry.versions, *tables)


def release_cadence(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute each package's release frequency and the time since its last release."""
    return releases.release_cadence(open_registry(spark, folder).versions, as_of)


def registry_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the registry's monthly growth in releases, packages and publishers."""
    return releases.registry_growth(open_registry(spark, folder).versions)


def license_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute package counts and lifetime downloads per licence."""
    registry = open_registry(spark, folder)
    return releases.license_usage(registry.packages, registry.versions)


def lookalike_crate_names(
    spark: SparkSession, folder: str, popular_downloads: int = names.POPULAR_DOWNLOADS
) -> DataFrame:
    """Find package names within one edit of a popular package's name."""
    return names.lookalike_crate_names(
        open_registry(spark, folder).packages, popular_downloads
    )


def feature_usage(spark: SparkSession, folder: str) -> DataFrame:
    """List the features that a package's dependents request, and whether it still defines them."""
    registry = open_registry(spark, folder)
    return features.feature_usage(
        registry.packages, registry.versions, registry.dependencies
    )


def default_feature_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features that each release enables by default."""
    return features.default_feature_closure(open_registry(spark, folder).versions)


def direct_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Count each package's direct dependents, both current (by dependency kind) and all-time."""
    registry = open_registry(spark, folder)
    return dependencies.direct_dependents(
        registry.packages, registry.versions, registry.dependencies
    )


def dependency_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the normal dependencies that each release added, removed or changed."""
    registry = open_registry(spark, folder)
    return dependencies.dependency_changes(registry.versions, registry.dependencies)


def dependency_pairs(
    spark: SparkSession, folder: str, min_users: int = dependencies.MIN_COMMON_USERS
) -> DataFrame:
    """Find frequently co-occurring dependencies, with the strength of each association."""
    registry = open_registry(spark, folder)
    edges = dependencies.runtime_edges(registry.packages, registry.dependencies)
    return dependencies.dependency_pairs(edges, min_users)


def resolve_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each version range to the highest stable release that satisfies it."""
    registry = open_registry(spark, folder)
    return requirements.resolve_requirements(registry.dependencies, registry.versions)


def outdated_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Find current requirements that exclude the dependency's highest stable release."""
    registry = open_registry(spark, folder)
    return requirements.outdated_requirements(
        registry.packages, registry.versions, registry.dependencies
    )


def approx_active_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct versions downloaded per day, month and year, and overall."""
    return estimates.approx_active_versions(open_registry(spark, folder).history)


def approx_download_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily download counts per month, for existing and orphan versions."""
    registry = open_registry(spark, folder)
    return estimates.approx_download_quantiles(registry.history, registry.versions)


def approx_frequent_requirements(
    spark: SparkSession, folder: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent version requirements in the dependency table."""
    return estimates.approx_frequent_requirements(
        open_registry(spark, folder).dependencies, min_share
    )
