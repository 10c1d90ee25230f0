"""Jobs that each stage and publish one model from the raw sources of a warehouse or Parquet export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.models import declarations as models
from tallyhouse.models.schema import Model
from tallyhouse.models.staging import stage_model
from tallyhouse.registry import open_registry
from tallyhouse.warehouse.store import STAGING

log = logging.getLogger(__name__)


def _stage_and_write(spark: SparkSession, folder: str, model: Model) -> DataFrame:
    """Write and return the staging table. On a constraint violation, return the unwritten rows for inspection."""
    registry = open_registry(spark, folder)
    staged_df = stage_model(model, registry.source(model))
    try:
        registry.warehouse.load(model, staged_df)
    except ConstraintViolationError as exc:
        log.warning("not published: %s", exc)
        return staged_df
    return registry.warehouse.read(STAGING, model.name)


def stg_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the category hierarchy with UTC timestamps."""
    return _stage_and_write(spark, folder, models.CATEGORIES)


def stg_crate_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the registry's lifetime download count per package."""
    return _stage_and_write(spark, folder, models.CRATE_DOWNLOADS)


def stg_crate_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the mapping from packages to owners (users and teams) with UTC timestamps."""
    return _stage_and_write(spark, folder, models.CRATE_OWNERS)


def stg_crates(spark: SparkSession, folder: str) -> DataFrame:
    """Stage packages with untruncated text fields and UTC timestamps."""
    return _stage_and_write(spark, folder, models.CRATES)


def stg_crates_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the package-to-category bridge table."""
    return _stage_and_write(spark, folder, models.CRATES_CATEGORIES)


def stg_crates_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the package-to-keyword bridge table."""
    return _stage_and_write(spark, folder, models.CRATES_KEYWORDS)


def stg_default_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the default version that the registry displays for each package."""
    return _stage_and_write(spark, folder, models.DEFAULT_VERSIONS)


def stg_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each version's dependencies with flags cast to boolean."""
    return _stage_and_write(spark, folder, models.DEPENDENCIES)


def stg_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Stage search keywords with UTC timestamps."""
    return _stage_and_write(spark, folder, models.KEYWORDS)


def stg_reserved_crate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stage reserved package names."""
    return _stage_and_write(spark, folder, models.RESERVED_CRATE_NAMES)


def stg_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the teams that can own packages."""
    return _stage_and_write(spark, folder, models.TEAMS)


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stage user accounts."""
    return _stage_and_write(spark, folder, models.USERS)


def stg_version_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stage daily downloads per version, dropping null and negative counts."""
    return _stage_and_write(spark, folder, models.VERSION_DOWNLOADS)


def stg_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all versions, including yanked ones, with boolean flags and UTC timestamps."""
    return _stage_and_write(spark, folder, models.VERSIONS)
