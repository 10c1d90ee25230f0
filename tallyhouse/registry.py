"""A common interface for jobs to read the registry's tables from a warehouse or a Parquet export."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import Refused
from tallyhouse.files import Location
from tallyhouse.models import declarations as models
from tallyhouse.models.schema import Model
from tallyhouse.models.staging import stage_model
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.sources.export import ParquetExport
from tallyhouse.warehouse.store import RAW, STAGING, Warehouse


class Registry(ABC):
    """Typed tables of one registry, and the warehouse to which jobs write their results."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    @abstractmethod
    def source(self, model: Model) -> DataFrame:
        """Return the model's raw source from the latest dump."""

    @abstractmethod
    def table(self, model: Model) -> DataFrame:
        """Return the model's typed table."""

    @property
    @abstractmethod
    def packages(self) -> DataFrame:
        """The crates with their stored ``downloads``, ``default_version_id`` and ``num_versions``."""

    @property
    @abstractmethod
    def history(self) -> DataFrame:
        """All daily downloads: the dump's window and the archived days before it."""

    @property
    @abstractmethod
    def dump_window(self) -> DataFrame:
        """All download rows from the last accepted dump, including invalid counts."""

    @property
    @abstractmethod
    def first_dump_day(self) -> Column:
        """The earliest date in ``dump_window``."""

    @property
    @abstractmethod
    def last_dump_day(self) -> Column:
        """The date on which the last accepted dump was taken. Counts for this date are incomplete."""

    def staged_sources(self) -> dict[Model, DataFrame]:
        """Stage each model's source from the latest dump, whether or not it could be published.

        Unparseable values become null, so that checks can report on them.
        """
        return run_concurrently(
            self.spark,
            lambda model: stage_model(model, self.source(model), strict=False),
            models.MODELS,
        )

    @cached_property
    def versions(self) -> DataFrame:
        return self.table(models.VERSIONS)

    @cached_property
    def dependencies(self) -> DataFrame:
        return self.table(models.DEPENDENCIES)

    @cached_property
    def recent_downloads(self) -> DataFrame:
        """The valid daily downloads in the dump's rolling window."""
        return stage_model(models.VERSION_DOWNLOADS, self.dump_window)

    def dump_day(self) -> dt.date:
        """Collect ``last_dump_day`` as a Python date."""
        if day := self.spark.range(1).select(self.last_dump_day).first()[0]:
            return day
        raise Refused("the dump has no downloads that could tell its day")


class StoredRegistry(Registry):
    """A registry backed by a warehouse's published tables. Results are written to the same warehouse."""

    def source(self, model: Model) -> DataFrame:
        return self.warehouse.read(RAW, model.source)

    def table(self, model: Model) -> DataFrame:
        return self.warehouse.read(STAGING, model.name)

    def published_tables(self) -> dict[Model, DataFrame]:
        """Return the staging table of every model that has been written."""
        tables = self.warehouse.tables()
        return {
            model: tables[STAGING, model.name].read()
            for model in models.MODELS
            if (STAGING, model.name) in tables
        }

    @cached_property
    def packages(self) -> DataFrame:
        downloads_df = self.table(models.CRATE_DOWNLOADS).withColumnRenamed(
            "crate_id", "id"
        )
        default_versions_df = self.table(models.DEFAULT_VERSIONS).withColumnsRenamed(
            {"crate_id": "id", "version_id": "default_version_id"}
        )
        return (
            self.table(models.CRATES)
            .join(downloads_df, "id", "left")
            .join(default_versions_df, "id", "left")
        )

    @cached_property
    def history(self) -> DataFrame:
        return self.warehouse.history.read()

    @cached_property
    def dump_window(self) -> DataFrame:
        return self.warehouse.dump_window.read()

    @property
    def first_dump_day(self) -> Column:
        return F.lit(min(self.warehouse.dump_window.days(), default=None)).cast("date")

    @property
    def last_dump_day(self) -> Column:
        return F.lit(max(self.warehouse.dump_window.days(), default=None)).cast("date")


class ExportedRegistry(Registry):
    """A registry backed by a Parquet export, staged on read. Results are written to a new warehouse in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(Warehouse.scratch(spark))
        self.export = ParquetExport(spark, folder)

    def source(self, model: Model) -> DataFrame:
        return self.export.source(model.source)

    def table(self, model: Model) -> DataFrame:
        return stage_model(model, self.source(model))

    @cached_property
    def packages(self) -> DataFrame:
        return stage_model(
            models.CRATES, self.export.read("raw_crates"), keep=self.export.SIDE_COLUMNS
        )

    @cached_property
    def history(self) -> DataFrame:
        first_day = self.recent_downloads.select(
            F.coalesce(F.min("date"), F.expr("DATE '9999-12-31'"))
        ).scalar()
        return self.recent_downloads.unionByName(
            self.export.archive_rows(before=first_day)
        )

    @property
    def dump_window(self) -> DataFrame:
        return self.source(models.VERSION_DOWNLOADS)

    @property
    def first_dump_day(self) -> Column:
        return self.dump_window.select(F.min("date")).scalar()

    @property
    def last_dump_day(self) -> Column:
        return self.dump_window.select(F.max("date")).scalar()


def open_registry(spark: SparkSession, folder: str) -> Registry:
    """Open a folder as a warehouse if it has a staging layer, and as a Parquet export otherwise."""
    if (Location(spark, folder) / STAGING).exists():
        return StoredRegistry(Warehouse(spark, folder))
    return ExportedRegistry(spark, folder)


def open_export(spark: SparkSession, folder: str) -> ExportedRegistry:
    """Open a folder as a Parquet export. Raise ``Refused`` if it is a warehouse."""
    registry = open_registry(spark, folder)
    if not isinstance(registry, ExportedRegistry):
        raise Refused(
            f"this job inspects a Parquet export, and {folder} is a warehouse"
        )
    return registry
