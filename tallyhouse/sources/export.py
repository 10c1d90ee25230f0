"""Read a registry that was exported as Parquet instead of being dumped as CSV."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import Location
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.archives import parse_date_from_name

# Crate names reserved by the registry. Hardcoded because exports have no table for them.
RESERVED_NAMES = ("alloc", "core", "std")


class ParquetExport:
    """Reader for a directory with one ``raw_SOURCE.parquet`` per dump source, plus ``download_archives.parquet``.

    The two sources with one row per crate are denormalized into ``raw_crates`` as ``SIDE_COLUMNS``. The
    archive table contains the rows of all daily files, each with its ``file_name``.
    """

    SIDE_COLUMNS = ("downloads", "default_version_id", "num_versions")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._read = cache(
            lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
        )

    def exists(self) -> bool:
        return (self.folder / "raw_crates.parquet").exists()

    def read(self, table: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self._read(table)

    def source(self, name: str) -> DataFrame:
        """Read a dump source with the same columns as its CSV equivalent."""
        if name == "crates":
            return self.read("raw_crates").drop(*self.SIDE_COLUMNS)
        if name == "crate_downloads":
            return (
                self.read("raw_crates")
                .filter("downloads IS NOT NULL")
                .selectExpr("id AS crate_id", "downloads")
            )
        if name == "default_versions":
            defaults = self.read("raw_crates").filter("default_version_id IS NOT NULL")
            return defaults.selectExpr(
                "id AS crate_id", "default_version_id AS version_id", "num_versions"
            )
        if name == "reserved_crate_names":
            return create_literal_df(self.spark, zip(RESERVED_NAMES), "name string")
        return self.read(f"raw_{name}")

    def archive_rows(self, before: Column | None = None) -> DataFrame:
        """Read the archive rows with a ``date`` column, optionally filtered to dates earlier than ``before``."""
        df = self.read("download_archives")
        if before is not None:
            # File names sort chronologically, and filtering on the stored column enables predicate pushdown.
            df = df.filter(F.col("file_name") < before.cast("string"))
        return df.select(
            "version_id", "downloads", parse_date_from_name("file_name").alias("date")
        )
