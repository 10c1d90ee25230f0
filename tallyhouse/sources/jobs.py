"""Inspect the sources of a Parquet export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.registry import open_export
from tallyhouse.sources.inference import infer_types

MAIN_TABLES = (
    "raw_crates",
    "raw_versions",
    "raw_dependencies",
    "raw_version_downloads",
)


def infer_dump_types(
    spark: SparkSession, folder: str, tables: Sequence[str] = MAIN_TABLES
) -> DataFrame:
    """Infer the type each column would have if it were loaded from text."""
    export = open_export(spark, folder).export
    return infer_types({name: export.read(name) for name in tables})
