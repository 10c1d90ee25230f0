"""Report on a registry's columns and its sources of download history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import FIRST_ARCHIVE_DAY
from tallyhouse.functions.times import date_range
from tallyhouse.registry import open_export, open_registry
from tallyhouse.sources.archives import compute_daily_volumes
from tallyhouse.warehouse import backfill, catalog


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staged column with its type, tests, measured null rate and description."""
    return catalog.data_dictionary(open_registry(spark, folder).staged_sources())


def backfill_report(
    spark: SparkSession, folder: str, to_date: dt.date = FIRST_ARCHIVE_DAY
) -> DataFrame:
    """Report an export's daily archive volumes from ``to_date`` up to the start of the dump's window."""
    registry = open_export(spark, folder)
    backfill_start = registry.recent_downloads.select(
        F.date_sub(F.min("date"), 1)
    ).first()[0]
    days = date_range(to_date, backfill_start) if backfill_start else []
    return backfill.backfill_report(
        spark, days, compute_daily_volumes(registry.export.archive_rows())
    )


def dump_archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile an export's dump against its archives on the days that both cover."""
    registry = open_export(spark, folder)
    return backfill.reconcile(registry.recent_downloads, registry.export.archive_rows())
