"""Backfill the download history from the daily archives, and reconcile the dump against them."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import Refused
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import date_range
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.archives import DailyArchives
from tallyhouse.warehouse.history import MERGE_KEY, DownloadHistory

log = logging.getLogger(__name__)

# Dates for which the registry never published an archive.
KNOWN_MISSING_DAYS = (dt.date(2014, 11, 15), dt.date(2024, 11, 15))
DEFAULT_DAYS = 30


@dataclass(frozen=True)
class BackfillRun:
    """Result of a backfill: the rows and days added, and the missing day that aborted it, if any."""

    rows_added: int
    days_added: list[dt.date]
    missing_day: dt.date | None

    @property
    def status(self) -> str:
        return "aborted" if self.missing_day else "complete"

    def __str__(self) -> str:
        reason = f", no archive for {self.missing_day}" if self.missing_day else ""
        return f"{self.status}{reason}: added {self.rows_added} rows on {len(self.days_added)} days"


def backfill(
    history: DownloadHistory,
    archives: DailyArchives,
    days: int | None = None,
    to_date: dt.date | None = None,
    skip: Collection[dt.date] = KNOWN_MISSING_DAYS,
) -> BackfillRun:
    """Extend the history backwards, starting from the day before its earliest date.

    The range is inclusive and ends ``days`` before the start (30 by default) or on ``to_date``. Files are
    loaded in full, in a single scan with no shuffle. The run stops at the first day that has no archive
    and is not in ``skip``, and commits only the newer days to avoid unexpected gaps in the history.
    A rerun resumes from the earliest stored date.
    """
    start, end = _resolve_date_range(history.days(), days, to_date)
    requested_days = [
        day for day in reversed(date_range(end, start)) if day not in skip
    ]
    available_days = archives.days()
    days_to_load = list(takewhile(lambda day: day in available_days, requested_days))
    missing_day = next(
        (day for day in requested_days if day not in available_days), None
    )
    if missing_day:
        log.warning(
            "backfill aborted: %s has no file for %s", archives.folder, missing_day
        )
    if not days_to_load:
        return BackfillRun(0, [], missing_day)
    return BackfillRun(
        *history.append(archives.read(days_to_load), daily_files=True), missing_day
    )


def _resolve_date_range(
    stored_days: list[dt.date], days: int | None, to_date: dt.date | None
) -> tuple[dt.date, dt.date]:
    if days is not None and to_date is not None:
        raise Refused("give a number of days or a target date, not both")
    if days is not None and days < 0:
        raise Refused("the number of days must not be negative")
    if not stored_days:
        raise Refused("the history is empty, so there is no day to go back from")
    start = stored_days[0] - dt.timedelta(1)
    if to_date is not None and to_date >= start:
        raise Refused(f"the target date must be before {start}")
    return start, to_date or start - dt.timedelta(
        DEFAULT_DAYS if days is None else days
    )


def fill_gaps(history: DownloadHistory, archives: DailyArchives) -> DataFrame:
    """Load missing days within the history's date range, and return one status row per missing day.

    An ingestion pause longer than the dump's retention window leaves gaps that neither updates nor backfills
    cover. Days with no archive are reported as ``unavailable`` and do not abort the run.
    """
    stored_days = history.days()
    gaps = (
        set(date_range(stored_days[0], stored_days[-1])).difference(stored_days)
        if stored_days
        else set()
    )
    days_to_load = gaps & archives.days()
    filled_days = (
        history.append(archives.read(days_to_load), daily_files=True).days
        if days_to_load
        else []
    )
    statuses = [
        (day, "filled" if day in days_to_load else "unavailable")
        for day in sorted(gaps)
    ]
    totals = (
        history.read(filled_days)
        .groupBy("date")
        .agg(
            F.count("*").alias("rows_added"),
            F.sum("downloads").alias("downloads_added"),
        )
    )
    return (
        create_literal_df(archives.spark, statuses, "date date, status string")
        .join(totals, "date", "left")
        .fillna(0)
    )


def backfill_report(
    spark: SparkSession,
    days: Collection[dt.date],
    volumes: DataFrame,
    skip: Collection[dt.date] = KNOWN_MISSING_DAYS,
) -> DataFrame:
    """Report each day's status (``loaded``, ``skipped`` or ``missing``) and data volume.

    ``volumes`` contains ``date``, ``row_count`` and ``bytes`` for each day with an archive. The running total
    is computed in descending date order; its unpartitioned window holds only one row per calendar day.
    """
    calendar = create_literal_df(
        spark, [(day, day in skip) for day in days], "date date, skipped boolean"
    )
    status = (
        F.when(F.col("skipped"), "skipped")
        .when(F.isnull("bytes"), "missing")
        .otherwise("loaded")
    )
    metrics = [
        F.when(status == "loaded", F.col(name)).otherwise(0).alias(name)
        for name in ("row_count", "bytes")
    ]
    return (
        calendar.join(volumes, "date", "left")
        .select("date", status.alias("status"), *metrics)
        .withColumn(
            "cumulative_bytes", F.sum("bytes").over(Window.orderBy(F.desc("date")))
        )
    )


def reconcile(dump_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Count matching, differing and unmatched versions for each date present in both sources."""
    combined = dump_df.select(*MERGE_KEY, F.col("downloads").alias("dump")).unionByName(
        archive_df.select(*MERGE_KEY, F.col("downloads").alias("archive")),
        allowMissingColumns=True,
    )
    # Filter to the few shared dates before shuffling by version. The broadcast has at most one row per calendar day.
    shared_days = (
        combined.groupBy("date")
        .agg(F.expr("count(dump) > 0 AND count(archive) > 0 AS shared"))
        .filter("shared")
    )
    return (
        combined.join(F.broadcast(shared_days), "date", "left_semi")
        .groupBy(*MERGE_KEY)
        .agg(F.sum("dump").alias("dump"), F.sum("archive").alias("archive"))
        .groupBy("date")
        .agg(
            F.count_if(F.col("dump") == F.col("archive")).alias("matching"),
            F.count_if(F.col("dump") != F.col("archive")).alias("differing"),
            F.count_if(F.isnull("archive")).alias("dump_only"),
            F.count_if(F.isnull("dump")).alias("archive_only"),
            (sum_or_zero("dump") - sum_or_zero("archive")).alias("download_difference"),
        )
    )
