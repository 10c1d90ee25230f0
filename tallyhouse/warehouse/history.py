"""The download history: the only staging table that is loaded incrementally and never fully refreshed.

A dump holds only a rolling window of days, so older rows exist nowhere else in the warehouse.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import Refused
from tallyhouse.files import Location
from tallyhouse.functions.times import to_naive_utc
from tallyhouse.models.declarations import VERSION_DOWNLOADS
from tallyhouse.quality.columns import check_schema_drift, enforce_contract
from tallyhouse.warehouse.tables import DatePartitionedTable, WriteResult

log = logging.getLogger(__name__)

MERGE_KEY = ("version_id", "date")


class DownloadHistory:
    """Daily downloads per version. A schema mismatch or a null value rejects the entire batch.

    The merge key is not enforced as unique: duplicates within a batch are stored as is.
    """

    def __init__(self, folder: Location):
        self.table = DatePartitionedTable(folder)

    def days(self) -> list[dt.date]:
        return self.table.days()

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        return self.table.read(days)

    def append(self, batch_df: DataFrame, daily_files: bool = False) -> WriteResult:
        """Append the batch, matching columns by name. A batch read from ``daily_files`` skips the shuffle."""
        return self.table.add(
            self.admit(batch_df), (), VERSION_DOWNLOADS.required, daily_files
        )

    def upsert(self, batch_df: DataFrame, daily_files: bool = False) -> WriteResult:
        """Upsert the batch by version and date. Reruns are idempotent."""
        return self.table.add(
            self.admit(batch_df), MERGE_KEY, VERSION_DOWNLOADS.required, daily_files
        )

    def extend(
        self,
        source_df: DataFrame,
        before: dt.date | None = None,
        lookback_days: int = 0,
        daily_files: bool = False,
    ) -> WriteResult:
        """Incrementally load source rows dated after the latest stored day and before ``before``.

        ``before`` is the current, still incomplete day. It defaults to today, except on the initial load,
        which includes all rows. Late-arriving or corrected rows for stored days are ignored, except within
        the last ``lookback_days``, where they are upserted. Reruns are idempotent.
        """
        if lookback_days < 0:
            raise Refused("the lookback must not be negative")
        batch_df = self.admit(source_df)
        if stored_days := self.days():
            batch_df = batch_df.filter(
                F.col("date") > stored_days[-1] - dt.timedelta(lookback_days)
            )
            before = before or to_naive_utc().date()
        if before:
            batch_df = batch_df.filter(F.col("date") < before)
        result = self.upsert(batch_df, daily_files)
        if stored_days and result.days and (result.days[0] - stored_days[-1]).days > 1:
            log.warning(
                "the history has a gap between %s and %s",
                stored_days[-1],
                result.days[0],
            )
        return result

    def admit(self, batch_df: DataFrame) -> DataFrame:
        """Validate the batch's schema, and create the table on the first valid batch."""
        if self.table.exists():
            batch_df = check_schema_drift(
                batch_df, VERSION_DOWNLOADS.name, self.table.schema()
            )
        batch_df = enforce_contract(batch_df, VERSION_DOWNLOADS)
        self.table.create(batch_df.schema)
        return batch_df
