"""Ingest new daily files into the download history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.files import Location
from tallyhouse.sources.archives import DailyArchives
from tallyhouse.warehouse.history import DownloadHistory

DAYS_PER_COMMIT = 92


def ingest_archives(
    archives: DailyArchives,
    history: DownloadHistory,
    checkpoint: str,
    every: str | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> StreamingQuery:
    """Upsert daily files into the history as they arrive.

    The checkpoint tracks processed files. A backlog is committed in chunks of whole days, newest first,
    and a restart skips committed chunks. Rows are upserted by version and date, so replaying a chunk after
    a failure or redelivering a file is idempotent. A chunk with nulls or a schema mismatch fails the query
    without committing any of its rows.
    """
    marker_dir = Location(archives.spark, checkpoint) / "finished"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = sorted(
            (row.date for row in batch_df.dropna().distinct().collect()), reverse=True
        )
        for offset in range(0, len(days), days_per_commit):
            chunk = days[offset : offset + days_per_commit]
            marker = f"{batch_id}_{chunk[-1]}_{chunk[0]}"
            if not (marker_dir / marker).exists():
                history.upsert(
                    archives.read(chunk, fixed_header=True), daily_files=True
                )
                marker_dir.create_file(marker, "")

    history.admit(archives.read([]))
    return start(archives.arriving_days(), process_batch, checkpoint, every)


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that processes available data and stops, or triggers at the interval ``every`` (e.g. ``'1 hour'``)."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
