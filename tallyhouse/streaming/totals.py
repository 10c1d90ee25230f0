"""Incrementally maintain aggregate marts from a stream of daily downloads.

Arbitrarily late rows must be counted, so no watermark could evict data from Spark's state store. Instead,
each micro-batch writes partial aggregates under the mart, partitioned by period, and the affected periods
are recomputed. Both writes are idempotent: they overwrite the output of any earlier attempt at the batch.

Only a mart's original checkpoint records which files it has processed, so any other checkpoint is rejected.
``versions`` is called for each micro-batch so that a long-running stream picks up releases from later updates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import Refused
from tallyhouse.files import Location
from tallyhouse.functions.times import week_of
from tallyhouse.marts import orphans
from tallyhouse.marts.tallies import merge, aggregate_by_crate
from tallyhouse.streaming.ingest import start
from tallyhouse.warehouse.store import MARTS, Warehouse
from tallyhouse.warehouse.tables import DatePartitionedTable

MONTHLY_ORPHANS = "live_monthly_orphans"
WEEKLY_DOWNLOADS = "live_crate_weekly_downloads"

Transform = Callable[[DataFrame], DataFrame]
VersionsLoader = Callable[[], DataFrame]


def maintain_monthly_orphans(
    arriving: DataFrame,
    versions: VersionsLoader,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly record and download totals, overall and for orphans, and an exact count of orphan versions."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return merge(
            orphans.flagged_months(batch_df, versions()),
            "month",
            "is_orphan",
            "orphan_id",
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        orphan_count = F.count_distinct(F.when(F.col("is_orphan"), F.col("orphan_id")))
        return partials.groupBy("month").agg(
            *orphans.totals(), orphan_count.alias("orphan_ids")
        )

    mart = DatePartitionedTable(warehouse.root / MARTS / MONTHLY_ORPHANS, "month")
    return _start_incremental_aggregation(
        arriving, aggregate_batch, merge_partials, mart, checkpoint, every
    )


def maintain_crate_weekly_downloads(
    arriving: DataFrame,
    versions: VersionsLoader,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the valid record count, download total and latest date per crate and week (starting Monday)."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate_by_crate(
            batch_df.filter("downloads >= 0"), versions(), week_start=week_of("date")
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        weekly_totals = merge(partials, "crate_id", "week_start")
        return weekly_totals.selectExpr(
            "crate_id", "week_start", "records", "downloads", "last_seen AS last_date"
        )

    mart = DatePartitionedTable(warehouse.root / MARTS / WEEKLY_DOWNLOADS, "week_start")
    return _start_incremental_aggregation(
        arriving, aggregate_batch, merge_partials, mart, checkpoint, every
    )


def _start_incremental_aggregation(
    arriving: DataFrame,
    aggregate_batch: Transform,
    merge_partials: Transform,
    mart: DatePartitionedTable,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    period_col = mart.date_column
    partials_dir = f"{mart.folder}/_partials"
    # Spark stores a unique query ID in each checkpoint's metadata file.
    metadata_file = Location(arriving.sparkSession, checkpoint) / "metadata"
    owner_file = mart.folder / "_stream.json"
    if owner_file.exists() and not (
        metadata_file.exists() and metadata_file.read_bytes() == owner_file.read_bytes()
    ):
        raise Refused(
            f"{mart.folder} was counted under another checkpoint than {checkpoint}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not owner_file.exists():
            mart.folder.create_file(
                owner_file.name, metadata_file.read_bytes().decode()
            )
        partials = aggregate_batch(batch_df).withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )
        observation = Observation()
        writer = partials.observe(
            observation, F.collect_set(period_col).alias("periods")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            partials_dir, "overwrite", [period_col, "batch"]
        )
        if partition_paths := [
            f"{partials_dir}/{period_col}={day}" for day in observation.get["periods"]
        ]:
            reader = batch_df.sparkSession.read.schema(partials.schema).option(
                "basePath", partials_dir
            )
            mart.overwrite(merge_partials(reader.parquet(*partition_paths)))

    mart.create(merge_partials(aggregate_batch(arriving)).schema)
    return start(arriving, process_batch, checkpoint, every)
