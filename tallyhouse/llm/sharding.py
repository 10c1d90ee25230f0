"""Split a corpus into contiguous shards of nearly equal byte size, using only built-in Spark functions.

Documents are ordered and range-partitioned by ``doc_id``. Each range computes its own running byte total,
which is offset by the totals of the preceding ranges to make it global. A document is assigned to the shard
whose byte range contains its midpoint. No task has to process a whole shard, and duplicate texts, duplicate
ids and large sources do not cause skew.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.id_ranges import IdRanges, integer_array
from tallyhouse.operators.broadcasts import broadcast_if_small
from tallyhouse.operators.scratch import materialize

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 8

_SORT_KEYS = ("doc_id", "size", "text_crc32")


def plan_shards(
    docs: DataFrame, num_shards: int, partitions: int | None = None
) -> DataFrame:
    """Build the manifest in one scan: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``slot`` is the zero-based row index within a shard. A shard's size differs from the mean by at most the size
    of the largest document, so a shard may be empty next to a very long text or when there are few rows.

    Null text is treated as empty, with size ``RECORD_OVERHEAD_BYTES`` and checksum 0. Null ids sort first. Rows
    with the same id are ordered by size and checksum, and even exact duplicates get their own slots.
    Other columns are ignored, and empty input returns no rows.
    """
    sized_df = _with_size_and_checksum(docs.select("doc_id", "text"))
    # A materialized row id breaks ties, so a boundary can fall between duplicate rows.
    sizes_df = materialize(
        sized_df.select(*_SORT_KEYS, F.monotonically_increasing_id().alias("serial")),
        "sizes",
    )
    return _assign_shards(sizes_df, sizes_df, num_shards, partitions).drop("serial")


def write_shards(
    docs: DataFrame, path: str, num_shards: int, partitions: int | None = None
) -> None:
    """Write the rows to a new Parquet table at ``path``, partitioned by shard as assigned by ``plan_shards``.

    The texts are shuffled once. Reading a shard's files in name order yields its rows in slot order. Manifest
    columns replace all input columns with the same names; other names must be unique, as Parquet requires. Only
    rows with the same id and text must be processed by the same task.
    """
    sized_df = _with_size_and_checksum(docs.drop("size", "text_crc32", "shard", "slot"))
    sharded_df = _assign_shards(
        sized_df,
        materialize(sized_df.select(*_SORT_KEYS), "sizes"),
        num_shards,
        partitions,
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_size_and_checksum(docs: DataFrame) -> DataFrame:
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.withColumns(
        {
            "size": F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES,
            "text_crc32": F.crc32(text_bytes),
        }
    )


def _assign_shards(
    df: DataFrame, sizes_df: DataFrame, num_shards: int, partitions: int | None
) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a size and checksum. ``sizes_df`` holds only those rows' sort keys."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    id_ranges = IdRanges(sizes_df, partitions)
    byte_counts = [0] * id_ranges.count
    row_counts = [0] * id_ranges.count
    for range_id, size, count in (
        sizes_df.groupBy(id_ranges.number).agg(F.sum("size"), F.count("*")).collect()
    ):
        byte_counts[range_id], row_counts[range_id] = size, count

    range_window = Window.partitionBy("id_range").orderBy(*sizes_df.columns)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_byte = integer_array(accumulate(byte_counts, initial=0))[
        F.col("id_range")
    ] + F.sum("size").over(running_window)
    position = integer_array(accumulate(row_counts, initial=0))[
        F.col("id_range")
    ] + F.row_number().over(range_window)
    # Use DECIMAL because the byte offset times the shard count can overflow 64 bits.
    shard = F.expr(
        f"int(CAST(2 * end_byte - size AS DECIMAL(20)) * {num_shards} DIV {2 * sum(byte_counts) or 1})"
    )

    def with_position_and_shard(input_df: DataFrame) -> DataFrame:
        partitioned_df = id_ranges.partition(
            input_df.select(*sizes_df.columns, F.struct("*").alias("row"))
        )
        return partitioned_df.withColumns(
            {"end_byte": end_byte, "position": position}
        ).withColumn("shard", shard)

    shard_starts_df = (
        with_position_and_shard(sizes_df)
        .groupBy("shard")
        .agg(F.min("position").alias("first"))
    )
    sharded_df = with_position_and_shard(df).join(
        broadcast_if_small(shard_starts_df, at_most=num_shards), "shard"
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first"))
    )
    return sharded_df.select(row.alias("row")).select("row.*")
