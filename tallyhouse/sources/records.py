"""Assemble CSV lines into records in parallel across file splits, with support for multiline values.

A line ends a record when the cumulative quote count is even. An initial scan computes quote parity per split
to determine which splits start inside a quoted value. Each split then assembles its own lines, and only records
that span a split boundary are shuffled. Compressed files are not splittable, so large ones should be delivered
as multiple part files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.errors import MalformedFileError
from tallyhouse.files import Location

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_STRIP_CR_SQL = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"


def read_records(source: Location, header: str) -> DataFrame:
    """Read each record after the header into a ``text`` column, without the trailing LF or CRLF.

    Raises ``MalformedFileError`` eagerly if a file has a mismatched header or an unclosed quote.
    """
    spark = source.spark
    # Pin the minimum partition count so all scans use the same splits, even if executors are added or removed.
    spark.conf.set(
        _MIN_PARTITIONS_KEY,
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism,
    )
    lines = spark.read.text(source.path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_odd""",
    )
    splits = _count_by_split(lines, header)
    if all(
        split.odd_lines == 0 and split.headers == (split.start == 0) for split in splits
    ):
        return lines.selectExpr(f"{_STRIP_CR_SQL} AS text").filter(
            F.col("text") != header
        )

    boundaries = _find_boundary_records(splits)
    fragments = lines.selectExpr(
        "xxhash64(file, start) AS split", "binary(text) AS text", "is_odd"
    ).mapInArrow(
        _make_record_assembler(boundaries), "text binary, cut bigint, place bigint"
    )
    records = fragments.filter("cut IS NULL").selectExpr("string(text) AS text")
    if any(
        leading_record_id is not None
        for _, _, leading_record_id, _ in boundaries.values()
    ):
        sorted_text_sql = (
            "sort_array(collect_list(struct(place, string(text) AS text))).text"
        )
        reassembled = (
            fragments.filter("cut IS NOT NULL")
            .groupBy("cut")
            .agg(F.expr(rf"array_join({sorted_text_sql}, '\n') AS text"))
        )
        records = records.union(reassembled.select("text"))
    return records.selectExpr(f"{_STRIP_CR_SQL} AS text")


def _count_by_split(lines: DataFrame, header: str) -> list[Row]:
    """Count header lines and lines with an odd number of quotes per split, ordered by file and offset."""
    splits = sorted(
        lines.withColumns(
            {
                "line": F.monotonically_increasing_id(),
                "is_header": F.expr(_STRIP_CR_SQL) == header,
            }
        )
        .groupBy("file", "start")
        .agg(
            F.expr("xxhash64(file, start) AS split"),
            F.expr("count_if(is_odd) AS odd_lines"),
            F.expr("count_if(is_header) AS headers"),
            F.expr(
                "min(line) <=> min(IF(is_header, line, NULL)) AS starts_with_header"
            ),
        )
        .collect()
    )
    for file, (first_split, *other_splits) in groupby(splits, itemgetter("file")):
        if not first_split.starts_with_header:
            raise MalformedFileError(
                f"{file} has another header than the files beside it"
            )
        if sum(split.odd_lines for split in (first_split, *other_splits)) % 2:
            raise MalformedFileError(f"{file} is malformed: a quote is never closed")
    return splits


def _find_boundary_records(splits: list[Row]) -> dict[int, tuple]:
    """Map each split ID to ``(split_index, has_header, leading_record_id, trailing_record_id)``.

    A record that spans splits is identified by the index of the split where it starts.
    ``leading_record_id`` is None if the split starts on a record boundary.
    """
    boundaries, leading_record_id = {}, None
    for split_index, split in enumerate(splits):
        in_quotes = leading_record_id is not None
        trailing_record_id = (
            leading_record_id if in_quotes and not split.odd_lines else split_index
        )
        boundaries[split.split] = (
            split_index,
            split.start == 0,
            leading_record_id,
            trailing_record_id,
        )
        leading_record_id = (
            trailing_record_id if in_quotes != split.odd_lines % 2 else None
        )
    return boundaries


def _make_record_assembler(
    boundaries: dict[int, tuple],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that assembles lines into complete records and boundary fragments.

    The function is self-contained, so executors do not need this package installed.
    """

    def slice_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            for start, stop in pairwise(
                [
                    0,
                    *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1),
                    len(split_ids),
                ]
            ):
                yield int(split_ids[start]), batch[start:stop]

    def join_lines(
        lines: pa.Array,
        offsets: list[int],
        first_record_id: int | None,
        split_index: int,
    ) -> pa.RecordBatch:
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        record_ids = pa.array([first_record_id] + [None] * (len(text) - 1), pa.int64())
        return pa.record_batch(
            {"text": text, "cut": record_ids, "place": np.full(len(text), split_index)}
        )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, split_batches in groupby(slice_by_split(batches), itemgetter(0)):
            split_index, has_header, leading_record_id, trailing_record_id = boundaries[
                split_id
            ]
            in_quotes = leading_record_id is not None
            buffered_lines = pa.array([], pa.binary())
            for _, batch in split_batches:
                ends_in_quotes = (
                    np.logical_xor.accumulate(
                        batch["is_odd"].to_numpy(zero_copy_only=False)
                    )
                    ^ in_quotes
                )
                offsets = [
                    0,
                    *(
                        len(buffered_lines) + 1 + np.flatnonzero(~ends_in_quotes)
                    ).tolist(),
                ]
                lines = pa.concat_arrays(
                    [buffered_lines, batch["text"].cast(pa.binary())]
                )
                if len(offsets) > 1:
                    yield join_lines(lines, offsets, leading_record_id, split_index)[
                        int(has_header) :
                    ]
                    has_header, leading_record_id = False, None
                in_quotes = ends_in_quotes[-1]
                buffered_lines = lines[offsets[-1] :]
            if in_quotes:
                yield join_lines(
                    buffered_lines,
                    [0, len(buffered_lines)],
                    trailing_record_id,
                    split_index,
                )

    return assemble_records
