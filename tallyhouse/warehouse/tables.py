"""Snapshot and date-partitioned Parquet tables. Both assume a single writer at a time."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Collection, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import InvalidLayoutError, ConstraintViolationError
from tallyhouse.files import Location
from tallyhouse.operators.frames import rebalance_by, create_literal_df
from tallyhouse.operators.scratch import TempParquet
from tallyhouse.operators.skew import skew_join
from tallyhouse.quality.columns import check_schema_drift
from tallyhouse.quality.suite import count_nulls, null_violations
from tallyhouse.warehouse.swaps import PartitionSwap, list_obsolete_folders

SCHEMA_FILE = "_schema.json"

# Every run rewrites all snapshots, so use a codec that compresses better than Snappy and is still fast.
_SNAPSHOT_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SnapshotTable:
    """A table that is fully overwritten on every write.

    Each snapshot is written to a new numbered folder and committed by creating its schema file,
    so readers see either the old rows or the new ones, and a failed write leaves the table unchanged.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def current(self) -> Location | None:
        """Return the folder of the latest committed snapshot."""
        return self._complete(age=0)

    def superseded(self) -> list[Location]:
        """List the older snapshot folders, which can be expired once their readers have finished."""
        current = self.current()
        return [
            entry
            for entry in self._snapshots()
            if current and entry.name < current.name
        ]

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, age: int = 0) -> DataFrame:
        """Read the current snapshot, or the one from ``age`` commits ago."""
        snapshot = self._required(age)
        return self.folder.spark.read.schema(_read_stored_schema(snapshot)).parquet(
            snapshot.path
        )

    def days(self) -> list[dt.date]:
        """List the partition dates of a date-partitioned snapshot without reading any data."""
        return list_partition_dates(self._required(age=0))

    def replace(
        self,
        df: DataFrame,
        pre_commit: Callable[[TempParquet], object] | None = None,
        metrics: dict[str, Column] | None = None,
        partition_by: str | None = None,
    ) -> int:
        """Overwrite the table with a new snapshot and return its row count.

        ``pre_commit`` receives the written data and its observed metrics, and can abort the commit by raising.
        """
        version = (
            max(
                (int(entry.name.split("-")[1]) for entry in self._snapshots()),
                default=0,
            )
            + 1
        )
        metrics = {"rows": F.count("*"), **(metrics or {})}
        name = f"snapshot-{version:08d}"
        temp_table = TempParquet(
            df,
            name,
            parent=self.folder,
            partition_by=partition_by,
            observe=metrics,
            options=_SNAPSHOT_OPTIONS,
        )
        try:
            if pre_commit:
                pre_commit(temp_table)
        except Exception:
            temp_table.discard()
            raise
        temp_table.folder.create_file(SCHEMA_FILE, df.schema.json())
        return temp_table.observed["rows"]

    def _required(self, age: int) -> Location:
        if snapshot := self._complete(age):
            return snapshot
        raise InvalidLayoutError(
            f"there is no {'earlier snapshot' if age else 'table'} at {self.folder}"
        )

    def _complete(self, age: int) -> Location | None:
        newest_first = (
            entry
            for entry in reversed(self._snapshots())
            if (entry / SCHEMA_FILE).exists()
        )
        return next(islice(newest_first, age, None), None)

    def _snapshots(self) -> list[Location]:
        return [
            entry
            for entry in self.folder.children()
            if entry.name.startswith("snapshot-")
        ]


class WriteResult(NamedTuple):
    """The row count and partition dates of a written batch."""

    rows: int
    days: list[dt.date]


class DatePartitionedTable:
    """A table partitioned by a date column. A write touches only the partitions present in its batch.

    A batch is first written to a temp folder, with its nulls counted in the same pass. Existing partitions
    merged with it also go through a temp folder. Partitions are then swapped in one at a time, with new ones
    closest to the stored dates first. An interrupted job loses no stored rows and leaves no date gap, and
    the partition names show where to resume.
    """

    def __init__(self, folder: Location, date_column: str = "date"):
        self.folder = folder
        self.date_column = date_column

    @classmethod
    def found_at(cls, folder: Location) -> DatePartitionedTable | None:
        """Return the date-partitioned table stored in a folder, if there is one."""
        if not (folder / SCHEMA_FILE).exists():
            return None
        partitions = folder.children()
        return (
            cls(folder, partitions[0].name.partition("=")[0])
            if partitions
            else cls(folder)
        )

    def exists(self) -> bool:
        return (self.folder / SCHEMA_FILE).exists()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.folder.create_file(SCHEMA_FILE, schema.json())

    def current(self) -> Location | None:
        """Return the data folder, or None if the table is empty."""
        return self.folder if self.days() else None

    def schema(self) -> StructType:
        if not self.exists():
            raise InvalidLayoutError(f"there is no table at {self.folder}")
        return _read_stored_schema(self.folder)

    def days(self) -> list[dt.date]:
        """List the partition dates in ascending order without reading any data."""
        partitions = {entry.name for entry in self.folder.children()}
        for swap in PartitionSwap.unfinished(self.folder):
            partitions = partitions.difference(swap.half_added()).union(swap.replaced)
        return sorted(map(_parse_partition_date, partitions))

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read the whole table or the given stored days. Raise if a requested partition is being replaced."""
        if swaps := PartitionSwap.unfinished(self.folder):
            days = self.days() if days is None else days
            if any(
                _parse_partition_date(name) in days
                for swap in swaps
                for name in swap.replaced
            ):
                raise InvalidLayoutError(
                    f"a merge into {self.folder} is running, or was stopped and has to be run again"
                )
        return self._read(self.folder, days)

    def superseded(self) -> list[Location]:
        """List the folders of replaced partitions, which can be expired."""
        return list_obsolete_folders(self.folder)

    def recover(self) -> None:
        """Recover any interrupted partition swaps. Called at the start of every write."""
        for swap in PartitionSwap.unfinished(self.folder):
            swap.recover()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in the DataFrame."""
        self.recover()
        temp_table = TempParquet(
            self._in_file_order(df),
            PartitionSwap.DRAFTS,
            parent=self.folder,
            partition_by=self.date_column,
        )
        PartitionSwap.run(
            self.folder,
            temp_table,
            [entry.name for entry in temp_table.folder.children()],
        )

    def add(
        self,
        batch_df: DataFrame,
        merge_keys: Sequence[str] = (),
        not_null: Sequence[str] = (),
        daily_files: bool = False,
    ) -> WriteResult:
        """Append the batch. With ``merge_keys``, upsert by first deleting every existing row with a matching key.

        A batch read from ``daily_files`` is already clustered by date, so it skips the shuffle.
        """
        if merge_keys and self.date_column not in merge_keys:
            raise ValueError(f"the key must include {self.date_column}")
        batch_df = check_schema_drift(batch_df, self.folder.name, self.schema())
        self.recover()
        required_columns = sorted({*not_null, self.date_column})
        metrics = {"rows": F.count("*"), "nulls": count_nulls(required_columns)}
        sorted_df = self._in_file_order(batch_df, daily_files)
        temp_table = TempParquet(
            sorted_df,
            PartitionSwap.DRAFTS,
            parent=self.folder,
            partition_by=self.date_column,
            observe=metrics,
        )
        batch_days = list_partition_dates(temp_table.folder)
        stored_days = self.days()
        try:
            if violations := null_violations(
                required_columns, temp_table.observed["nulls"]
            ):
                raise ConstraintViolationError(self.folder.name, violations)
            if overlapping_days := sorted(set(batch_days) & set(stored_days)):
                self._merge(
                    self.read(overlapping_days),
                    self._read(temp_table.folder, overlapping_days),
                    merge_keys,
                )
        except Exception:
            temp_table.discard()
            raise
        first_stored_day = stored_days[0] if stored_days else dt.date.min
        new_days = sorted(
            set(batch_days) - set(stored_days),
            key=lambda day: abs(day - first_stored_day),
        )
        PartitionSwap.run(
            self.folder, temp_table, [self._partition(day) for day in new_days]
        )
        return WriteResult(temp_table.observed["rows"], batch_days)

    def _merge(
        self, existing_df: DataFrame, incoming_df: DataFrame, merge_keys: Sequence[str]
    ) -> None:
        if merge_keys:
            existing_df = skew_join(
                existing_df,
                incoming_df.select(*merge_keys).distinct(),
                merge_keys,
                "left_anti",
            )
        self.overwrite(existing_df.unionByName(incoming_df))

    def _read(self, folder: Location, days: Collection[dt.date] | None) -> DataFrame:
        schema = self.schema()
        paths = (
            [folder.path]
            if days is None
            else [(folder / self._partition(day)).path for day in days]
        )
        if not paths:
            return create_literal_df(folder.spark, [], schema.toDDL())
        return (
            folder.spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _partition(self, day: dt.date) -> str:
        return f"{self.date_column}={day}"

    def _in_file_order(self, df: DataFrame, is_clustered: bool = False) -> DataFrame:
        """Sort each day's files by the first column, so that readers can skip row groups using Parquet statistics."""
        clustered_df = df if is_clustered else rebalance_by(df, self.date_column)
        return clustered_df.sortWithinPartitions(self.date_column, df.columns[0])


def _read_stored_schema(folder: Location) -> StructType:
    return StructType.fromJson(json.loads((folder / SCHEMA_FILE).read_bytes()))


def list_partition_dates(folder: Location) -> list[dt.date]:
    """List the partition dates of a date-partitioned folder in ascending order."""
    return [
        _parse_partition_date(entry.name)
        for entry in folder.children()
        if not entry.name.endswith(_NULL_PARTITION)
    ]


def _parse_partition_date(partition: str) -> dt.date:
    return dt.date.fromisoformat(partition.partition("=")[2])
