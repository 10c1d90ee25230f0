"""A warehouse stored under a root folder, with ``raw``, ``staging`` and ``marts`` layers."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConstraintViolationError, Refused
from tallyhouse.files import Location
from tallyhouse.models.declarations import VERSION_DOWNLOADS
from tallyhouse.models.schema import Model
from tallyhouse.models.staging import stage_model, cast_to_model
from tallyhouse.operators.frames import rebalance_by
from tallyhouse.operators.scratch import TempParquet, new_scratch_path
from tallyhouse.quality.columns import enforce_contract
from tallyhouse.quality.suite import count_nulls, null_violations, unique_violations
from tallyhouse.warehouse.history import DownloadHistory
from tallyhouse.warehouse.tables import DatePartitionedTable, SnapshotTable

LAYERS = RAW, STAGING, MARTS = "raw", "staging", "marts"
VERSION_HISTORY = "version_history"

_HISTORY_TABLES = ((STAGING, VERSION_DOWNLOADS.name), (MARTS, VERSION_HISTORY))
_TABLE_NAME_PATTERN = r"[^\W_][\w -]*"


class Warehouse:
    """``raw`` mirrors the latest dump, ``staging`` holds the validated models, and ``marts`` holds the results.

    ``dump_window`` is a typed, date-partitioned copy of the downloads in the last dump loaded into the history.
    Unlike ``raw`` it is never overwritten by a stale dump, and unlike the history it includes that dump's corrections.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.history = DownloadHistory(self.root / STAGING / VERSION_DOWNLOADS.name)
        self.dump_window = SnapshotTable(self.root / STAGING / "_dump_window")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse").path)

    def create_layers(self) -> None:
        for layer in LAYERS:
            (self.root / layer).create_folder()

    def table(self, layer: str, name: str) -> SnapshotTable | DatePartitionedTable:
        """Return the named table, which need not exist yet. Names that could allow path traversal are rejected."""
        if not all(re.fullmatch(_TABLE_NAME_PATTERN, part) for part in (layer, name)):
            raise Refused(
                f"{layer}.{name} is no table name: use a letter or digit, then also '_', '-' or spaces"
            )
        folder = self.root / layer / name
        return DatePartitionedTable.found_at(folder) or SnapshotTable(folder)

    def tables(self) -> dict[tuple[str, str], SnapshotTable | DatePartitionedTable]:
        """Return all existing tables, keyed by layer and name."""
        names = [
            (layer, entry.name)
            for layer in LAYERS
            for entry in (self.root / layer).children()
        ]
        return {
            name: table
            for name in names
            if re.fullmatch(_TABLE_NAME_PATTERN, name[1])
            and (table := self.table(*name)).exists()
        }

    def superseded(self) -> list[Location]:
        """List the folders of replaced snapshots and partitions. Cleanup is left to the storage retention job."""
        return [
            folder
            for table in (*self.tables().values(), self.dump_window)
            for folder in table.superseded()
        ]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def replace(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        pre_commit: Callable[[TempParquet], object] | None = None,
    ) -> int:
        """Overwrite a table, creating its layer if needed, and return the new row count."""
        return self._snapshot_table(layer, name).replace(df, pre_commit)

    def publish(self, model: Model, df: DataFrame) -> int:
        """Publish a new staging snapshot. On a contract or constraint violation, the previous one stays current.

        The DataFrame is evaluated once. Nulls are counted during the write, and uniqueness is checked on the written data.
        """

        def validate_constraints(temp_table: TempParquet) -> None:
            not_null_violations = null_violations(
                model.required, temp_table.observed["nulls"]
            )
            if violations := not_null_violations + unique_violations(
                temp_table.rows, model
            ):
                raise ConstraintViolationError(model.name, sorted(violations))

        table = self._snapshot_table(STAGING, model.name)
        return table.replace(
            enforce_contract(df, model),
            validate_constraints,
            {"nulls": count_nulls(model.required)},
        )

    def load(
        self,
        model: Model,
        raw_df: DataFrame,
        before: dt.date | None = None,
        lookback_days: int = 0,
    ) -> int:
        """Stage and write a model's source data, and return the number of rows written.

        The download history is loaded incrementally up to ``before``; all other models are fully refreshed.
        """
        if model is not VERSION_DOWNLOADS:
            return self.publish(model, stage_model(model, raw_df))
        results = []

        def extend_history(window_table: TempParquet) -> None:
            results.append(
                self.history.extend(
                    stage_model(model, window_table.rows),
                    before,
                    lookback_days,
                    daily_files=True,
                )
            )

        rebalanced_df = rebalance_by(
            self.history.admit(cast_to_model(model, raw_df)), "date"
        )
        self.dump_window.replace(rebalanced_df, extend_history, partition_by="date")
        return results[0].rows

    def save_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart and read it back from storage."""
        self.replace(MARTS, name, df)
        return self.read(MARTS, name)

    def _snapshot_table(self, layer: str, name: str) -> SnapshotTable:
        table = self.table(layer, name)
        if isinstance(table, DatePartitionedTable) or (layer, name) in _HISTORY_TABLES:
            raise Refused(f"{name} accumulates history and cannot be replaced whole")
        return table
