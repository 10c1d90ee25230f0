"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.errors import InvalidLayoutError
from tallyhouse.files import Location


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise InvalidLayoutError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_scratch_path(
    spark: SparkSession, prefix: str, parent: Location | None = None
) -> Location:
    """Return a unique path under ``parent``, which defaults to this application's scratch directory."""
    parent = (
        parent
        or get_scratch_root(spark) / f"tallyhouse-{spark.sparkContext.applicationId}"
    )
    return parent / f"{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty folder in the scratch directory that is deleted on application exit."""
    folder = new_scratch_path(spark, prefix)
    folder.create_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


class TempParquet:
    """A DataFrame written as Parquet to a new folder, with metrics observed during the write.

    Unless ``parent`` is given, the folder is in the scratch directory and is deleted on application exit.
    Calling ``discard`` or leaving a ``with`` block deletes it immediately.
    """

    def __init__(
        self,
        rows: DataFrame,
        prefix: str = "rows",
        *,
        parent: Location | None = None,
        partition_by: str | None = None,
        observe: dict[str, Column] | None = None,
        options: dict[str, str] | None = None,
    ):
        self.schema = rows.schema
        self._folder = new_scratch_path(rows.sparkSession, prefix, parent)
        observation = Observation()
        if observe:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in observe.items())
            )
        try:
            writer = rows.write.options(**(options or {}))
            writer.parquet(
                self._folder.path, mode="errorifexists", partitionBy=partition_by
            )
        except Exception:
            self.discard()
            raise
        self.observed = observation.get if observe else {}
        if parent is None:
            self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> TempParquet:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    @property
    def folder(self) -> Location:
        return self._folder

    @cached_property
    def rows(self) -> DataFrame:
        return self._folder.spark.read.schema(self.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the folder created by this instance. The library deletes nothing else."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)


def materialize(rows: DataFrame, prefix: str = "rows") -> DataFrame:
    """Checkpoint to Parquet to avoid recomputation and give later joins accurate sizes for broadcast decisions."""
    return TempParquet(rows, prefix).rows
