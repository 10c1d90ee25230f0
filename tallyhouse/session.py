"""Spark session setup for the CLI. Library functions work in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Splitting skewed join partitions is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let identical stages in iterative jobs reuse their compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, per-plan and per-file overhead outweighs per-row cost.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m",
    # Every aggregation and sort in every task starts by zeroing a memory page of this size.
    "spark.buffer.pageSize": "2m",
    # Compile each plan once for the whole process.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Verify Parquet's page checksums instead of writing a checksum sidecar for every file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def open_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, scaling memory, shuffle partitions and file listing parallelism to ``cores``."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{max(2, cores)}g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return open_session({**LOCAL_SETTINGS, **resource_settings, **(settings or {})})
