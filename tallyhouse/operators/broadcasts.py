"""Broadcast a table only after checking its measured size against a limit.

Spark's auto-broadcast threshold relies on planner estimates, so it has to be conservative. Measuring the
data allows a higher limit, which avoids shuffling the largest tables as long as the other join side fits.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_KEY = "spark.tallyhouse.maxBroadcastBytes"
MAX_DEFAULT_BROADCAST_BYTES = 512 * 2**20

# Hash table memory cost per row and per column of each row, excluding string contents.
_ROW_BYTES, _COLUMN_BYTES = 48, 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if the session disables broadcast joins.

    Defaults to 1/16 of the smallest heap, capped at 512 MiB. Override it with the ``BROADCAST_LIMIT_KEY`` config.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    if limit := spark.conf.get(BROADCAST_LIMIT_KEY, None):
        return _parse_bytes(limit)
    memory_keys = ["spark.driver.memory"]
    if spark.sparkContext.master.partition("[")[0] != "local":
        memory_keys.append("spark.executor.memory")
    return min(
        MAX_DEFAULT_BROADCAST_BYTES,
        *(_parse_bytes(spark.conf.get(key, "1g"), "m") // 16 for key in memory_keys),
    )


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Build an aggregate expression for the broadcast size in bytes of numeric, date, boolean and string columns."""
    size_exprs = [f"count(*) * {_fixed_row_bytes(df)}"]
    size_exprs += [
        f"coalesce(sum(octet_length(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.expr(" + ".join(size_exprs))


def fits_broadcast(
    df: DataFrame, at_most: int | None = None, max_bytes: float = math.inf
) -> bool:
    """Return whether the DataFrame fits within both the broadcast limit and ``max_bytes``.

    ``at_most`` is an upper bound on the row count. If it is given and there are no string columns, no Spark job runs.
    """
    limit = min(broadcast_limit(df.sparkSession), max_bytes)
    if limit < 0:
        return False
    if at_most is None or "string" in dict(df.dtypes).values():
        return df.agg(estimate_broadcast_size(df)).first()[0] <= limit
    return at_most * _fixed_row_bytes(df) <= limit


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits. Otherwise joins shuffle and AQE splits skewed partitions."""
    return F.broadcast(df) if fits_broadcast(df, at_most) else df


def _fixed_row_bytes(df: DataFrame) -> int:
    if unsupported_columns := [
        name for name, dtype in df.dtypes if "<" in dtype or dtype == "binary"
    ]:
        raise ValueError(f"cannot tell the size of {', '.join(unsupported_columns)}")
    return _ROW_BYTES + _COLUMN_BYTES * len(df.columns)


def _parse_bytes(size: str, default_unit: str = "b") -> int:
    """Parse a Spark size string, such as ``512m``, into bytes."""
    number, unit = re.match(r"(\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
