"""Detect daily volume anomalies in the download history.

Row-level tests cannot detect a day that is missing, was loaded while still incomplete, or was loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_WEEKS = 4
TOLERANCE_FACTOR = 2.0

_MEASURES = ("records", "downloads")


def check_daily_volumes(
    history_df: DataFrame, factor: float = TOLERANCE_FACTOR
) -> DataFrame:
    """Return each calendar day of the history with its record and download counts, their baselines, and a ``status``.

    The baseline is the median for the same weekday over the previous four weeks, ignoring days without rows.
    A day is ``missing`` if it has no rows and ``unknown`` if it has no baseline. Otherwise it is ``low``
    or ``high`` if either measure deviates by more than ``factor``, and ``normal`` if neither does.
    The window functions process only one row per calendar day.
    """
    daily_df = history_df.groupBy("date").agg(
        F.count("*").alias("records"), F.sum("downloads").alias("downloads")
    )
    baseline_window = (
        Window.partitionBy(F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    baselines = {
        f"usual_{name}": F.percentile(name, 0.5).over(baseline_window)
        for name in _MEASURES
    }
    status = (
        F.when(F.isnull("records"), "missing")
        .when(F.isnull("usual_records"), "unknown")
        .when(
            F.greatest(
                *(F.col(name) * factor < F.col(f"usual_{name}") for name in _MEASURES)
            ),
            "low",
        )
        .when(
            F.greatest(
                *(F.col(name) > F.col(f"usual_{name}") * factor for name in _MEASURES)
            ),
            "high",
        )
        .otherwise("normal")
    )
    return (
        _fill_missing_days(daily_df)
        .withColumns(baselines)
        .withColumn("status", status)
        .fillna(0, list(_MEASURES))
    )


def _fill_missing_days(daily_df: DataFrame) -> DataFrame:
    """Fill gaps in the date range with rows whose measures are null."""
    gap_end = F.coalesce(
        F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), "date"
    )
    measures = (
        F.when(F.col("day") == F.col("date"), F.col(name)).alias(name)
        for name in _MEASURES
    )
    return (
        daily_df.withColumn("until", gap_end)
        .withColumn("day", F.explode(F.sequence("date", "until")))
        .select(F.col("day").alias("date"), *measures)
    )
