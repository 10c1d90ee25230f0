"""Check whether a source is fresh enough to build from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_naive_utc

# Freshness thresholds for the age of a dump's latest download date. Exceeding ERROR_AFTER stops an update.
WARN_AFTER = dt.timedelta(days=1)
ERROR_AFTER = dt.timedelta(days=3)


def source_freshness(
    df: DataFrame,
    check_times: Sequence[dt.datetime],
    column: str = "date",
    warn_after: dt.timedelta = WARN_AFTER,
    error_after: dt.timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the source's age and status at each check time, measuring age from the start of its latest date.

    The status is ``pass`` up to and including ``warn_after``, ``warn`` up to and including
    ``error_after``, and ``error`` beyond that or if there are no rows.
    """
    as_of = F.lit(
        [to_naive_utc(check_time).isoformat() for check_time in check_times]
    ).cast("array<timestamp_ntz>")
    age = F.col("as_of") - F.col("max_loaded_at")
    status = (
        F.when(age <= F.lit(warn_after), "pass")
        .when(age <= F.lit(error_after), "warn")
        .otherwise("error")
    )
    return (
        df.agg(
            F.max(F.col(column).cast("date"))
            .cast("timestamp_ntz")
            .alias("max_loaded_at")
        )
        .select(F.explode(as_of).alias("as_of"), "max_loaded_at")
        .withColumn(
            "age_seconds",
            F.timestamp_diff("SECOND", F.col("max_loaded_at"), F.col("as_of")),
        )
        .withColumn("status", status)
    )
