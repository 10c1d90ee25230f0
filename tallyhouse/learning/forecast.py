"""Forecast each package's daily downloads a week ahead."""

from __future__ import annotations

import datetime as dt
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.learning.regression import fit_least_squares
from tallyhouse.marts.tallies import aggregate_by_crate
from tallyhouse.operators.frames import repartition_by
from tallyhouse.operators.scratch import TempParquet, materialize

HORIZON_DAYS = 7
LOOKBACK_DAYS = 28
REWEIGHTING_ITERATIONS = 2

_FEATURES = ["weekday_median", "weekday_mean", "week_median", "week_mean", "month_mean"]


def forecast_crate_downloads(
    downloads: DataFrame,
    versions: DataFrame,
    first_day: Column | dt.date,
    last_training_day: dt.date,
) -> DataFrame:
    """Return seven days of ``actual``, ``baseline`` and ``predicted`` downloads for each package seen in training.

    A global linear model combines recent and same-weekday download statistics on a log scale. It is trained
    on rolling forecast origins: every training day with a four-week lookback and a one-week horizon.
    ``baseline`` is the package's daily mean since ``first_day``. Holdout days are used only for ``actual``.
    """
    day_count = F.datediff(F.lit(last_training_day), F.lit(first_day)) + 1
    training_days = (
        downloads.sparkSession.range(1)
        .select(F.greatest(day_count, F.lit(1)))
        .first()[0]
    )
    num_days = HORIZON_DAYS + max(training_days, LOOKBACK_DAYS)
    series = materialize(
        _build_daily_series(downloads, versions, last_training_day, num_days), "series"
    )
    backtests = _build_examples(
        repartition_by(series, "crate_id"),
        range(2 * HORIZON_DAYS, num_days - LOOKBACK_DAYS + 1),
    )
    log_prediction = _fit_forecast_model(backtests.filter("month_mean > 0"))
    return _build_examples(series, range(HORIZON_DAYS, HORIZON_DAYS + 1)).select(
        "crate_id",
        F.date_add(F.lit(last_training_day), F.col("ahead")).alias("date"),
        "actual",
        (F.col("training_downloads") / training_days).alias("baseline"),
        F.expm1(F.greatest(log_prediction, F.lit(0.0))).alias("predicted"),
    )


def _build_daily_series(
    downloads: DataFrame, versions: DataFrame, last_training_day: dt.date, num_days: int
) -> DataFrame:
    """Build a ``daily`` array of ``num_days`` download counts per package, indexed back from the last forecast day."""
    last_day = last_training_day + dt.timedelta(HORIZON_DAYS)
    age = F.col("age")
    return (
        aggregate_by_crate(
            downloads.filter(F.col("date") <= last_day),
            versions,
            age=F.datediff(F.lit(last_day), "date"),
        )
        .groupBy("crate_id")
        .agg(
            F.bool_or(age >= HORIZON_DAYS).alias("trains"),
            sum_or_zero("downloads", age >= HORIZON_DAYS).alias("training_downloads"),
            F.map_from_entries(F.collect_list(F.struct(age, "downloads"))).alias(
                "daily"
            ),
        )
        .filter("trains")
        .withColumn(
            "daily",
            F.expr(
                f"transform(sequence(0, {num_days - 1}), age -> coalesce(daily[age], 0))"
            ),
        )
        .withColumn("levels", F.expr("transform(daily, downloads -> log1p(downloads))"))
    )


def _build_examples(series: DataFrame, origin_offsets: range) -> DataFrame:
    """Build one row per package, forecast origin and horizon step, with features from data up to the origin."""

    def array_mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), operator.add) / F.size(values)

    lookback = F.col("past")
    last_week = F.slice("past", 1, 7)
    weekday_lags = {
        f"level_{lag}": F.get(lookback, lag - F.col("ahead"))
        for lag in range(7, LOOKBACK_DAYS + 1, 7)
    }
    lag_cols = [F.col(name) for name in weekday_lags]
    trimmed_mean = (sum(lag_cols) - F.greatest(*lag_cols) - F.least(*lag_cols)) / (
        len(lag_cols) - 2
    )
    return (
        series.withColumn(
            "origin", F.explode(F.lit(list(origin_offsets)).cast("array<int>"))
        )
        .withColumn("past", F.slice("levels", F.col("origin") + 1, LOOKBACK_DAYS))
        .withColumns(
            {
                "week_median": F.sort_array(last_week)[3],
                "week_mean": array_mean(last_week),
                "month_mean": array_mean(lookback),
            }
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
        .withColumns({**weekday_lags, "actual": F.expr("daily[origin - ahead]")})
        .withColumns(
            {
                "weekday_median": trimmed_mean,
                "weekday_mean": sum(lag_cols) / len(lag_cols),
            }
        )
    )


def _fit_forecast_model(examples: DataFrame) -> Column:
    """Fit the model and return its log-scale prediction, or the weekday median if there is no training data.

    Iteratively reweighted least squares approximates a least absolute error fit, so download
    spikes do not bias the forecast upward.
    """
    label = F.col("label")
    prediction = F.col("weekday_median")
    with TempParquet(
        examples.select(*_FEATURES, F.log1p("actual").alias("label")), "backtests"
    ) as backtests:
        for _ in range(REWEIGHTING_ITERATIONS):
            fitted = fit_least_squares(
                backtests.rows,
                _FEATURES,
                label,
                weight=1 / (F.abs(label - prediction) + 0.1),
            )
            if fitted is None:
                break
            prediction = fitted
    return prediction
