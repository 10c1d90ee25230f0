"""Cluster packages by their day-of-week download patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.marts.tallies import aggregate_by_crate
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.scratch import TempParquet

WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
RESTARTS = 4


def cluster_weekly_patterns(
    downloads: DataFrame,
    versions: DataFrame,
    start_date: dt.date,
    weeks: int = 12,
    num_clusters: int = 4,
    min_downloads: int = 500,
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of each package with at least ``min_downloads``.

    Packages are profiled by their share of downloads on each day of the week, which distinguishes office,
    hobby and automated use. The lowest-cost model of several k-means runs is used.
    """
    period_downloads = downloads.filter(
        F.col("date").between(start_date, start_date + dt.timedelta(7 * weeks - 1))
    )
    weekday_shares = (
        F.try_divide(
            sum_or_zero("downloads", F.col("weekday") == index), F.sum("downloads")
        ).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    profiles = TempParquet(
        aggregate_by_crate(period_downloads, versions, weekday=F.weekday("date"))
        .groupBy("crate_id")
        .agg(F.sum("downloads").alias("downloads"), *weekday_shares)
        .filter(F.col("downloads") >= min_downloads),
        "profiles",
        observe={"varied": F.min(F.array(*WEEKDAYS)) != F.max(F.array(*WEEKDAYS))},
    )
    clustered = profiles.rows.withColumn("cluster", F.lit(0))
    if profiles.observed["varied"]:
        clustered = _fit_best_clustering(
            profiles.rows.withColumn("features", array_to_vector(F.array(*WEEKDAYS))),
            num_clusters,
        )
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in WEEKDAYS)
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "crate_id",
        "downloads",
        (F.col("saturday") + F.col("sunday")).alias("weekend_share"),
        F.col("cluster").cast("bigint"),
        F.sqrt(
            sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in WEEKDAYS)
        ).alias("distance"),
    )


def _fit_best_clustering(features_df: DataFrame, num_clusters: int) -> DataFrame:
    estimators = [
        KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster")
        for seed in range(RESTARTS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    return min(models.values(), key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
