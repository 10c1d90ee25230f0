"""Score new releases by how likely they are to be yanked."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import semver
from tallyhouse.functions.numbers import weighted_sum
from tallyhouse.operators.scratch import TempParquet
from tallyhouse.operators.skew import skew_join

# Pseudocounts of yanked and non-yanked releases, which smooth the estimates for short release histories.
PRIOR_YANKED, PRIOR_KEPT = 0.25, 3.0
# Uploads below this many bytes tend to be placeholders or mistakes.
SMALL_UPLOAD_BYTES = 2048


def predict_yank_risk(versions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the predicted ``risk`` and actual ``yanked`` flag of each release published on or after ``cutoff``.

    A logistic regression is trained on the earlier releases. It uses only features known at publication:
    the release's own metadata and the release history of its package and publisher before the cutoff.
    """
    label_counts = {
        "known": F.count("label"),
        "yanked": F.count_if(F.col("label") == 1),
    }
    examples = TempParquet(
        _build_examples(versions, cutoff), "releases", observe=label_counts
    )
    num_labelled = examples.observed["known"]
    num_yanked = examples.observed["yanked"]
    feature_cols = examples.rows.drop("version_id", "yanked", "label").columns
    risk = F.lit(
        (num_yanked + PRIOR_YANKED) / (num_labelled + PRIOR_YANKED + PRIOR_KEPT)
    )
    if 0 < num_yanked < num_labelled:
        features_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples.rows)
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            features_df.filter("label IS NOT NULL")
        )
        risk = 1 / (
            1
            + F.exp(
                -weighted_sum(
                    feature_cols, model.coefficients.toArray(), model.intercept
                )
            )
        )
    return examples.rows.filter("label IS NULL").select(
        "version_id", "yanked", risk.alias("risk")
    )


def _build_examples(versions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build numeric features per release. ``label`` is null on and after the cutoff to prevent label leakage."""
    day = F.col("created_at").cast("date")
    log_size = F.log1p("crate_size")
    metadata_features = {
        "prerelease": semver.prerelease_tag(F.col("num_no_build")) != "",
        "no_license": F.coalesce(F.trim("license"), F.lit("")) == "",
        "no_repository": F.isnull("repository"),
        "native": F.isnotnull("links"),
        "smallness": F.greatest(
            F.log1p(F.lit(SMALL_UPLOAD_BYTES)) - log_size, F.lit(0.0)
        ),
    }
    releases = versions.select(
        F.col("id").alias("version_id"),
        "crate_id",
        "published_by",
        "yanked",
        day.alias("day"),
        log_size.alias("size"),
        F.when(day < cutoff, F.col("yanked").cast("double")).alias("label"),
        *(
            feature.cast("double").alias(name)
            for name, feature in metadata_features.items()
        ),
    )
    examples = releases
    for prefix, key in (("crate", "crate_id"), ("publisher", "published_by")):
        examples = skew_join(
            examples,
            _compute_prior_release_stats(releases, key, prefix),
            [key, "day"],
            "left",
        )

    def log_odds(prefix: str) -> Column:
        num_yanked = F.zeroifnull(f"{prefix}_yanked")
        num_labelled = F.zeroifnull(f"{prefix}_known")
        return F.log(
            (num_yanked + PRIOR_YANKED) / (num_labelled - num_yanked + PRIOR_KEPT)
        ).alias(f"{prefix}_odds")

    return examples.select(
        "version_id",
        "yanked",
        "label",
        *metadata_features,
        log_odds("crate"),
        log_odds("publisher"),
        F.greatest(F.col("crate_mean_size") - F.col("size"), F.lit(0.0)).alias(
            "shrinkage"
        ),
    )


def _compute_prior_release_stats(
    releases: DataFrame, key: str, prefix: str
) -> DataFrame:
    """For each key and day, compute the labelled count, yanked count and mean size of releases on earlier days."""
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior_days(daily_agg: Column) -> Column:
        return F.sum(daily_agg).over(prior_days_window)

    return releases.groupBy(key, "day").agg(
        sum_prior_days(F.count("label")).alias(f"{prefix}_known"),
        sum_prior_days(F.sum("label")).alias(f"{prefix}_yanked"),
        F.try_divide(
            sum_prior_days(F.sum("size")), sum_prior_days(F.count("size"))
        ).alias(f"{prefix}_mean_size"),
    )
