"""Suggest a top-level category for a package from its text."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.topics import LEVEL_SEPARATOR
from tallyhouse.operators.scratch import TempParquet

WORD_BUCKETS = 2**17
SMOOTHING = 0.1


def suggest_categories(
    crates: DataFrame,
    crate_categories: DataFrame,
    categories: DataFrame,
    cutoff: dt.date,
) -> DataFrame:
    """Predict a ``suggested`` category for each package outside the training set, flagging those already ``labelled``.

    Naive Bayes is trained on the full name, description and readme of categorized packages created
    before ``cutoff``. Term frequencies are binary, so a very long readme cannot dominate the
    training data. Model size depends only on the number of top-level categories.
    """
    top_levels = categories.select(
        F.col("id").alias("category_id"),
        F.substring_index("category", LEVEL_SEPARATOR, 1).alias("top_level"),
    )
    is_before_cutoff = F.coalesce(
        F.col("created_at").cast("date") < cutoff, F.lit(False)
    )
    labels = TempParquet(
        crate_categories.join(top_levels, "category_id")
        .select("crate_id", "top_level")
        .distinct()
        .join(
            crates.select(
                F.col("id").alias("crate_id"), is_before_cutoff.alias("trains")
            ),
            "crate_id",
        ),
        "labels",
        observe={"names": F.collect_set(F.when(F.col("trains"), F.col("top_level")))},
    )
    class_names = F.lit(sorted(labels.observed["names"])).cast("array<string>")
    features_df = _build_word_vectors(crates)
    train_flags = labels.rows.groupBy("crate_id").agg(
        F.bool_or("trains").alias("trains")
    )
    inference_df = features_df.join(train_flags, "crate_id", "left").filter(
        "trains IS NOT TRUE"
    )
    if labels.observed["names"]:
        train_df = features_df.join(labels.rows.filter("trains"), "crate_id")
        train_df = train_df.withColumn(
            "label", F.array_position(class_names, F.col("top_level")) - 1
        )
        predictions = (
            NaiveBayes(smoothing=SMOOTHING).fit(train_df).transform(inference_df)
        )
    else:
        predictions = inference_df.filter("false").withColumn("prediction", F.lit(0))
    suggested = F.get(class_names, F.col("prediction").cast("int"))
    return predictions.select(
        "crate_id",
        F.col("trains").isNotNull().alias("labelled"),
        suggested.alias("suggested"),
    )


def _build_word_vectors(crates: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "name", "description", "readme"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        crates.select(F.col("id").alias("crate_id"), words.alias("words"))
    ).drop("words")
