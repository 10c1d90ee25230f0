"""Pipeline stages that turn raw documents into training tokens, with their production settings.

Each stage takes the previous stage's output and the folder containing ``labels.parquet`` and
``benchmark.parquet``. Filter stages return the passing rows with all columns unchanged.
All stages accept null and duplicate ids, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from tallyhouse.llm.quality_rules import keep_typical
from tallyhouse.llm.tokenization import ID_TYPE

# Fold 0 of 5 is held out from training to evaluate the classifier.
HELD_OUT_LABELS = (0, 5)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the row is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityClassifier:
    """Train a classifier on the labelled documents, excluding the held-out fold."""
    return fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~in_fold(*HELD_OUT_LABELS))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts classified as low quality. Null and empty texts get the mean label; duplicates score the same."""
    return train_quality_classifier(spark, docs, folder).keep_good(docs)


def drop_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language and source.

    Duplicates get the same result.
    """
    return keep_typical(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Identical rows are reduced to one. Texts without words are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap. Texts without words are kept; duplicates get the same result."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text as BPE token ids in ``id_bytes``, with digests of the ids and the decoded text.

    Null text is treated as empty.
    """
    return round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        F.expr(f"length(id_bytes) DIV {ID_TYPE.itemsize} AS n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "id_bytes",
    )
