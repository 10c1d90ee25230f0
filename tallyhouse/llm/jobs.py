"""Jobs that run each operator with its production settings on the tables in a folder.

The folder contains ``documents.parquet`` and, for some jobs, ``labels.parquet`` or ``benchmark.parquet``.
Large outputs such as token ids are reported as digests, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import stages
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import jaccard_components
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality_rules import flag_outliers
from tallyhouse.llm.sharding import plan_shards
from tallyhouse.llm.stages import in_fold, read_table
from tallyhouse.llm.token_store import read_token_store, write_token_store
from tallyhouse.operators.scratch import create_temp_folder

SHARDS = 24


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot.

    The ``law`` column records the sharding strategy: balancing by bytes. Adding a shard moves every shard
    boundary under this strategy, so ``grown_shard`` is always null.
    """
    plan = plan_shards(read_table(spark, folder, "documents"), shards)
    return plan.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality by a vote of labelled nearest neighbours, holding out a fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = stages.train_quality_classifier(spark, docs, folder).score(docs)
    return scored.select(
        "doc_id",
        in_fold(*stages.HELD_OUT_LABELS).alias("held_out"),
        "score",
        "predicted",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document statistics and flag outliers by language and source."""
    flagged = flag_outliers(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, with the count and digest of the matching items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out a seventh of it."""
    return score_documents(
        read_table(spark, folder, "documents"), held_out=in_fold(2, 7)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return stages.tokenize(spark, read_table(spark, folder, "documents"), folder).drop(
        "id_bytes"
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_components(read_table(spark, folder, "documents"), words, similarity)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store to the shared folder, then read it back to report each document's offset and checksum."""
    store = create_temp_folder(spark, "tokens")
    write_token_store(read_table(spark, folder, "documents"), store.path, end_id=0)
    return read_token_store(spark, store.path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(id_bytes) AS ids_crc32"
    )
