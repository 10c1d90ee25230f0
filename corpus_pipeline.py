"""Training corpus pipeline: quality-filter, deduplicate, decontaminate and tokenize raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages
from tallyhouse.operators.scratch import TempParquet

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("quality_rules", stages.drop_outliers),
    ("ngram_jaccard_join", stages.drop_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized output.

    Each stage writes Parquet to shared storage for the next stage to read, so losing an executor only
    reruns tasks of the current stage. Intermediate output is deleted once the next stage completes.
    """
    docs = stages.read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = TempParquet(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
