"""Test that results are unaffected by extra columns of any name or type, or by a narrower id type."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import decode, encode, round_trip
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality_classifier import fit_quality_classifier
from tallyhouse.llm.quality_rules import keep_typical, text_statistics
from tallyhouse.llm.sharding import plan_shards, write_shards
from tallyhouse.llm.token_counts import count_tokens, get_insert_deltas
from tallyhouse.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document_rows, prose
from tests.support import collect_sorted_rows

ROWS = make_document_rows(
    [*(prose(seed, 70) for seed in range(8)), None, "All rights reserved."]
) + make_document_rows([prose(0, 70)])
MANIFEST_COLUMNS = ["size", "text_crc32", "shard", "slot"]
OTHER_COLUMNS = """
    score predicted n_words base_failed n_hit spans item_ids contaminated ids id_bytes decoded n_tokens tokenizer row
""".split()


def make_benchmark(docs):
    return docs.filter("doc_id = 3").selectExpr("doc_id AS item_id", "text")


def scored(docs, _):
    classifier = fit_quality_classifier(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    return classifier.score(docs).select("doc_id", "score", "predicted")


def written_shards(docs, path):
    write_shards(docs.drop(*OTHER_COLUMNS), path, 3)
    return docs.sparkSession.read.parquet(path).select(
        "doc_id", "size", "shard", "slot"
    )


def stored_tokens(docs, path):
    write_token_store(docs, path)
    return read_token_store(docs.sparkSession, path)


OPERATORS = {
    "plan_shards": lambda docs, _: plan_shards(docs, 3),
    "write_shards": written_shards,
    "quality_scores": scored,
    "licenses": lambda docs, _: scan_licenses(docs),
    "statistics": lambda docs, _: text_statistics(docs).select(
        "doc_id", "n_words", "base_failed"
    ),
    "keep_typical": lambda docs, _: keep_typical(docs).select("doc_id"),
    "token_counts": lambda docs, _: get_insert_deltas(count_tokens(docs)),
    "contamination": lambda docs, _: find_contamination(
        docs, make_benchmark(docs)
    ).select("doc_id", "n_words", "n_hit"),
    "decontaminate": lambda docs, _: decontaminate(docs, make_benchmark(docs)).select(
        "doc_id"
    ),
    "language_model": lambda docs, _: score_documents(docs, F.col("doc_id") == 2),
    "encode_and_decode": lambda docs, _: decode(encode(docs)).select(
        "doc_id", "ids", "decoded"
    ),
    "round_trip": lambda docs, _: round_trip(docs).select(
        "doc_id", "id_bytes", "decoded"
    ),
    "near_duplicates": lambda docs, _: drop_near_duplicates(docs).select("doc_id"),
    "token_store": stored_tokens,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_and_int_ids_do_not_affect_results(frame, tmp_path, name):
    baseline_df = frame(DOCUMENT_SCHEMA, ROWS)
    operator = OPERATORS[name]
    # Joins can produce duplicate column names, and Spark resolves names case-insensitively.
    duplicate_columns = [
        F.lit("extra").alias(variant)
        for column in MANIFEST_COLUMNS + OTHER_COLUMNS
        for variant in (column, column.upper())
    ]
    edge_case_df = baseline_df.withColumn("doc_id", F.col("doc_id").cast("int"))
    edge_case_df = edge_case_df.select(
        "*",
        *duplicate_columns,
        F.expr("map('a', 1)").alias("meta.data"),
        F.lit(0).alias("a `b` c")
    )
    assert collect_sorted_rows(
        operator(edge_case_df, str(tmp_path / "awkward"))
    ) == collect_sorted_rows(operator(baseline_df, str(tmp_path / "plain")))
