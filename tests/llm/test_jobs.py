"""Test the jobs on realistic documents, including task failures and invalid UTF-8."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.__main__ import JOBS, main
from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.stages import read_table
from tallyhouse.llm.token_counts import count_tokens
from tests.support import collect_sorted_rows


@pytest.fixture
def folder(data) -> str:
    return str(data / "sf0.001")


def test_token_digests_match_reference_tokenizer(spark, folder, library_ids):
    docs = collect_sorted_rows(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    encoded = [np.array(library_ids(text), "<u4").tobytes() for _, text in docs]
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, folder)) == [
        (
            doc_id,
            len(id_bytes) // 4,
            hashlib.sha256(id_bytes).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), id_bytes in zip(docs, encoded, strict=True)
    ]
    offsets = accumulate((len(id_bytes) // 4 + 1 for id_bytes in encoded), initial=0)
    assert collect_sorted_rows(jobs.packed_tokens(spark, folder)) == [
        (doc_id, offset, len(id_bytes) // 4 + 1, zlib.crc32(id_bytes + bytes(4)))
        for (doc_id, _), id_bytes, offset in zip(docs, encoded, offsets, strict=False)
    ]


def test_cli_writes_complete_output(spark, folder, tmp_path):
    main(["balanced_shards", folder, str(tmp_path / "plan")], spark)
    plan_df = spark.read.parquet(str(tmp_path / "plan"))
    assert plan_df.count() == read_table(spark, folder, "documents").count()
    assert collect_sorted_rows(
        plan_df.select("law", "shard", "grown_shard").distinct()
    ) == [("bytes", n, None) for n in range(24)]


@pytest.mark.parametrize(
    "name", ["language_model_scores", "near_duplicate_groups", "packed_tokens"]
)
def test_results_are_unchanged_after_task_retries(spark, folder, monkeypatch, name):
    expected = collect_sorted_rows(JOBS[name](spark, folder))
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        return original_map_in_arrow(df, run_then_fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)
    assert collect_sorted_rows(JOBS[name](spark, folder)) == expected


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark, library_ids):
    # The text is deliberately corrupted for the test.
    docs_df = spark.range(1).select(F.lit(b"caf\xc3 \xff").cast("string").alias("text"))
    assert round_trip(docs_df).select("decoded").first()[0] == "caf� �"
    assert count_tokens(docs_df).select("n_tokens").first()[0] == len(
        library_ids("caf� �")
    )
