import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import plan_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, prose
from tests.support import final_plan, collect_sorted_rows

VARIABLE_LENGTH_DOCS = make_document_rows(
    prose(seed, 5 + seed * 7 % 90) for seed in range(300)
)


def assign_shards_sequentially(rows, n_shards):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    doc_stats = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    total_size = sum(size for _, size, _ in doc_stats)
    offset = 0
    shard_counts = Counter()
    for doc_id, size, checksum in sorted(
        doc_stats, key=lambda row: (row[0] is not None, *row)
    ):
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, checksum, shard, shard_counts[shard]
        offset += size
        shard_counts[shard] += 1


def test_assigns_shard_by_document_midpoint(documents):
    # Sizes are 10, 10, 20, 8 and 12 with a target shard size of 20, so the third starts exactly on a shard boundary.
    plan_df = plan_shards(
        documents(make_document_rows(["ab", "é", "x" * 12, None, "😀"])), 3
    )
    expected = [
        (0, 10, 0, 0),
        (1, 10, 0, 1),
        (2, 20, 1, 0),
        (3, 8, 2, 0),
        (4, 12, 2, 1),
    ]
    assert collect_sorted_rows(plan_df.drop("text_crc32")) == expected


@pytest.mark.parametrize("partitions", [1, 13])
def test_plan_matches_sequential_assignment_for_edge_case_rows(documents, partitions):
    rows = VARIABLE_LENGTH_DOCS + EDGE_CASE_ROWS
    assert Counter(
        collect_sorted_rows(plan_shards(documents(rows), 240, partitions))
    ) == Counter(assign_shards_sequentially(rows, 240))


def test_shards_stay_balanced_when_a_third_of_rows_are_duplicates(documents):
    plan_df = plan_shards(
        documents(
            VARIABLE_LENGTH_DOCS + make_document_rows([prose(0, 60)] * 150, first=300)
        ),
        7,
    )
    shard_sizes = [size for _, size in plan_df.groupBy("shard").sum("size").collect()]
    max_doc_size = plan_df.agg({"size": "max"}).first()[0]
    assert len(shard_sizes) == 7 and all(
        abs(size - sum(shard_sizes) / 7) <= max_doc_size for size in shard_sizes
    )
    assert not any(
        node in final_plan(plan_df)
        for node in ("SinglePartition", "Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize(("hot_id", "texts"), [(None, 900), (150, 900), (150, 1)])
def test_skewed_doc_id_is_spread_across_partitions(documents, hot_id, texts):
    rows = VARIABLE_LENGTH_DOCS + [
        (hot_id, prose(seed % texts, 8), "en", "web") for seed in range(900)
    ]
    assignments = (
        plan_shards(documents(rows), 7, partitions=6)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in assignments) == Counter(
        assign_shards_sequentially(rows, 7)
    )
    assert max(Counter(row.task for row in assignments).values()) < len(rows) / 4


def test_written_shards_match_plan_and_preserve_input_columns(
    spark, documents, tmp_path
):
    docs_df = documents(VARIABLE_LENGTH_DOCS + EDGE_CASE_ROWS[:-1])
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    plan_df = plan_shards(docs_df, 4)
    assert collect_sorted_rows(
        stored_df.select(plan_df.columns)
    ) == collect_sorted_rows(plan_df)
    input_columns = ["doc_id", "text", "lang", "row", "first", "id_range"]
    assert collect_sorted_rows(stored_df.select(input_columns)) == collect_sorted_rows(
        docs_df.select(input_columns)
    )


def test_handles_empty_input_and_rejects_zero_shards(documents):
    assert plan_shards(documents([]), 24).count() == 0
    with pytest.raises(ValueError):
        plan_shards(documents([]), 0)
