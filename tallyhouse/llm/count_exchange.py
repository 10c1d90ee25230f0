"""Aggregate counts of 64-bit keys across blocks, and return to each block the totals for its keys.

Each block pre-aggregates its counts and range-partitions the distinct keys into shards. A shard sums the counts
it receives and responds in each request's key order, so responses can omit the keys. Each message is a single
row with its keys and counts packed into binary columns, which avoids the overhead of one Spark row per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    as_binaries,
    distinct,
    equal_run_offsets,
    from_binary_array,
    lengths_to_offsets,
    dense_ranks,
)

REQUEST_SCHEMA = "shard bigint, block bigint, keys binary, counts binary"
# Senders flag keys by making them odd. Responses also carry the number of flagged keys and their total count.
STAT_COLUMNS = ("odd_keys", "odd_total")
RESPONSE_SCHEMA = (
    "shard bigint, block bigint, counts binary, odd_keys bigint, odd_total bigint"
)


def build_count_requests(
    block_id: int,
    keys: np.ndarray,
    count_mask: np.ndarray,
    shards: range,
    num_shards: int,
) -> pa.RecordBatch:
    """Build a block's requests to ``shards``. Keys where ``count_mask`` is false are looked up but not counted."""
    shard_width = -(-(2**64) // num_shards)
    in_range = np.flatnonzero(
        (keys >= shards.start * shard_width) & (keys < shards.stop * shard_width)
    )
    keys = keys[in_range]
    count_mask = count_mask[in_range]
    order = np.argsort(keys)
    keys, count_mask = keys[order], count_mask[order]
    run_offsets = equal_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.diff(lengths_to_offsets(count_mask)[run_offsets])
    shard_ids = (keys // shard_width).view(np.int64)
    offsets = equal_run_offsets(shard_ids)
    routing_cols = {
        "shard": shard_ids[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block_id),
    }
    return pa.record_batch(
        {
            **routing_cols,
            "keys": as_binaries(keys, offsets),
            "counts": as_binaries(counts, offsets),
        }
    )


def compute_count_responses(messages: DataFrame, cohorts: int = 1) -> DataFrame:
    """Return one ``RESPONSE_SCHEMA`` row for each request in ``messages``.

    A hot key present in every block reaches its shard once per block. If that would overload a task, set
    ``cohorts`` to aggregate in two stages: blocks are hash-partitioned into cohorts, and each cohort combines
    its requests into one per shard and fans the response back out to its blocks.
    """
    if cohorts <= 1:
        return messages.groupBy("shard").applyInArrow(
            _process_shard_requests, RESPONSE_SCHEMA
        )

    def group_by_cohort() -> GroupedData:
        realiased_df = messages.toDF(*messages.columns)
        return realiased_df.withColumn(
            "cohort", F.pmod(F.xxhash64("block"), cohorts)
        ).groupBy("shard", "cohort")

    totals = compute_count_responses(
        group_by_cohort().applyInArrow(_combine_requests, REQUEST_SCHEMA)
    )
    return (
        group_by_cohort()
        .cogroup(totals.groupBy("shard", "block"))
        .applyInArrow(_fan_out_responses, RESPONSE_SCHEMA)
    )


def _sum_counts_by_key(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their total counts, and each requested key's index into those arrays."""
    keys = from_binary_array(messages["keys"], np.uint64)[0]
    counts = from_binary_array(messages["counts"], np.int64)[0]
    key_indices = dense_ranks(keys)
    return (
        distinct(keys),
        np.bincount(key_indices, counts).astype(np.int64),
        key_indices,
    )


def _build_responses(
    messages: pa.Table, counts: np.ndarray, stats: list[int]
) -> pa.Table:
    packed_counts = as_binaries(
        counts, from_binary_array(messages["keys"], np.uint64)[1]
    ).cast(pa.binary())
    first_row_stats = {
        name: (np.arange(len(messages)) == 0) * value
        for name, value in zip(STAT_COLUMNS, stats, strict=True)
    }
    return pa.table(
        {
            "shard": messages["shard"],
            "block": messages["block"],
            "counts": packed_counts,
            **first_row_stats,
        }
    )


def _process_shard_requests(messages: pa.Table) -> pa.Table:
    keys, totals, key_indices = _sum_counts_by_key(messages)
    odd_key_totals = totals[keys % 2 == 1]
    return _build_responses(
        messages,
        totals[key_indices],
        [np.count_nonzero(odd_key_totals), odd_key_totals.sum()],
    )


def _combine_requests(messages: pa.Table) -> pa.Table:
    keys, totals, _ = _sum_counts_by_key(messages)
    routing_cols = {"shard": messages["shard"][:1], "block": messages["cohort"][:1]}
    return pa.table(
        {**routing_cols, "keys": [keys.tobytes()], "counts": [totals.tobytes()]}
    )


def _fan_out_responses(messages: pa.Table, pooled: pa.Table) -> pa.Table:
    totals = from_binary_array(pooled["counts"], np.int64)[0]
    key_indices = dense_ranks(from_binary_array(messages["keys"], np.uint64)[0])
    return _build_responses(
        messages,
        totals[key_indices],
        [pooled[name][0].as_py() for name in STAT_COLUMNS],
    )
