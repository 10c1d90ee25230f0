"""Look up corpus-wide counts for the n-grams in each block of documents.

The full n-gram count table is too large to broadcast, and joining one row per occurrence is too expensive.
Instead, documents are stored as blocks of dictionary-encoded words, which request their n-gram counts
through ``count_exchange``. There are as many shards as blocks, so each task holds about one block of data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, from_binary_array
from tallyhouse.llm.count_exchange import (
    RESPONSE_SCHEMA,
    STAT_COLUMNS,
    REQUEST_SCHEMA,
    compute_count_responses,
    build_count_requests,
)
from tallyhouse.llm.tasks import ship_package, iter_text_slices, sanitize_text
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.scratch import TempParquet

# A task processes one block at a time, using about 200 bytes per token. A longer text produces an oversized block.
BLOCK_TOKENS = 2**19
# End-of-text sentinel, used as both a hash and a dictionary index.
END = 0
# Approximate maximum number of blocks whose requests are handled by one task.
COHORT_BLOCKS = 2**17

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Block:
    """Complete documents, with passthrough columns in ``rows`` and ``tokens`` as indices into the word ``hashes``.

    Words are split on ASCII whitespace, with ASCII letters lowercased. Each text is terminated by ``END``.
    """

    rows: pa.StructArray
    hashes: np.ndarray
    tokens: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The token offsets of each text, including its ``END`` sentinel."""
        return np.concatenate([[0], np.flatnonzero(self.tokens == END) + 1])


# Returns a block's uniformly distributed 64-bit keys, with duplicates, and a mask of counted vs. lookup-only keys.
KeyExtractor = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class WordBlocks(ExitStack):
    """Materializes a DataFrame's texts as blocks, passing its other columns through.

    Later stages read the materialized blocks, so retried tasks produce identical requests and responses.
    Temporary tables are deleted on exiting the ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, docs: DataFrame, block_tokens: int = BLOCK_TOKENS):
        super().__init__()
        self._spark = docs.sparkSession
        self._block_tokens = block_tokens
        ship_package(self._spark)
        rows = docs.select(
            F.struct(*docs.drop("text").columns).alias("row"),
            sanitize_text().alias("text"),
        )
        schema = f"rows array<{rows.schema['row'].dataType.simpleString()}>, hashes binary, tokens binary, size bigint"
        blocks = rows.mapInArrow(partial(_make_blocks, block_tokens), schema)
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        metrics = {"tokens": _sum_or_zero("size"), "blocks": F.count("*")}
        self._blocks = self.enter_context(
            TempParquet(blocks, "blocks", observe=metrics)
        )

    def count(self, keys: KeyExtractor, keys_per_token: int = 1) -> CorpusCounts:
        """Count key occurrences across all blocks.

        Keys are processed in passes over ascending key ranges, each with fewer keys than there are tokens. Only
        the compressed responses of each pass are kept, which bounds scratch space regardless of ``keys_per_token``.
        """
        num_passes = keys_per_token + 1
        blocks = self._blocks.rows
        metrics = self._blocks.observed
        shards = max(
            math.ceil(metrics["tokens"] / self._block_tokens),
            self._spark.sparkContext.defaultParallelism,
        )
        response_tables = []
        for start in range(0, num_passes * shards, shards):
            requests = blocks.mapInArrow(
                partial(_ask, keys, range(start, start + shards), num_passes * shards),
                REQUEST_SCHEMA,
            )
            responses = compute_count_responses(
                requests, cohorts=math.ceil(metrics["blocks"] / COHORT_BLOCKS)
            )
            by_block = responses.groupBy("block").applyInArrow(
                _merge_block_responses, RESPONSE_SCHEMA
            )
            with _shuffle_cleanup_enabled(self._spark):
                table = TempParquet(
                    by_block,
                    "counts",
                    observe={name: _sum_or_zero(name) for name in STAT_COLUMNS},
                )
            response_tables.append(self.enter_context(table))
        stats = {
            name: sum(table.observed[name] for table in response_tables)
            for name in STAT_COLUMNS
        }
        return CorpusCounts(
            blocks, union_all(table.rows for table in response_tables), **stats
        )


@dataclass(frozen=True)
class CorpusCounts:
    """Count responses for all blocks, with the number of distinct odd keys counted and their total occurrences."""

    blocks: DataFrame
    answers: DataFrame
    odd_keys: int
    odd_total: int

    def apply(
        self, func: Callable[[Block, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Build output columns by applying ``func`` to each block and the corpus counts of its sorted distinct keys."""

        def process_block(blocks: pa.Table, answers: pa.Table) -> pa.Table:
            counts = [
                _decompress(compressed.as_py())
                for compressed in answers.sort_by("shard")["counts"]
            ]
            return pa.table(
                func(
                    _read_block(blocks, 0),
                    np.concatenate([np.zeros(0, np.int64), *counts]),
                )
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _sum_or_zero(name: str) -> Column:
    return F.zeroifnull(F.sum(name))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers, first splitting them into byte planes so small values form runs of zeros."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(data: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.input_stream(memoryview(data)[1:], "zstd").read(), np.uint8
    ).reshape(data[0], -1)
    return np.stack(planes, axis=1).view(f"<u{data[0]}").ravel().astype(np.int64)


def _make_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_chunks, hash_chunks = [], []

    def flush_block() -> pa.RecordBatch:
        hashes, tokens = _dictionary_encode_words(np.concatenate(hash_chunks))
        rows = pa.concat_arrays(row_chunks)
        row_chunks.clear()
        hash_chunks.clear()
        columns = {
            "hashes": [hashes.tobytes()],
            "tokens": [_compress(tokens)],
            "size": [len(tokens)],
        }
        return pa.record_batch({"rows": to_list_array(rows, [0, len(rows)]), **columns})

    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], block_tokens):
            words = texts.lower().words()
            hash_chunks.append(np.insert(words.hashes, words.offsets[1:], END))
            row_chunks.append(batch["row"][row_offset : row_offset + len(texts)])
            row_offset += len(texts)
            if sum(map(len, hash_chunks)) >= block_tokens:
                yield flush_block()
    if row_chunks:
        yield flush_block()


def _dictionary_encode_words(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and each token's index into them. Frequent words get low indices to compress well."""
    encoded = pa.array(word_hashes).dictionary_encode()
    hashes = encoded.dictionary.to_numpy()
    tokens = encoded.indices.to_numpy()
    order = np.lexsort([-np.bincount(tokens), hashes != END])
    return hashes[order], np.argsort(order)[tokens]


def _read_block(blocks: pa.RecordBatch | pa.Table, index: int) -> Block:
    hashes = np.frombuffer(blocks["hashes"][index].as_buffer(), np.uint64)
    return Block(
        blocks["rows"][index].values,
        hashes,
        _decompress(blocks["tokens"][index].as_py()),
    )


def _ask(
    keys_of: KeyExtractor,
    shards: range,
    all_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            yield build_count_requests(
                block_id, *keys_of(_read_block(batch, index)), shards, all_shards
            )


def _merge_block_responses(answers: pa.Table) -> pa.Table:
    """Merge one block's responses into a single compressed row, with counts in key order."""
    answers = answers.sort_by("shard")
    counts = _compress(from_binary_array(answers["counts"], np.int64)[0])
    stats = {name: [answers[name].to_numpy().sum()] for name in STAT_COLUMNS}
    return pa.table(
        {
            "shard": answers["shard"][:1],
            "block": answers["block"][:1],
            "counts": [counts],
            **stats,
        }
    )
