"""Build each document's set of word shingles, pruned to those that can affect a similarity join."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    dense_ranks,
    segment_sums,
)
from tallyhouse.llm.texts import combine_hashes
from tallyhouse.llm.word_blocks import Block, WordBlocks
from tallyhouse.operators.scratch import materialize


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an integer ratio so that comparisons at the threshold are exact."""

    def __init__(self, similarity: float):
        self.numerator, self.denominator = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )
        if not 0 < self.numerator <= self.denominator:
            raise ValueError("the threshold must be above 0 and at most 1")

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared shingles for sets of these sizes to meet the threshold."""
        return -(
            -self.numerator
            * (size + other_sizes)
            // (self.numerator + self.denominator)
        )

    def least_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set for each size, which is also their required overlap."""
        return -(-self.numerator * sizes // self.denominator)

    def links_equals(self, overlap: Column, size: Column) -> Column:
        """Return whether two sets of the same size meet the threshold with this overlap."""
        return (
            overlap * (self.numerator + self.denominator) >= 2 * size * self.numerator
        )


def content_hash() -> Column:
    """Hash the text to distinguish rows with the same id."""
    return F.xxhash64(F.col("text").cast("string")).alias("content")


def build_shared_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: JaccardThreshold, block_tokens: int
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``content``, ``place`` (a unique row id) and ``n_shingles``.

    ``shared`` lists the ``n_shared`` shingles that also occur in other rows, by ascending document frequency. It
    is empty if there are too few to meet the threshold. Rows with the same set size and ``shared`` list have the
    same 128-bit ``digest``, while a row with an empty list gets a unique digest.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    with WordBlocks(
        docs.select(F.col("doc_id").cast("bigint"), content_hash(), "text"),
        block_tokens,
    ) as blocks:
        sets_df = blocks.count(partial(_get_shingle_keys, shingle_words)).apply(
            partial(_filter_shared_shingles, shingle_words, threshold),
            "doc_id bigint, content bigint, n_shingles bigint, shared array<bigint>",
        )
        sets_df = sets_df.withColumns(
            {
                "place": F.monotonically_increasing_id(),
                "n_shared": F.size("shared").cast("bigint"),
            }
        )
        digest_parts = F.xxhash64("n_shingles", "shared"), F.expr(
            "IF(n_shared > 0, xxhash64(shared, n_shingles), place)"
        )
        return materialize(
            sets_df.withColumn("digest", F.struct(*digest_parts)), "sets"
        )


def _extract_shingles(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, and each text's set as (text index, shingle index) pairs."""
    offsets = block.offsets
    word_hashes = block.hashes[block.tokens]
    word_counts = np.diff(offsets) - 1
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    text_ids = segment_ids(lengths_to_offsets(shingle_counts))
    # Pad texts shorter than one shingle with their end-of-text marker.
    ends = offsets[1:][text_ids] - 1
    hashes = combine_hashes(
        *(word_hashes[np.minimum(starts + i, ends)] for i in range(shingle_words))
    )
    pairs = distinct(text_ids << 32 | dense_ranks(hashes))
    return distinct(hashes), pairs >> 32, pairs & 0xFFFFFFFF


def _get_shingle_keys(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_ids = _extract_shingles(block, shingle_words)
    return shingles[shingle_ids], np.ones(len(shingle_ids), bool)


def _filter_shared_shingles(
    shingle_words: int, threshold: JaccardThreshold, block: Block, holders: np.ndarray
) -> dict:
    shingles, text_ids, shingle_ids = _extract_shingles(block, shingle_words)
    sizes = np.bincount(text_ids, minlength=len(block.rows))
    is_shared = holders[shingle_ids] > 1
    shared_counts = segment_sums(is_shared, lengths_to_offsets(sizes))
    is_candidate = shared_counts >= threshold.least_partner(sizes)
    shared_indices = np.flatnonzero(is_shared & is_candidate[text_ids])
    # The stable sort breaks document frequency ties by hash, so the ordering is consistent across blocks.
    sorted_indices = shared_indices[
        np.lexsort([holders[shingle_ids[shared_indices]], text_ids[shared_indices]])
    ]
    shared = to_list_array(
        shingles[shingle_ids[sorted_indices]].view(np.int64),
        lengths_to_offsets(shared_counts * is_candidate),
    )
    return {name: block.rows.field(name) for name in ("doc_id", "content")} | {
        "n_shingles": sizes,
        "shared": shared,
    }
