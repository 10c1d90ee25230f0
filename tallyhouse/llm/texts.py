"""Split batches of texts into words, and compute 64-bit hashes of words and n-grams.

Words are compared by hash. The collision probability for two distinct words is 2 ** -64.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    find_true_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Byte ranges and hashes of the words in a batch of texts, with ``offsets`` delimiting each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes."""

    data: bytes
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def translated(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, mapped through the translation table if one is given."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a byte class."""
        return segment_sums(self.translated(class_table).view(bool), self.offsets)

    def words(self, class_table: bytes = NOT_SPACE) -> Words:
        """Split the texts into words, defined as maximal runs of bytes in a byte class."""
        starts, ends = find_true_runs(
            self.translated(class_table).view(bool), self.offsets
        )
        return Words(
            starts,
            ends,
            self.hash_spans(starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range in full, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_spans = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = mix64(
            uint64_view[starts[span_ids] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            combine_hashes(tail_hashes, chunk_offsets),
            lengths_to_offsets(tail_chunk_counts),
        )
        return combine_hashes(hashes, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hashes element-wise with other arrays of 64-bit integers, in order."""
    for values in others:
        hashes = hashes * _GOLDEN + values.view(np.uint64)
    return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position, ignoring text boundaries."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    return combine_hashes(*(hashes[i : i + num_ngrams] for i in range(width)))
