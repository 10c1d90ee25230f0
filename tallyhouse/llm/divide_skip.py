"""DivideSkip T-occurrence search (Li, Lu and Lu, 2008): find records that appear in at least T sorted lists.

A record in T posting lists appears in at least T - L of them once the L longest are excluded. Only the
short lists are therefore merged, using a heap that skips records that cannot reach this threshold. Each
candidate is then looked up in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

# The paper's coefficient for the cost of a probe relative to a heap step. Probes are vectorised, so they are cheap.
PROBE_COST = 0.001

_PROBE_BATCH_SIZE = 2**15


def merge_skip(
    records: list[int], offsets: list[int], min_count: int
) -> dict[int, int]:
    """Return occurrence counts for the records in at least ``min_count`` of the non-empty sorted lists."""
    heap = [
        (records[pos], pos, end) for pos, end in zip(offsets, offsets[1:], strict=False)
    ]
    heapify(heap)
    counts = {}
    while len(heap) >= min_count:
        record, popped = heap[0][0], []
        while heap and heap[0][0] == record:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            counts[record] = len(popped)
            next_record = record + 1
        else:
            # Skip to the new heap minimum: smaller records occur only in the popped lists, too few to qualify.
            while len(popped) < min_count - 1:
                popped.append(heappop(heap))
            next_record = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(records, next_record, pos, end)) < end:
                heappush(heap, (records[pos], pos, end))
    return counts


class InvertedLists:
    """Inverted index from term ids to sorted record ids, packed into one array of ``term << 32 | record``."""

    def __init__(self, terms: np.ndarray, records: np.ndarray):
        self._postings = np.sort(terms.astype(np.int64) << 32 | records)

    def search(
        self, terms: np.ndarray, first_record: int, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return each record ``first_record + i`` containing at least ``min_counts[i]`` of the distinct ``terms``."""
        start_keys = terms.astype(np.int64) << 32 | first_record
        starts = np.searchsorted(self._postings, start_keys)
        lengths = np.searchsorted(self._postings, start_keys + len(min_counts)) - starts
        by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
        threshold = int(min_counts.min(initial=len(terms) + 1))
        if len(by_length) < threshold:
            return np.zeros(0, np.int64)

        long_count = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(by_length, [len(by_length) - long_count])
        entries = self._postings[
            concat_ranges(starts[short_lists], lengths[short_lists])
        ] - np.repeat(start_keys[short_lists], lengths[short_lists])
        candidate_counts = merge_skip(
            entries.tolist(),
            lengths_to_offsets(lengths[short_lists]).tolist(),
            threshold - long_count,
        )

        records = np.fromiter(candidate_counts, np.int64)
        misses_left = (
            np.fromiter(candidate_counts.values(), np.int64)
            + long_count
            - min_counts[records]
        )
        while True:
            records = records[misses_left >= 0]
            misses_left = misses_left[misses_left >= 0]
            if not len(records) or not len(long_lists):
                return first_record + records
            probe_lists, long_lists = np.split(
                long_lists, [1 + _PROBE_BATCH_SIZE // len(records)]
            )
            probe_keys = start_keys[probe_lists, None] + records
            found_keys = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            misses_left -= np.count_nonzero(found_keys != probe_keys, axis=0)
