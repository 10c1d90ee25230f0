"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each window of words is selected as a fingerprint. The selection
depends only on the window, so a document and a benchmark item that share a window also share a
fingerprint. The two sides are joined on fingerprint, and each hit is extended word by word in both
directions. Hits at least one window long are matches: no shared window is missed, and nothing shorter counts.

A small benchmark's fingerprints are broadcast, so the corpus is scanned without a shuffle. A benchmark whose
measured size exceeds the broadcast threshold is winnowed on the executors and joined to the document
fingerprints, giving each document a set of candidate excerpts to match against.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    as_binaries,
    to_list_array,
    bounded_slices,
    distinct,
    from_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_true_runs,
)
from tallyhouse.llm.tasks import (
    apply_text_udf,
    iter_text_slices,
    unique_column_name,
    sanitize_text,
)
from tallyhouse.llm.texts import Texts, Words, byte_class, combine_hashes, ngram_hashes
from tallyhouse.operators.scratch import materialize

WINDOW = 13
MIN_HIT_PERCENT = 5
# Broadcast threshold for the benchmark text. Its index is about three times as large.
PART_BYTES = 16 * 2**20

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HIT_BATCH_SIZE = 2**18
_SPAN_FIELDS = ("start", "stop", "start_byte", "stop_byte")
_MATCH_SCHEMA = f"n_words bigint, spans array<struct<{' bigint, '.join(_SPAN_FIELDS)} bigint>>, item_ids array<string>"


def gram_width(window: int) -> int:
    """Return a k-gram size long enough to make chance hits rare, yet short enough for adjacent windows to share."""
    return window // 2 + 1


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each window's minimum-hash k-gram (rightmost on ties), once per position."""
    width = gram_width(window)
    gram_hashes = ngram_hashes(words.hashes, width)
    num_windows = max(len(words.hashes) - window + 1, 0)
    min_hashes = gram_hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int32)
    for step in range(1, window - width + 1):
        shifted_hashes = gram_hashes[step : step + num_windows]
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int32(step)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    starts = words.window_starts(window)
    is_fingerprint = np.zeros(len(gram_hashes), bool)
    is_fingerprint[starts + min_offsets[starts]] = True
    return np.flatnonzero(is_fingerprint), gram_hashes[is_fingerprint]


def _get_context_words(
    words: Words, positions: np.ndarray, window: int, fill_value: int
) -> np.ndarray:
    """Return the word hashes of all windows containing each k-gram, padded with ``fill_value`` outside its text."""
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    word_indices = positions[:, None] + np.arange(gram_width(window) - window, window)
    in_bounds = (word_indices >= words.offsets[text_indices, None]) & (
        word_indices < words.offsets[text_indices + 1, None]
    )
    return np.where(
        in_bounds, words.hashes.take(word_indices, mode="clip"), np.uint64(fill_value)
    )


class BenchmarkIndex:
    """Index of benchmark items, holding their words and their hash-sorted fingerprints per window length."""

    def __init__(self, items: pa.Table, window: int):
        data, offsets = from_binary_array(items["text"], np.uint8)
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words = Texts(data.tobytes(), offsets).lower().words(_WORD_BYTES)
        self.fingerprints = {}
        word_to_item = segment_ids(words.offsets)
        item_windows = np.minimum(words.counts, window)
        for length in distinct(item_windows[item_windows > 0]).tolist():
            positions, hashes = winnow(words, length)
            selected = np.flatnonzero(item_windows[word_to_item[positions]] == length)
            # Deduplicate identical contexts within an item, since they all produce the same matches.
            context_hashes = combine_hashes(
                *_get_context_words(words, positions[selected], length, 0).T,
                word_to_item[positions[selected]],
            )
            selected = selected[np.unique(context_hashes, return_index=True)[1]]
            selected = selected[np.argsort(hashes[selected])]
            self.fingerprints[length] = positions[selected], hashes[selected]

    def match(self, texts: Texts) -> dict:
        """Match each text against the index and return the ``_MATCH_SCHEMA`` fields."""
        words = texts.lower().words(_WORD_BYTES)
        is_hit = np.zeros(len(words.hashes), bool)
        text_item_pairs = np.zeros(0, np.int64)
        for starts, lengths, item_indices in self._shared_spans(words):
            is_hit[concat_ranges(starts, lengths)] = True
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            text_item_pairs = distinct(
                np.concatenate([text_item_pairs, text_indices << 32 | item_indices])
            )
        starts, stops = find_true_runs(is_hit, words.offsets)
        offsets = np.searchsorted(starts, words.offsets)
        first_word = words.offsets[segment_ids(offsets)]
        first_byte = texts.offsets[segment_ids(offsets)]
        byte_bounds = (
            words.starts[starts] - first_byte,
            words.ends[stops - 1] - first_byte,
        )
        spans = pa.StructArray.from_arrays(
            [starts - first_word, stops - first_word, *byte_bounds], _SPAN_FIELDS
        )
        item_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(texts) + 1))
        item_ids = to_list_array(
            self.item_ids.take(text_item_pairs & 0xFFFFFFFF), item_offsets
        )
        return {
            "n_words": words.counts,
            "spans": to_list_array(spans, offsets),
            "item_ids": item_ids,
        }

    def _shared_spans(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join on fingerprint, extend the hits, and yield the start, length and item of those covering a window."""
        for window, (item_positions, item_hashes) in self.fingerprints.items():
            positions, hashes = winnow(words, window)
            first_match = np.searchsorted(item_hashes, hashes)
            has_match = item_hashes.take(first_match, mode="clip") == hashes
            positions = positions[has_match]
            first_match = first_match[has_match]
            match_counts = (
                np.searchsorted(item_hashes, hashes[has_match], "right") - first_match
            )
            max_extension = window - gram_width(window)
            for start, stop in bounded_slices(
                lengths_to_offsets(match_counts), _HIT_BATCH_SIZE // window
            ):
                doc_hits = np.repeat(positions[start:stop], match_counts[start:stop])
                item_hits = item_positions[
                    concat_ranges(first_match[start:stop], match_counts[start:stop])
                ]
                is_equal = _get_context_words(
                    words, doc_hits, window, 0
                ) == _get_context_words(self.words, item_hits, window, 1)
                left_lengths = np.logical_and.accumulate(
                    is_equal[:, :max_extension][:, ::-1], axis=1
                ).sum(axis=1)
                lengths = left_lengths + np.logical_and.accumulate(
                    is_equal[:, max_extension:], axis=1
                ).sum(axis=1)
                covers_window = lengths >= window
                item_indices = (
                    np.searchsorted(
                        self.words.offsets, item_hits[covers_window], "right"
                    )
                    - 1
                )
                yield (doc_hits - left_lengths)[covers_window], lengths[
                    covers_window
                ], item_indices


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its full text and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    A window is any ``window`` consecutive words of an item, or the entire item if it is shorter. A document
    word is a hit if it falls within a matching window. These columns are added or replaced:

    - ``n_words`` and ``n_hit``.
    - ``spans``: the runs of hit words, as zero-based, half-open ranges of words (``start``, ``stop``) and
      UTF-8 bytes (``start_byte``, ``stop_byte``).
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.
    - ``contaminated``: whether there are hits and they cover at least ``min_hit_percent`` of the words.

    Null texts on either side have no words. Items with a null id produce hits but are not listed. Duplicate
    documents each get the same result, and duplicate items count once. An empty benchmark matches nothing.
    """
    if min(window, part_bytes) < 1:
        raise ValueError("the window and the size of a part must be positive")
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "spans", "item_ids", "contaminated")
    match_col = unique_column_name(docs, "found")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).where("text != ''")
    item_bytes = F.octet_length("text").cast("bigint") + F.zeroifnull(
        F.octet_length("item_id")
    )
    if items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0] <= part_bytes:
        index = spark.sparkContext.broadcast(BenchmarkIndex(items.toArrow(), window))
        matched = docs.withColumn(
            match_col,
            apply_text_udf(
                spark, lambda texts: index.value.match(texts), _MATCH_SCHEMA
            ),
        )
    else:
        key_col = unique_column_name(docs, "key")
        excerpts_col = unique_column_name(docs, "excerpts")
        matched = docs.join(
            _find_candidate_excerpts(docs, items, window).toDF(key_col, excerpts_col),
            _row_key() == F.col(key_col),
            "left",
        )
        matched = matched.withColumn(
            match_col, _match_excerpts(excerpts_col, window)
        ).drop(key_col, excerpts_col)

    spans = F.col(match_col)["spans"]
    item_ids = F.col(match_col)["item_ids"]
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    distinct_item_ids = F.sort_array(F.array_distinct(F.array_compact(item_ids)))
    return (
        matched.withColumns(
            {
                "n_words": F.col(match_col)["n_words"],
                "spans": spans,
                "item_ids": distinct_item_ids,
            }
        )
        .drop(match_col)
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the input columns unchanged."""
    annotated = find_contamination(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, **options
    )
    return annotated.where("NOT contaminated").select("row.*")


def _row_key() -> Column:
    """Return the document join key. Collisions only merge candidate excerpts and do not affect the result."""
    return F.xxhash64("doc_id", "text")


def _find_candidate_excerpts(
    docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return the ``key`` of each document with matching fingerprints, and the item ``excerpts`` around them.

    Both sides of the join read directly from a shuffle, so AQE can split partitions skewed by a hot fingerprint.
    """
    spark = docs.sparkSession
    schema = "prints array<struct<fingerprint bigint, length bigint, text binary>>"
    extracted = apply_text_udf(
        spark, lambda texts: _extract_excerpts(texts, window), schema
    )
    extracted = items.select("item_id", extracted.alias("cut")).select(
        "item_id", F.inline("cut.prints")
    )
    excerpts = materialize(extracted, "excerpts")
    window_lengths = [
        row.length for row in excerpts.select("length").distinct().collect()
    ]

    def compute_fingerprints(texts: Texts) -> dict:
        words = texts.lower().words(_WORD_BYTES)
        positions, hashes, _ = _winnow_all(words, window_lengths)
        return {
            "prints": to_list_array(hashes, np.searchsorted(positions, words.offsets))
        }

    return (
        docs.select(
            _row_key().alias("key"),
            apply_text_udf(spark, compute_fingerprints, "prints array<bigint>").alias(
                "own"
            ),
        )
        .select("key", F.explode(F.array_distinct("own.prints")).alias("fingerprint"))
        .join(excerpts, "fingerprint")
        .groupBy("key")
        .agg(
            F.collect_set(
                F.struct("item_id", F.col("text").cast("string").alias("text"))
            ).alias("excerpts")
        )
    )


def _winnow_all(words: Words, window_lengths: list[int]) -> np.ndarray:
    """Winnow at each window length and return the positions, hashes and window lengths, sorted by position."""
    results = [np.zeros((3, 0), np.int64)]
    for length in window_lengths:
        positions, hashes = winnow(words, length)
        lengths = np.full(len(positions), length, np.int64)
        results.append(
            np.stack(
                [positions, combine_hashes(hashes, lengths).view(np.int64), lengths]
            )
        )
    fingerprints = np.concatenate(results, axis=1)
    return fingerprints.take(np.argsort(fingerprints[0]), axis=1)


def _extract_excerpts(items: Texts, window: int) -> dict:
    """Return each item's fingerprints, each with an excerpt covering all windows that contain its k-gram."""
    words = items.lower().words(_WORD_BYTES)
    word_to_item = segment_ids(words.offsets)
    item_windows = np.minimum(words.counts, window)
    fingerprints = _winnow_all(words, distinct(item_windows[item_windows > 0]).tolist())
    positions, hashes, lengths = fingerprints.compress(
        item_windows[word_to_item[fingerprints[0]]] == fingerprints[2], axis=1
    )
    starts = np.maximum(
        positions + gram_width(lengths) - lengths,
        words.offsets[word_to_item[positions]],
    )
    stops = np.minimum(positions + lengths, words.offsets[word_to_item[positions] + 1])
    sizes = words.ends[stops - 1] - words.starts[starts]
    texts = as_binaries(
        items.translated()[concat_ranges(words.starts[starts], sizes)],
        lengths_to_offsets(sizes),
    )
    excerpts = pa.StructArray.from_arrays(
        [hashes, lengths, texts], ["fingerprint", "length", "text"]
    )
    return {
        "prints": to_list_array(excerpts, np.searchsorted(positions, words.offsets))
    }


def _match_excerpts(excerpts_col: str, window: int) -> Column:
    """Match each text against its candidate excerpts and return a ``_MATCH_SCHEMA`` struct column.

    Every window of an excerpt is also a window of its item, so a batch of texts can safely share one index.
    """
    schema = StructType.fromDDL(_MATCH_SCHEMA)
    fields = list(to_arrow_type(schema))

    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_array, excerpt_lists in batches:
            counts = excerpt_lists.value_lengths().fill_null(0).to_numpy()
            for start, stop in bounded_slices(
                lengths_to_offsets(counts), _HIT_BATCH_SIZE // window
            ):
                items = pa.Table.from_struct_array(excerpt_lists[start:stop].flatten())
                index = BenchmarkIndex(
                    items.group_by(items.column_names, use_threads=False).aggregate([]),
                    window,
                )
                for texts in iter_text_slices(text_array[start:stop]):
                    matches = pa.record_batch(index.match(texts))
                    yield pa.StructArray.from_arrays(
                        [matches[f.name].cast(f.type) for f in fields], fields=fields
                    )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in filters.
    return F.arrow_udf(match, schema).asNondeterministic()(
        sanitize_text(), excerpts_col
    )
