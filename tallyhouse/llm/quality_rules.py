"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules apply first: a text needs at least 50 words, and at most half of them may be repeats. The
remaining texts become feature vectors of transformed statistics. An outlier-robust minimum covariance
determinant (MCD) estimate is fitted per language and source, and texts are filtered by Mahalanobis distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import distinct, segment_ids, dense_ranks, segment_sums
from tallyhouse.llm.robust_covariance import (
    SUPPORT,
    for_lookup,
    minimum_covariance_determinant,
    adjusted_squared_distance,
)
from tallyhouse.llm.tasks import with_text_columns
from tallyhouse.llm.texts import Texts, Words, byte_class, combine_hashes, ngram_hashes
from tallyhouse.operators.broadcasts import broadcast_if_small
from tallyhouse.operators.scratch import TempParquet, materialize
from tallyhouse.operators.skew import skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Under a normal distribution only one row in a million would exceed 6.2, but prose has much heavier tails.
MAX_DISTANCE = 8.0
MIN_GROUP = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each feature expression to its resolution: the minimum standard deviation, even for a group with no variance.
# The log transform makes sizes symmetric, and the arcsine square root stabilizes the variance of proportions.
COORDINATES = {
    "ln(n_words)": 0.6,
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
# The last two resolutions suit texts up to these sizes, where a single repeat is a large proportion. For longer
# texts, the part of their variance due to sampling noise is inversely proportional to text size.
SHORT_TEXT = {"n_lines": 6, "n_words": MIN_WORDS}
# A third of each resolution remains at any size, since long prose legitimately repeats some headings and phrases.
CHANCE_SHARE = 8 / 9

_WORD_CHARACTER_STARTS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CAPITALS = byte_class(rb"[A-Z]")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed`` for each full text, replacing columns with the same names.

    Words are split on ASCII whitespace, and a null text has none. ``word_chars`` counts the code points in words.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    counts_df = with_text_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts_df.drop("base_failed").withColumn("base_failed", F.expr(failed_expr))


def flag_outliers(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    support: float = SUPPORT,
    min_group_size: int = MIN_GROUP,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``text_statistics``, ``distance`` and ``kept`` for every row.

    Texts that fail the base rules, including null and empty ones, get a null distance, are not kept and are
    excluded from fitting. Other texts are kept if their distance is at most ``max_distance``. Vectors are
    deduplicated per group before fitting, so duplicates cannot bias the estimate. Duplicate rows get the same result.

    A group with fewer than ``min_group_size`` vectors falls back to its language's estimate, or to the corpus-wide
    estimate if the language is also too small. A null language or source is treated as a regular value. Other
    columns are ignored, and empty input returns no rows. The more lines and words a text has, the less its
    proportions of duplicate lines and repeated words may deviate from those of its group.
    """
    stats_df = materialize(
        text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text"),
        "statistics",
    )
    return _apply_distance_threshold(
        stats_df, _fit_group_estimates(stats_df, support, min_group_size), max_distance
    )


def keep_typical(
    docs: DataFrame,
    max_distance: float = MAX_DISTANCE,
    support: float = SUPPORT,
    min_group_size: int = MIN_GROUP,
) -> DataFrame:
    """Return the rows that ``flag_outliers`` marks as kept, with their original columns unchanged.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join them with their flags.
    """
    stats_df = text_statistics(
        docs.select("lang", "source", "text", F.struct("*").alias("row"))
    )
    return (
        _apply_distance_threshold(
            stats_df,
            _fit_group_estimates(stats_df, support, min_group_size),
            max_distance,
        )
        .filter("kept")
        .select("row.*")
    )


def _feature_vector() -> Column:
    return F.expr(f"IF(base_failed, NULL, array({', '.join(COORDINATES)}))")


def _key(*columns: str) -> Column:
    """Hash the columns into a key that distinguishes which of them are null."""
    return F.xxhash64(
        F.lit(len(columns)),
        *(part for name in columns for part in (F.isnull(name), F.col(name))),
    )


def _fit_group_estimates(
    stats_df: DataFrame, support: float, min_group_size: int
) -> DataFrame:
    """Fit the MCD estimate to use for each ``origin``, a (language, source) pair."""
    # Group keys in fallback order, from most to least specific.
    group_keys = F.array(_key("lang", "source"), _key("lang"), _key()).alias("groups")
    valid_df = (
        stats_df.filter("NOT base_failed")
        .select(group_keys, "base_failed", *COUNT_COLUMNS)
        .distinct()
    )
    with TempParquet(
        valid_df.select("groups", _feature_vector().alias("vector")), "vectors"
    ) as vectors:
        origin_counts_df = vectors.rows.groupBy("groups").count()
        levels_df = origin_counts_df.selectExpr(
            "groups[0] AS origin", "count", "posexplode(groups) AS (level, group)"
        )
        origin_groups_df = materialize(
            skew_join(
                levels_df,
                levels_df.groupBy("group").agg(F.sum("count").alias("size")),
                ["group"],
            )
            .filter((F.col("size") >= min_group_size) | (F.col("group") == _key()))
            .groupBy("origin")
            .agg(F.min_by("group", "level").alias("group")),
            "groups",
        )
        num_origins = origin_groups_df.count()
        points_df = vectors.rows.selectExpr("explode(groups) AS group", "vector")
        points_df = points_df.join(
            broadcast_if_small(origin_groups_df.select("group"), at_most=num_origins),
            "group",
            "left_semi",
        )
        estimates_df = minimum_covariance_determinant(
            points_df, list(COORDINATES.values()), support
        )
    return for_lookup(
        origin_groups_df.join(estimates_df, "group").select(
            "origin", "centre", "whitening"
        ),
        num_origins,
        len(COORDINATES),
    )


def _apply_distance_threshold(
    stats_df: DataFrame, estimates_df: DataFrame, max_distance: float
) -> DataFrame:
    features_df = stats_df.withColumns(
        {"origin": _key("lang", "source"), "vector": _feature_vector()}
    )
    variance_reductions = (
        resolution**2
        * CHANCE_SHARE
        * (1 - short_limit / F.greatest(size_col, F.lit(short_limit)))
        for resolution, (size_col, short_limit) in zip(
            [*COORDINATES.values()][-2:], SHORT_TEXT.items(), strict=True
        )
    )
    return (
        features_df.join(estimates_df, "origin", "left")
        .select(
            *stats_df.columns,
            F.sqrt(
                adjusted_squared_distance(len(COORDINATES), *variance_reductions)
            ).alias("distance"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
    )


def _compute_text_counts(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    line_counts, distinct_line_counts = _count_lines(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(_WORD_CHARACTER_STARTS),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_capitals": texts.count(_CAPITALS),
    }


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    newlines = np.flatnonzero(texts.translated() == ord("\n"))
    starts = np.sort(np.concatenate([texts.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], newlines]))
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    text_ids = np.searchsorted(texts.offsets, starts[has_words], "right") - 1
    line_ids = dense_ranks(texts.hash_spans(starts[has_words], ends[has_words]))
    distinct_line_text_ids = distinct(text_ids << 32 | line_ids) >> 32
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_line_text_ids, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_keys = combine_hashes(
        ngram_hashes(words.hashes, REPEAT_WINDOW)[starts],
        segment_ids(words.offsets)[starts],
    )
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)
