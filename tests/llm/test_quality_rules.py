import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_rules import (
    COUNT_COLUMNS,
    flag_outliers,
    keep_typical,
    text_statistics,
)
from tallyhouse.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    minimum_covariance_determinant,
    adjusted_squared_distance,
)
from tallyhouse.llm.stages import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_text_counts(text: str) -> list[int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = (
        len(re.findall(pattern, text)) for pattern in (r"[#*$%&|<>]", "[A-Z]")
    )
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
    ]


def test_text_statistics_match_reference_counts(documents):
    rows = EDGE_CASE_ROWS + make_document_rows(
        [
            "a b c",
            "a b c",
            "a a a a",
            "a b c A b c",
            "x\n",
            "x\n",
            "\nx\nx",
            prose(1) * 2,
        ]
    )
    stats_rows = text_statistics(documents(rows)).collect()
    assert len(stats_rows) == len(rows)
    for row in stats_rows:
        assert [row[name] for name in COUNT_COLUMNS] == reference_text_counts(
            row.text or ""
        )


def test_base_rules_at_threshold_boundaries(documents):
    unique_words = [f"w{i}" for i in range(60)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    stats_df = text_statistics(documents(make_document_rows(map(" ".join, word_lists))))
    assert collect_sorted_rows(stats_df.select("doc_id", "base_failed")) == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.75, 5) == pytest.approx(6.6257, abs=1e-4)


def brute_force_robust_covariance(
    points: np.ndarray, resolution: float
) -> tuple[np.ndarray, np.ndarray]:
    def estimate(
        subset: np.ndarray, support_fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, 2), 4
        )
        return subset.mean(0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + resolution**2 * np.eye(2)

    subsets = combinations(points, math.ceil(0.75 * len(points)))
    centre, covariance = min(
        (estimate(np.array(rows), 0.75) for rows in subsets),
        key=lambda e: np.linalg.det(e[1]),
    )
    squared_distances = np.einsum(
        "ij,jk,ik->i", points - centre, np.linalg.inv(covariance), points - centre
    )
    return estimate(points[squared_distances <= chi_square_quantile(0.975, 2)], 0.975)


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_mcd_matches_brute_force_and_is_robust_to_20_percent_outliers(
    frame, settings, broadcasts
):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1, 0.9], [0.9, 1]])

    def sample_points(n_inliers: int, n_outliers: int) -> np.ndarray:
        inliers = rng.multivariate_normal([5, 5], true_covariance, n_inliers)
        return np.vstack([inliers, rng.normal([8, 2], 0.2, (n_outliers, 2))])

    groups = {
        0: sample_points(12, 3),
        1: sample_points(11, 2),
        2: sample_points(4000, 1000),
        3: np.array([[1.0, 2.0]]),
    }
    points_df = frame(
        "group int, vector array<double>",
        [(key, row.tolist()) for key in groups for row in groups[key]],
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        estimates = minimum_covariance_determinant(points_df, [0.01, 0.01]).collect()
    assert len(estimates) == len(groups)
    for key, centre, whitening, _ in estimates:
        whitening_matrix = np.reshape(whitening, (2, 2))
        expected = (
            ([5, 5], true_covariance)
            if key == 2
            else brute_force_robust_covariance(groups[key], 0.01)
        )
        tolerance = 0.12 if key == 2 else 1e-9
        assert centre == pytest.approx(expected[0], abs=tolerance)
        assert np.linalg.inv(whitening_matrix.T @ whitening_matrix) == pytest.approx(
            expected[1], abs=tolerance
        )


def test_outlier_detection_is_per_source_and_robust_to_duplicates(documents):
    def make_table_text(seed: int) -> str:
        return " | ".join(prose(seed).split())

    rows = [
        *((seed, prose(seed, 80 + seed), "en", "web") for seed in range(200)),
        *((seed, make_table_text(seed), "en", "tables") for seed in range(200, 260)),
        *((seed, make_table_text(0), "en", "web") for seed in range(1000, 1300)),
        (2000, prose(2000), "en", "tables"),
        (300, prose(300), "en", "small"),
        (2001, " ".join(word * 4 for word in VOCABULARY[:99]), "en", "small"),
        (301, prose(301), None, None),
        (2002, prose(302).upper(), None, None),
    ]
    inliers_df = flag_outliers(documents(rows)).filter("kept").select("doc_id")
    assert collect_sorted_rows(inliers_df) == [
        (doc_id,) for doc_id, *_ in sorted(rows) if doc_id < 1000
    ]


def test_rejects_long_repetitive_texts_and_keeps_clean_or_short_texts(documents):
    def make_multiline_text(seed: int, n_words: int, n_lines: int) -> str:
        return "\n".join(
            " ".join(line)
            for line in np.array_split(prose(seed, n_words).split(), n_lines)
        )

    clean_texts = [
        make_multiline_text(seed, 60 + 4 * seed, 1 + seed % 12) for seed in range(150)
    ]
    clean_texts += [
        make_multiline_text(200, 60, 2) + "\nKalo berfi" * 2,
        make_multiline_text(201, 3000, 100) + "\nKalo berfi" * 5,
    ]
    # These texts are deliberately padded with repeated content.
    padded_texts = [
        make_multiline_text(202, 400, 8) + "\nkalo berfi" * 40,
        f"{make_multiline_text(203, 900, 8)} {prose(204, 360)} {make_multiline_text(204, 360, 1)}",
    ]
    docs_df = documents(make_document_rows(clean_texts + padded_texts))
    actual = collect_sorted_rows(
        flag_outliers(docs_df).select("doc_id", "base_failed", "kept")
    )
    assert actual == [
        (doc_id, False, doc_id < len(clean_texts))
        for doc_id in range(len(clean_texts + padded_texts))
    ]


def test_adjusted_distance_matches_mahalanobis_with_reduced_variances(frame):
    rng = np.random.default_rng(2)
    covariance = np.cov(rng.normal(size=(4, 6))) + np.eye(4)
    vector = rng.normal(size=4)
    row = (
        vector.tolist(),
        [0.0] * 4,
        np.linalg.inv(np.linalg.cholesky(covariance)).ravel().tolist(),
    )
    point_df = frame(
        "vector array<double>, centre array<double>, whitening array<double>", [row]
    )
    expected = vector @ np.linalg.solve(covariance - np.diag([0, 0, 0.9, 0.4]), vector)
    assert point_df.select(
        adjusted_squared_distance(4, F.lit(0.9), F.lit(0.4))
    ).first()[0] == pytest.approx(expected)


def test_edge_case_rows_are_classified_and_filter_matches_flags(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    flagged_df = flag_outliers(docs_df)
    filtered_df = keep_typical(docs_df)
    assert flagged_df.filter(
        "kept IS NOT NULL AND base_failed = isnull(distance)"
    ).count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        flagged_df.filter("kept").select("doc_id")
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.exceptAll(docs_df).isEmpty()
        and filtered_df.filter("doc_id = 2000").count() == 3
    )


def test_handles_input_with_no_rows_passing_base_rules(documents):
    assert flag_outliers(documents([])).count() == 0
    assert collect_sorted_rows(
        flag_outliers(documents(make_document_rows([None]))).select("distance", "kept")
    ) == [(None, False)]


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, data):
    input_dir = str(data / "sf0.1")
    base_passed_df = jobs.quality_outliers(spark, input_dir).filter("NOT base_failed")
    labelled_df = base_passed_df.join(read_table(spark, input_dir, "labels"), "doc_id")
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] >= 0.995 and retention_rates[0] <= 0.02
