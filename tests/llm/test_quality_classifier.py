import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    term_frequencies,
)
from tallyhouse.llm.stages import read_table
from tallyhouse.llm.tasks import iter_text_slices
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, prose
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def spoiled(seed: int) -> str:
    """Generate low-quality text: uppercase with exclamation marks for odd seeds, pipe-separated for even seeds."""
    words = prose(seed).split()
    return "!! ".join(words).upper() if seed % 2 else " | ".join(words)


TRAINING_DOCS = make_document_rows(
    [*map(prose, range(60)), *map(spoiled, range(60, 100))]
)
TRAINING_LABELS = [(doc_id, int(doc_id < 60)) for doc_id in range(100)]


def test_votes_are_weighted_by_cosine_and_include_ties():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96], [-1, 0]])
    model = QualityClassifier(
        np.eye(2), vectors, np.array([1, 0, 0, 1, 1.0]), neighbours=2, sharpness=1
    )
    assert model.vote(np.array([[1.0, 0], [-1, 0], [0, 0]])) == pytest.approx(
        [1 / 2.2, 1, 0.6]
    )


def test_scores_match_brute_force_knn(documents, frame):
    model = fit_quality_classifier(
        documents(TRAINING_DOCS), frame(LABEL_SCHEMA, TRAINING_LABELS), neighbours=5
    )
    rows = (
        make_document_rows(
            [*map(prose, range(200, 420)), *map(spoiled, range(420, 440))]
        )
        + EDGE_CASE_ROWS
    )
    scored_df = model.score(documents(rows))
    assert (
        scored_df.count() == len(rows)
        and scored_df.filter("row != 'extra' OR computed != 'extra'").isEmpty()
    )
    for row in scored_df.collect():
        (frequencies,) = term_frequencies(
            next(iter_text_slices(pa.array([row.text], pa.string())))
        )
        embedding = frequencies[0] @ model.projection
        expected = 0.6
        if embedding.any():
            similarities = model.vectors @ embedding / np.linalg.norm(embedding)
            nearest_indices = np.argsort(similarities)[-5:]
            expected = np.average(
                model.labels[nearest_indices],
                weights=similarities[nearest_indices] ** model.sharpness,
            )
        assert row.score == pytest.approx(expected, abs=1e-5) and row.predicted == (
            row.score >= 0.3
        )
        assert row.doc_id not in range(240) or row.predicted == (row.doc_id < 220)


def test_training_sample_is_bounded_and_independent_of_partitioning(documents, frame):
    docs_df = documents(TRAINING_DOCS * 2)
    labels_df = frame(LABEL_SCHEMA, TRAINING_LABELS)
    model, repartitioned_model = (
        fit_quality_classifier(df, labels_df, max_examples=20)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert len(model.labels) == 20 and np.array_equal(
        model.vectors, repartitioned_model.vectors
    )


def test_training_deduplicates_texts_and_ignores_invalid_labels(documents, frame):
    docs_df = documents(
        [
            *make_document_rows([prose(0)] * 4 + [None, "", prose(1), prose(2)]),
            (None, prose(3), "en", "web"),
        ]
    )
    invalid_labels = [(4, 0), (5, 0), (6, None), (7, 5), (None, 1), (99, 0)]
    labels_df = frame(
        LABEL_SCHEMA, [(0, 1), (1, 1), (2, 0), (3, 1), (3, 0), *invalid_labels]
    )
    assert fit_quality_classifier(docs_df, labels_df).labels.tolist() == [2.5 / 4]


def test_model_without_labels_keeps_all_rows_and_handles_empty_input(documents, frame):
    docs_df = documents(EDGE_CASE_ROWS)
    model = fit_quality_classifier(documents([]), frame(LABEL_SCHEMA, []))
    assert collect_sorted_rows(
        model.score(docs_df).select("score", "predicted").distinct()
    ) == [(0.5, 1)]
    assert collect_sorted_rows(model.keep_good(docs_df)) == collect_sorted_rows(docs_df)
    assert model.score(documents([])).count() == 0


def test_held_out_recall_is_high_without_label_leakage(spark, data, tmp_path):
    input_dir = str(data / "sf0.01")
    labels_df = read_table(spark, input_dir, "labels")
    scored_df = jobs.quality_scores(spark, input_dir)
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[1] >= 0.98 and recalls[0] >= 0.85

    flipped_labels_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    assert collect_sorted_rows(
        jobs.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
