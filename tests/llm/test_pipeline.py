import hashlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, perturb_text, make_document_rows, prose
from tests.support import collect_sorted_rows

CLEAN_DOCS = make_document_rows(prose(seed, 150 + seed) for seed in range(80))
# Each synthetic dataset below is designed to be filtered out by one pipeline stage.
UPPERCASE_DOCS = make_document_rows(
    ("!! ".join(prose(seed).upper().split()) for seed in range(100, 130)), first=100
)
OUTLIER_DOCS = make_document_rows(
    [prose(200, 20), prose(201, 60) + f" {prose(201, 60)}" * 3], first=200
)
DUPLICATE_DOCS = make_document_rows(
    [CLEAN_DOCS[0][1], perturb_text(CLEAN_DOCS[1][1], 0, 1)], first=300
)
CONTAMINATED_DOCS = make_document_rows(
    [f"{prose(400, 150)} {prose(999, 24)}"], first=400
)


@pytest.fixture
def folder_of(documents, frame, tmp_path):
    def write_input_tables(rows) -> str:
        labels = [
            (doc_id, int(doc_id < 100)) for doc_id, *_ in CLEAN_DOCS + UPPERCASE_DOCS
        ]
        documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
        frame("doc_id bigint, quality int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        frame("item_id bigint, text string", [(1, prose(999, 24))]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_drops_only_its_target_documents(spark, documents, folder_of):
    remaining_rows = (
        CLEAN_DOCS + UPPERCASE_DOCS + OUTLIER_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    input_dir = folder_of(remaining_rows)
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [UPPERCASE_DOCS, OUTLIER_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS],
        strict=False,
    ):
        docs_df, remaining_rows = documents(remaining_rows), [
            row for row in remaining_rows if row not in dropped_rows
        ]
        filtered_df = stage(spark, docs_df, input_dir)
        assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
            filtered_df
        ) == collect_sorted_rows(documents(remaining_rows))


def test_pipeline_tokenizes_retained_documents_including_edge_cases(
    spark, folder_of, library_ids
):
    rows = (
        CLEAN_DOCS
        + UPPERCASE_DOCS
        + OUTLIER_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS
    )
    texts_by_sha256 = {
        hashlib.sha256(text.encode()).hexdigest(): text for _, text, *_ in rows if text
    }
    result_df = corpus_pipeline.run(spark, folder_of(rows))
    assert collect_sorted_rows(result_df.select("doc_id")) == list(
        zip([-(2**63), *range(80), 2000, 2000, 2**63 - 1, None])
    )
    for row in result_df.collect():
        expected_ids = np.array(library_ids(texts_by_sha256[row.decoded_sha256]), "<u4")
        assert (row.n_tokens, row.id_bytes) == (
            len(expected_ids),
            expected_ids.tobytes(),
        )
        assert row.ids_sha256 == hashlib.sha256(expected_ids).hexdigest()


def test_pipeline_handles_empty_input(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).count() == 0
