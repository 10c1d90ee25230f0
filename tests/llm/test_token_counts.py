import json
from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.files import Location
from tallyhouse.llm.token_counts import (
    TokenRollup,
    count_tokens,
    get_delete_deltas,
    get_insert_deltas,
    get_update_deltas,
)
from tallyhouse.llm.tokenization import default_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows
from tests.support import collect_sorted_rows

TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer string, n_tokens bigint"


@pytest.fixture
def rollup(spark, tmp_path) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path / "rollup"))


@pytest.fixture
def counts(frame):
    return lambda *rows: frame(
        TOKEN_COUNT_SCHEMA,
        [(source, lang, "v1", n_tokens) for source, lang, n_tokens in rows],
    )


def test_totals_reflect_inserts_updates_and_deletes(rollup, counts):
    assert collect_sorted_rows(rollup.totals()) == []
    rollup.commit(
        get_insert_deltas(
            counts(
                ("web", "en", 10),
                ("web", "en", 10),
                ("web", "de", 7),
                (None, None, None),
            )
        ),
        1,
    )
    rollup.commit(
        get_update_deltas(
            counts(("web", "en", 10), ("web", "de", 7)),
            counts(("web", "en", 4), ("web", "fr", 7)),
        ),
        2,
    )
    assert collect_sorted_rows(rollup.totals()) == [
        ("web", "en", "v1", 2, 14),
        ("web", "fr", "v1", 1, 7),
        (None, None, "v1", 1, 0),
    ]
    rollup.commit(get_delete_deltas(counts(("web", "en", 10), (None, None, None))), 3)
    rollup.commit(get_insert_deltas(counts()), 4)
    assert collect_sorted_rows(rollup.totals()) == [
        ("web", "en", "v1", 1, 4),
        ("web", "fr", "v1", 1, 7),
    ]
    assert collect_sorted_rows(rollup.batches()) == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
        (3, "4"),
    ]


def test_commit_is_idempotent_after_failure_and_later_batches(
    rollup, counts, monkeypatch
):
    batch_df = get_insert_deltas(counts(("web", "en", 10)))

    def fail_move(*_):
        raise OSError("stopped before the log entry appeared")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_move)
        rollup.commit(batch_df, "a/b")
    assert collect_sorted_rows(rollup.totals()) == []
    assert [
        rollup.commit(batch_df, batch_id) for batch_id in ("a/b", "a/b", "other", "a/b")
    ] == [True, False, True, False]
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 2, 20)]


@pytest.mark.parametrize(
    "removed", [("web", "de", 1), ("web", "en", 11), ("web", "en", 9)]
)
def test_rejects_deletes_of_nonexistent_rows(rollup, counts, removed):
    rollup.commit(get_insert_deltas(counts(("web", "en", 10))), 1)
    with pytest.raises(ConstraintViolationError):
        rollup.commit(get_delete_deltas(counts(removed)), 2)
    assert (
        collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 1, 10)]
        and rollup.batches().count() == 1
    )


def test_totals_match_full_recount_for_edge_case_rows(rollup, documents, library_ids):
    rollup.commit(get_insert_deltas(count_tokens(documents(EDGE_CASE_ROWS))), "all")
    rollup.commit(
        get_delete_deltas(count_tokens(documents(EDGE_CASE_ROWS[:8]))), "some"
    )
    rollup.commit(get_insert_deltas(count_tokens(documents([]))), "none")
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in EDGE_CASE_ROWS[8:]:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(library_ids(text))
    assert set(collect_sorted_rows(rollup.totals().drop("tokenizer"))) == {
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    }


def test_modified_tokenizer_file_is_tracked_as_new_version(rollup, documents, tmp_path):
    tokenizer_config = json.loads(Path(default_tokenizer_path()).read_text())
    tokenizer_config["model"]["merges"] = []
    no_merges_path = tmp_path / Path(default_tokenizer_path()).name
    no_merges_path.write_text(json.dumps(tokenizer_config))
    docs_df = documents(make_document_rows(["hello world"]))
    rollup.commit(
        get_insert_deltas(
            count_tokens(docs_df).unionByName(
                count_tokens(docs_df, str(no_merges_path))
            )
        ),
        1,
    )
    assert collect_sorted_rows(rollup.totals().select("documents", "tokens")) == [
        (1, 2),
        (1, 11),
    ]


def test_streaming_query_commits_micro_batches(spark, rollup, counts, tmp_path):
    counts(("web", "en", 10), ("web", "en", 5)).repartition(2).write.parquet(
        str(tmp_path / "inbox")
    )
    stream_df = (
        spark.readStream.schema(TOKEN_COUNT_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    writer = (
        get_insert_deltas(stream_df)
        .writeStream.foreachBatch(rollup.commit)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).start().awaitTermination()
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 2, 15)]
