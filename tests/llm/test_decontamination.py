import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from tallyhouse.llm.decontamination import (
    decontaminate,
    find_contamination,
    gram_width,
    winnow,
)
from tallyhouse.llm.tasks import iter_text_slices
from tests.llm.corpus import EDGE_CASE_ROWS, lower, make_document_rows, prose
from tests.support import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
ITEM_WORDS = [f"w{i}" for i in range(30)]


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def assert_matches_brute_force(result_df, expected_count: int, items, window: int):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    rows = result_df.collect()
    assert len(rows) == expected_count
    for row in rows:
        words = split(row.text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
        assert [
            pos for span in row.spans for pos in range(span.start, span.stop)
        ] == sorted(hit_positions)
        for start, stop, start_byte, stop_byte in row.spans:
            assert (
                stop not in hit_positions
                and split(row.text.encode()[start_byte:stop_byte].decode())
                == words[start:stop]
            )
        assert row.contaminated == (
            0 < len(hit_positions) and 20 * len(hit_positions) >= len(words)
        )
        assert row.found == row.key == row.earlier == "extra"


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_every_window_contains_a_fingerprint(window):
    words = next(iter_text_slices(pa.array([prose(0, 600)]))).words()
    positions = set(winnow(words, window)[0].tolist())
    assert all(
        positions & set(range(start, start + window - gram_width(window) + 1))
        for start in range(601 - window)
    )
    assert window < 13 or len(positions) < 200


@pytest.mark.parametrize(("window", "part_bytes"), [(13, 2**20), (13, 400), (4, 2**20)])
def test_matches_brute_force_for_heavily_overlapping_texts(
    documents, frame, window, part_bytes
):
    rng = random.Random(window)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aaAb") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randrange(7, 30))) for item_id in range(25)]
    items += [
        (30, "again " * 40),
        (31, "ONE"),
        (None, "one two"),
        (32, None),
        (33, "..."),
        items[0],
        (0, "äöü İ"),
    ]
    rows = (
        make_document_rows(generate_text(rng.randrange(120)) for _ in range(150))
        + EDGE_CASE_ROWS
    )
    result_df = find_contamination(
        documents(rows * 2),
        frame(BENCHMARK_SCHEMA, items),
        window,
        part_bytes=part_bytes,
    )
    assert_matches_brute_force(result_df, 2 * len(rows), items, window)


def test_window_size_and_contamination_threshold_boundaries(documents, frame):
    texts = [
        ITEM_WORDS[:12],
        ITEM_WORDS[12:24],
        ITEM_WORDS[17:],
        ITEM_WORDS[:13] + ["x"] * 247,
        ITEM_WORDS[:13] + ["x"] * 248,
    ]
    docs = (
        documents(make_document_rows(map(" ".join, texts)))
        .orderBy("doc_id")
        .coalesce(1)
    )
    benchmark = frame(
        BENCHMARK_SCHEMA, [(9, " ".join(ITEM_WORDS)), (10, " ".join(ITEM_WORDS[17:]))]
    )
    assert collect_sorted_rows(
        find_contamination(docs, benchmark).select(
            "doc_id", "n_hit", "item_ids", "contaminated"
        )
    ) == [
        (0, 0, [], False),
        (1, 0, [], False),
        (2, 13, ["10", "9"], True),
        (3, 13, ["9"], True),
        (4, 13, ["9"], False),
    ]
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == collect_sorted_rows(
        docs.filter("doc_id IN (0, 1, 4)")
    )


def test_finds_match_at_end_of_very_long_text(documents, frame):
    docs = documents(
        make_document_rows([f"{prose(1, 200_000)} {' '.join(ITEM_WORDS)}"])
    )
    row = find_contamination(
        docs, frame(BENCHMARK_SCHEMA, [(1, " ".join(ITEM_WORDS))])
    ).first()
    assert [span[:2] for span in row.spans] == [(200_000, 200_030)]


def test_large_benchmark_is_not_collected_to_driver(
    documents, frame, settings, monkeypatch
):
    items = [(item_id, prose(item_id, 40)) for item_id in range(30)]
    rows = make_document_rows(
        f"{prose(100 + seed)} {items[seed][1][:seed * 9]} {items[0][1]}"
        for seed in range(30)
    )
    docs = documents(rows + make_document_rows([None, prose(99)], first=30))
    benchmark = frame(BENCHMARK_SCHEMA, items)
    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda _: pytest.fail("the benchmark was collected")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_brute_force(
            find_contamination(docs, benchmark, part_bytes=1000), 32, items, 13
        )
        assert (
            decontaminate(
                docs, frame(BENCHMARK_SCHEMA, [(1, "...")]), part_bytes=1
            ).count()
            == 32
        )


def test_handles_empty_inputs(documents, frame):
    assert decontaminate(
        documents(EDGE_CASE_ROWS), frame(BENCHMARK_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(documents([]), frame(BENCHMARK_SCHEMA, [(1, "one")])).count()
        == 0
    )
