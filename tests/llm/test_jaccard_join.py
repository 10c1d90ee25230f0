import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tallyhouse.llm import link_search
from tallyhouse.llm.divide_skip import InvertedLists, merge_skip
from tallyhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    perturb_text,
    lower,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows

WORDS = [f"w{number}" for number in range(200)]


def brute_force_jaccard_join(rows, width: int, threshold: str) -> Counter:
    shingle_sets = []
    min_similarity = Fraction(threshold)
    for _, text, *_ in rows:
        words = tuple(split_words(lower(text)))
        shingle_sets.append(
            {
                words[start : start + width]
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )

    def is_similar(a: set, b: set) -> bool:
        return bool(overlap := len(a & b)) and overlap >= min_similarity * (
            len(a) + len(b) - overlap
        )

    adjacency = [
        {j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in adjacency[node]} - visited:
            visited |= frontier
        result[
            row[0],
            len(shingle_sets[i]),
            min({rows[j][0] for j in visited} - {None}, default=None),
            len(adjacency[i]),
        ] += 1
    return result


@examples(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 20), min_size=1), max_size=9), st.integers(1, 6))
def test_merge_skip_finds_all_records_meeting_min_count(posting_lists, min_count):
    records = [record for postings in posting_lists for record in sorted(postings)]
    actual = merge_skip(
        records, list(accumulate(map(len, posting_lists), initial=0)), min_count
    )
    assert actual == {
        record: count
        for record, count in Counter(records).items()
        if count >= min_count
    }


@pytest.mark.parametrize("least", [1, 300, 360, 700])
def test_inverted_list_search_matches_brute_force(least):
    rng = np.random.default_rng(least)
    incidence = rng.random((900, 250)) < rng.random((900, 1))
    terms = rng.permutation(900)[:700]
    min_overlaps = least + rng.integers(0, 9, 200)
    actual = InvertedLists(*incidence.nonzero()).search(terms, 20, min_overlaps)
    assert (
        actual.tolist()
        == (
            20 + np.flatnonzero(incidence[terms].sum(0)[20:220] >= min_overlaps)
        ).tolist()
    )


@pytest.mark.parametrize(
    ("width", "threshold", "slice_nodes", "broadcasts"),
    [
        (3, "0.9", 256, "10m"),
        (5, "0.8", 8, "-1"),
        (1, "0.5", 16, "10m"),
        (2, "1", 256, "10m"),
    ],
)
def test_links_and_components_match_brute_force(
    documents, settings, width, threshold, slice_nodes, broadcasts
):
    rng = random.Random(width)
    texts = [perturb_text(prose(seed % 3, 100), seed, seed % 4) for seed in range(120)]
    texts += [f"{prose(7, 80)} {prose(seed, seed % 12)}" for seed in range(40)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 9))) for _ in range(60)]
    rng.shuffle(texts)
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcasts,
            "spark.sql.shuffle.partitions": "12",
        }
    ):
        actual = collect_sorted_rows(
            jaccard_components(
                documents(rows), width, float(threshold), slice_nodes, block_tokens=5000
            )
        )
    assert Counter(actual) == brute_force_jaccard_join(rows, width, threshold)


def test_threshold_is_inclusive_and_components_are_transitive(documents):
    # The 90/100 and 81/90 shingle overlaps meet the threshold exactly; 81/100 and 72/81 fall below it.
    texts = [" ".join(WORDS[: size + 2]) for size in (72, 100, 81, 90)]
    components_df = jaccard_components(documents(make_document_rows(texts)), 3, 0.9)
    assert collect_sorted_rows(components_df) == [
        (0, 72, 0, 0),
        (1, 100, 1, 1),
        (2, 81, 1, 1),
        (3, 90, 1, 2),
    ]


def test_templated_pages_link_only_when_similarity_meets_threshold(documents):
    def make_page(template: list[str], n_unique_words: int, doc_id: int) -> str:
        return " ".join([*template, *(f"p{doc_id}x{i}" for i in range(n_unique_words))])

    similar = [make_page(WORDS[:50], 1, doc_id) for doc_id in range(300)]
    dissimilar = [make_page(WORDS[50:100], 4, doc_id) for doc_id in range(300, 303)]
    transitively_linked = [
        make_page(WORDS[100:150], 4 * (doc_id < 306), doc_id)
        for doc_id in range(303, 307)
    ]
    components_df = jaccard_components(
        documents(make_document_rows(similar + dissimilar + transitively_linked)),
        3,
        0.9,
    ).drop("n_shingles")
    assert collect_sorted_rows(components_df) == [
        *[(doc_id, 0, 299) for doc_id in range(300)],
        *[(doc_id, doc_id, 0) for doc_id in range(300, 303)],
        *[(doc_id, 303, 1 if doc_id < 306 else 3) for doc_id in range(303, 307)],
    ]


@pytest.mark.parametrize("loose", [0, 12])
def test_dense_cluster_is_compared_only_with_distant_variants(
    documents, monkeypatch, loose
):
    original_tiled, tile_dfs = link_search._tiled, []
    monkeypatch.setattr(
        link_search,
        "_tiled",
        lambda *args: tile_dfs.append(original_tiled(*args)) or tile_dfs[-1],
    )
    rows = make_document_rows(
        perturb_text(prose(0, 300), seed, 5 if seed < loose else 2)
        for seed in range(300)
    )
    components_df = jaccard_components(
        documents(rows + rows[-5:]), 3, 0.9, slice_nodes=20
    )
    assert Counter(collect_sorted_rows(components_df)) == brute_force_jaccard_join(
        rows + rows[-5:], 3, "0.9"
    )
    assert tile_dfs[0].select("tile").distinct().count() == (5 if loose else 0)


def test_drop_near_duplicates_keeps_one_row_per_component(documents):
    long_text = prose(5, 180_000)
    expected = [
        (1, prose(1)),
        (3, prose(2)),
        (3, prose(3)),
        (4, None),
        (4, None),
        (5, ""),
        (6, long_text),
        (None, prose(4)),
    ]
    duplicates = [
        (2, prose(1).upper().lower()),
        (None, prose(1)),
        (3, prose(2)),
        (7, perturb_text(long_text, 0, 50)),
        (None, prose(4)),
    ]

    def make_df(rows):
        return documents([(*row, "en", None) for row in rows])

    assert collect_sorted_rows(
        drop_near_duplicates(make_df(duplicates + expected))
    ) == collect_sorted_rows(make_df(expected))


def test_handles_empty_input_and_blank_texts(documents):
    assert drop_near_duplicates(documents([])).count() == 0
    assert collect_sorted_rows(
        jaccard_components(documents(make_document_rows([None, " "])))
    ) == [(0, 0, 0, 0), (1, 0, 1, 0)]
