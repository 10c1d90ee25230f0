import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe
from tallyhouse.llm.tasks import iter_text_slices
from tallyhouse.llm.tokenization import FragmentCache, LibraryEncoder
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import collect_sorted_rows

# Fragments whose word and token boundaries depend on the adjacent text.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'stmdA1²Ⅷ!<|é中😀́\x00",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module", params=[bpe.BytePairCodec, LibraryEncoder])
def ids_of(request):
    encoder = request.param()

    def encode(texts: list[str]) -> list[list[int]]:
        encoded = map(encoder.encode, iter_text_slices(pa.array(texts)))
        return [
            token_ids.tolist()
            for flat_ids, offsets in encoded
            for token_ids in np.split(flat_ids, offsets[1:-1])
        ]

    return encode


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_matches_library_for_arbitrary_texts(ids_of, library_ids, texts):
    assert ids_of(texts) == list(map(library_ids, texts))


def test_encode_matches_library_for_edge_case_fragment_combinations(
    ids_of, library_ids
):
    texts = [
        a + b + c
        for a in TEXT_FRAGMENTS
        for b in TEXT_FRAGMENTS
        for c in ["", *TEXT_FRAGMENTS]
    ]
    texts += [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=2000))
        for seed in range(20)
    ]
    assert ids_of(texts) == list(map(library_ids, texts))


def test_encode_matches_library_for_long_texts_without_split_points(
    ids_of, library_ids
):
    texts = ["a" * 100_001, "=" * 50_000, " " * 20_000, "the" * 20_000, "12345" * 5000]
    assert ids_of(texts) == list(map(library_ids, texts))


def test_splits_words_at_byte_pairs_absent_from_vocabulary(library):
    (texts,) = iter_text_slices(pa.array(["theqzthe"]))
    assert not any("qz" in token or "zt" in token for token in library.get_vocab())
    assert np.flatnonzero(bpe.BytePairCodec().cuts(texts)).tolist() == [0, 4, 5, 8]


@pytest.mark.parametrize(
    "bounds",
    [(3, 100, 1000), (100, 8, 1000), (100, 100, 50)],
    ids=["slots", "entries", "bytes"],
)
def test_cache_reencodes_evicted_fragments(bounds):
    cache = FragmentCache(*bounds)
    rng = random.Random(0)
    cache_misses = []

    def encode(fragments: list[bytes]) -> list[list[int]]:
        cache_misses.extend(fragments)
        return list(map(list, fragments))

    for _ in range(100):
        fragments = [str(number).encode() for number in rng.sample(range(20), 4)]
        encoded = cache.recall(
            pa.array(fragments, pa.large_binary()), encode
        ).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
            map(list, fragments)
        )
    assert 20 < len(cache_misses) < 400


def test_edge_case_rows_round_trip(documents, library_ids):
    docs = documents(EDGE_CASE_ROWS)
    two_step_rows = bpe.decode(bpe.encode(docs)).collect()
    round_trip_rows = bpe.round_trip(docs).collect()
    assert len(two_step_rows) == len(round_trip_rows) == len(EDGE_CASE_ROWS)
    for row in two_step_rows:
        assert (row.ids, row.decoded, row.computed) == (
            library_ids(row.text),
            row.text or "",
            "extra",
        )
    for row in round_trip_rows:
        assert (np.frombuffer(row.id_bytes, "<u4").tolist(), row.decoded) == (
            library_ids(row.text),
            row.text or "",
        )


def test_decode_matches_library_for_arbitrary_ids(frame, library):
    rng = random.Random(0)
    candidate_ids = [*range(256), *range(0, 50_000, 200), *range(50_250, 50_265)]
    id_sequences = [rng.choices(candidate_ids, k=9) for _ in range(500)]
    decoded = bpe.decode(frame("ids array<int>", zip(id_sequences))).collect()
    assert len(decoded) == 500 and all(
        text == library.decode(ids, skip_special_tokens=False) for ids, text in decoded
    )
    edge_case_df = bpe.decode(
        frame("ids array<int>", [(None,), ([],), ([None, 64, -1, 10**6],)])
    )
    assert collect_sorted_rows(edge_case_df.select("decoded")) == [("",), ("",), ("a",)]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(documents):
    assert (
        bpe.decode(bpe.encode(documents([]))).collect()
        == bpe.round_trip(documents([])).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents([]),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
