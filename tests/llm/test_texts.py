"""Test the vectorised text helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.tasks import iter_text_slices
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\x00é😀", max_size=30), min_size=1, max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_slices_preserve_whole_texts_and_match_regex_word_split(texts, max_bytes):
    actual = []
    for text_slice in iter_text_slices(pa.array(["skipped", *texts])[1:], max_bytes):
        assert len(text_slice.data) <= max_bytes or len(text_slice) == 1
        words = text_slice.words()
        decoded_words = [
            text_slice.data[start:end].decode()
            for start, end in zip(words.starts, words.ends, strict=True)
        ]
        actual += [
            decoded_words[words.offsets[i] : words.offsets[i + 1]]
            for i in range(len(text_slice))
        ]
    assert actual == [split_words(text) for text in texts]


def test_word_hashes_depend_on_every_byte_and_ignore_context():
    words = ["\x00" * length for length in range(1, 30)]
    words += [
        "a" * i + "b" + "a" * (length - i)
        for length in range(40)
        for i in range(length + 1)
    ]
    words += [
        "12345678abcdefghABCDEFGH",
        "12345678ABCDEFGHabcdefgh",
        "abcdefgh12345678ABCDEFGH",
    ]
    (text_slice,) = iter_text_slices(
        pa.array([" ".join(words), "\n".join(reversed(words))])
    )
    forward_hashes, reversed_hashes = np.split(text_slice.words().hashes, 2)
    assert len(set(forward_hashes)) == len(words)
    assert forward_hashes.tolist() == reversed_hashes[::-1].tolist()
