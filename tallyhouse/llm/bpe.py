"""Byte-level BPE encoding and decoding, using forced-boundary splitting.

Two adjacent bytes that never occur together in a vocabulary token cannot be merged, so there must be a
token boundary between them. Texts are split at all such pairs and at the pre-tokenizer's word boundaries.
The resulting fragments are short and highly repetitive, so each distinct fragment is encoded once and the
token ids are concatenated. The output matches the tokenizers library, and no shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    as_binaries,
    to_list_array,
    bounded_slices,
    distinct,
    from_binary_array,
    lengths_to_offsets,
)
from tallyhouse.llm.tasks import SLICE_BYTES, ship_package, with_text_columns
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokenization import FragmentEncoder

# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# English contraction suffixes that the byte-level pre-tokenizer splits off.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each full text.

    Null and empty texts produce no tokens. Special tokens are recognised in the text but never inserted.
    When a merge applies at several positions, the leftmost is applied first. Rows are encoded
    independently, and all rows (including duplicates) and other columns are preserved.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer))
    return with_text_columns(
        docs,
        lambda texts: {"ids": to_list_array(*codec.value.encode(texts))},
        "ids array<int>",
    )


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null arrays are treated as empty, and null or unknown ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """
    ship_package(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer))

    def decode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for start, stop in bounded_slices(offsets, SLICE_BYTES):
                ids = id_lists[start:stop].flatten().fill_null(-1).to_numpy()
                yield codec.value.decode(
                    ids, offsets[start : stop + 1] - offsets[start]
                )

    return df.drop("decoded").withColumn(
        "decoded", F.arrow_udf(decode_slices, "string")("ids")
    )


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode in one pass, adding ``id_bytes`` (little-endian 32-bit token ids) and ``decoded``."""
    codec = docs.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer))

    def encode_and_decode(texts: Texts) -> dict:
        ids, offsets = codec.value.encode(texts)
        return {
            "id_bytes": as_binaries(ids, offsets),
            "decoded": codec.value.decode(ids, offsets),
        }

    return with_text_columns(docs, encode_and_decode, "id_bytes binary, decoded string")


class BytePairCodec(FragmentEncoder):
    """Byte-level BPE splitting, merging and decoding for one vocabulary."""

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(
            json.loads(self.definition)["model"],
            self.added_tokens,
            self.vocabulary_size,
        )

    @cached_property
    def _kinds(self) -> _CharacterClassifier:
        return _CharacterClassifier()

    @cached_property
    def _added_token(self) -> re.Pattern:
        return re.compile(
            b"|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )

    def forced_cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any token."""
        data = texts.translated()
        return self._vocabulary.never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )

    def cuts(self, texts: Texts) -> np.ndarray:
        added_token_spans = [
            match.span()
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._added_token.finditer(texts.data, start, end)
        ]
        boundaries = np.zeros(len(texts.data) + 1, bool)
        boundaries[texts.offsets] = boundaries[np.array(added_token_spans, int)] = True
        split_mask = _find_word_starts(texts, self._kinds.of_bytes(texts), boundaries)
        split_mask[1:-1] |= self.forced_cuts(texts)
        for start, end in added_token_spans:
            split_mask[start + 1 : end] = False
        return split_mask

    def encode_fragments(self, fragments: list[bytes]) -> list[list[int]]:
        added_tokens = self.added_tokens
        merge = self._vocabulary.merge
        return [
            [added_tokens[fragment]] if fragment in added_tokens else merge(fragment)
            for fragment in fragments
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of token ids to a string."""
        lookup_ids = np.where(
            (ids >= 0) & (ids < self.vocabulary_size), ids, self.vocabulary_size
        )
        data, token_offsets = from_binary_array(
            self._vocabulary.spellings.take(lookup_ids), np.uint8
        )
        spans = pairwise(token_offsets[offsets].tolist())
        return pa.array(
            [
                data[start:end].tobytes().decode(errors="replace")
                for start, end in spans
            ],
            pa.string(),
        )


class _Vocabulary:
    """Lookup tables for token bytes, unmergeable byte pairs and merge ranks."""

    def __init__(self, model: dict, added_tokens: dict[bytes, int], size: int):
        vocab = model["vocab"]
        bytes_to_id = {
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace"): token_id
            for token, token_id in vocab.items()
        }
        id_to_bytes = {
            token_id: token
            for token, token_id in [*bytes_to_id.items(), *added_tokens.items()]
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(size + 1)],
            pa.large_binary(),
        )
        self.never_joined = np.ones(2**16, bool)
        self.never_joined[
            [
                first << 8 | second
                for token in bytes_to_id
                for first, second in pairwise(token)
            ]
        ] = False
        self._byte_ids = [bytes_to_id[bytes([byte])] for byte in range(256)]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

    def merge(self, fragment: bytes) -> list[int]:
        """Apply merges in rank order. A heap over a linked list keeps this O(n log n), even for huge fragments."""
        merges = self._merges
        tokens = [None, *(self._byte_ids[byte] for byte in fragment), None]
        prev_index = list(range(-1, len(tokens)))
        next_index = list(range(1, len(tokens) + 1))
        heap = [
            (merges[pair], left)
            for left, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_index[left]
            if merges.get((tokens[left], tokens[right])) != merge:
                continue
            tokens[left], tokens[right] = merge[1], None
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for start in (prev_index[left], left):
                if next_merge := merges.get((tokens[start], tokens[next_index[start]])):
                    heapq.heappush(heap, (next_merge, start))
        return [token for token in tokens if token is not None]


class _CharacterClassifier:
    """Classify characters as letters, numbers, symbols or whitespace.

    Each character is checked once against the library's pre-tokenizer, so both use the same Unicode version.
    """

    def __init__(self):
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._of_ascii = bytes(map(self._ask, range(128))) + bytes(128)
        self._of_point = np.full(0x110000, _UNSEEN, np.uint8)

    def _ask(self, codepoint: int) -> int:
        samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        return next(
            (
                char_class
                for char_class, sample in samples.items()
                if len(self._split(sample + chr(codepoint))) == 1
            ),
            _SPACE,
        )

    def of_bytes(self, texts: Texts) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        data = texts.translated()
        char_classes = texts.translated(self._of_ascii).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for codepoint in distinct(
            codepoints[self._of_point[codepoints] == _UNSEEN]
        ).tolist():
            self._of_point[codepoint] = self._ask(codepoint)
        char_classes[non_ascii] = self._of_point[codepoints][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes


def _find_word_starts(
    texts: Texts, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of where the byte-level pre-tokenizer starts a word in each segment between ``boundaries``.

    A word is a run of one character class. The last whitespace character before a word is split from its run,
    and prefixes the word if it is an ASCII space. A contraction at the start of a word becomes a separate word.
    """
    data = texts.translated()
    starts = boundaries.copy()
    starts[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    starts[1:-1] &= ~is_prefix_space
    starts[:-2] |= is_prefix_space
    other_whitespace = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    while (is_continuation_byte := data[other_whitespace] >> 6 == 0b10).any():
        other_whitespace -= is_continuation_byte
    starts[other_whitespace] = True

    for match in _CONTRACTION.finditer(texts.data):
        start, end = match.span()
        if starts[start] and not (boundaries[start + 1] or boundaries[end - 1]):
            starts[start + 1], starts[end] = False, True
    return starts
