"""Tokenize texts with byte-level BPE, deduplicating and caching text fragments to avoid re-encoding them."""

from __future__ import annotations

import hashlib
import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import as_binaries, from_binary_array
from tallyhouse.llm.texts import NOT_SPACE, Texts, byte_class

DEFAULT_FILE = "byte_bpe_50k.json"
# The dtype of token ids stored in a binary column.
ID_TYPE = np.dtype("<u4")

# Per-worker cache limits. They affect performance only, never results.
_MEMORY_SLOTS = 2**23
_MEMORY_FRAGMENTS = 2**21
_MEMORY_BYTES = 2**25


def default_tokenizer_path() -> str:
    """Return the path to ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class FragmentEncoder(ABC):
    """Splits texts at guaranteed token boundaries, encodes each fragment independently, and concatenates the ids.

    The tokenizer file, in ``tokenizers`` library format, is read on the driver. Encoders are meant to be
    broadcast and build their lookup tables lazily. Anything other than plain byte-level BPE is rejected,
    since splitting would be unsafe. The file's truncation and padding settings are ignored.
    """

    def __init__(self, path: str | None = None):
        path = Path(path or default_tokenizer_path())
        self.definition = path.read_text(encoding="utf-8")
        self.version = (
            f"{path.stem}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )
        config = json.loads(self.definition)
        _require_plain_byte_level(config, path)
        self.added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.vocabulary_size = 1 + max(
            *config["model"]["vocab"].values(), *self.added_tokens.values()
        )

    @abstractmethod
    def cuts(self, texts: Texts) -> np.ndarray:
        """Return a boolean mask of fragment starts, with one element per byte plus one for the end of the data."""

    @abstractmethod
    def encode_fragments(self, fragments: list[bytes]) -> list[list[int]]:
        """Return the token ids of each fragment."""

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        is_boundary = self.cuts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = as_binaries(texts.translated(), boundaries).dictionary_encode()
        encoded = self._memory.recall(fragments.dictionary, self.encode_fragments)
        ids, offsets = from_binary_array(encoded.take(fragments.indices), ID_TYPE)
        return ids, offsets[np.searchsorted(boundaries, texts.offsets)]

    @cached_property
    def _memory(self) -> FragmentCache:
        return FragmentCache()


class FragmentCache:
    """Caches each fragment's token ids in fixed-size flat arrays. The cache is cleared when full.

    Lookups are direct-mapped: a fragment's hash selects one entry, and a byte comparison detects collisions.
    """

    def __init__(
        self,
        num_slots: int = _MEMORY_SLOTS,
        max_entries: int = _MEMORY_FRAGMENTS,
        size: int = _MEMORY_BYTES,
    ):
        self._entry_at = np.zeros(num_slots, np.int32)
        # One row for the fragments and one for their token ids. Entry 0 is the empty fragment.
        self._data = np.zeros((2, size), np.uint8)
        self._offsets = np.zeros((2, max_entries + 1), np.int64)
        self._used = 1

    def recall(
        self, fragments: pa.Array, encode: Callable[[list[bytes]], list[list[int]]]
    ) -> pa.Array:
        """Return each fragment's token ids as bytes. Only cache misses are passed to ``encode``."""
        data, offsets = from_binary_array(fragments, np.uint8)
        slots = Texts(data.tobytes(), offsets).hash_spans(
            offsets[:-1], offsets[1:]
        ) % len(self._entry_at)
        entries = self._entry_at[slots]
        cache_columns = map(as_binaries, self._data, self._offsets[:, : self._used + 1])
        cached_fragments, cached_ids = (
            column.take(entries) for column in cache_columns
        )
        misses = pc.indices_nonzero(
            pc.not_equal(cached_fragments, fragments)
        ).to_numpy()

        id_lists = pa.array(
            encode(fragments.take(misses).to_pylist()), pa.large_list(pa.uint32())
        )
        encoded = as_binaries(
            id_lists.values.to_numpy().astype(ID_TYPE), id_lists.offsets.to_numpy()
        )
        self._remember(slots[misses], fragments.take(misses), encoded)
        order = np.arange(len(fragments))
        order[misses] = len(fragments) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, encoded]).take(order)

    def _remember(self, slots: np.ndarray, *columns: pa.Array) -> None:
        start, stop = self._used, self._used + len(slots)
        for column, buffer, buffer_offsets in zip(
            columns, self._data, self._offsets, strict=True
        ):
            data, offsets = from_binary_array(column, np.uint8)
            if stop >= len(buffer_offsets) or buffer_offsets[start] + len(data) > len(
                buffer
            ):
                self._entry_at[:], self._used = 0, 1
                return
            buffer_offsets[start : stop + 1] = buffer_offsets[start] + offsets
            buffer[buffer_offsets[start] : buffer_offsets[stop]] = data
        self._entry_at[slots], self._used = np.arange(start, stop), stop


class LibraryEncoder(FragmentEncoder):
    """Delegates fragment encoding to the ``tokenizers`` library.

    Splits only where the library's pre-tokenizer regex ends a word regardless of context: before whitespace
    that follows a non-whitespace character, and before punctuation that follows a letter or digit.
    """

    _ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
    # Lead bytes of the two- and three-byte UTF-8 sequences that may encode non-ASCII whitespace.
    _SHORT_LEADS, _LONG_LEADS = byte_class(rb"\xC2"), byte_class(rb"[\xE1-\xE3]")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _punctuation(self) -> bytes:
        punctuation = set(string.punctuation.encode()).difference(*self.added_tokens)
        return bytes(byte in punctuation for byte in range(256))

    def cuts(self, texts: Texts) -> np.ndarray:
        non_space = texts.translated(NOT_SPACE).view(bool)
        mask = np.zeros(len(non_space) + 1, bool)
        mask[1:-1] = non_space[:-1] & ~non_space[1:]
        mask[2:] &= texts.translated(self._SHORT_LEADS)[:-1] == 0
        mask[3:] &= texts.translated(self._LONG_LEADS)[:-2] == 0
        mask[1:-1] |= (
            texts.translated(self._ALPHANUMERIC)[:-1]
            & texts.translated(self._punctuation)[1:]
        ).view(bool)
        return mask

    def encode_fragments(self, fragments: list[bytes]) -> list[list[int]]:
        return [
            self._tokenizer.encode(fragment.decode(), add_special_tokens=False).ids
            for fragment in fragments
        ]


def _require_plain_byte_level(config: dict, path: Path) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
