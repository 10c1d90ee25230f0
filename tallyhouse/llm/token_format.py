"""A binary file format for fixed-width, bit-packed token ids with random access.

All numbers are little-endian. The file layout is:

1. Blocks of ``BLOCK_IDS`` ids, packed least significant bit first. The last is zero-padded to a multiple of 64 ids.
2. The byte offset of each block plus the end offset, then each block's CRC-32, all as int64.
3. The token offset of each document plus the end offset, then the document ids in ascending order, as int64.
   Documents with a null id come first and are omitted from the document id list.
4. A footer with the bit width and the token, document and document id counts as int64, followed by ``MAGIC``.
"""

from __future__ import annotations

import struct
import zlib
from array import array

import numpy as np
import pyarrow as pa

from tallyhouse.errors import MalformedFileError
from tallyhouse.llm.arrays import lengths_to_offsets

MAGIC = b"TALLYID1"
BLOCK_IDS = 4096

_FOOTER = struct.Struct("<4q8s")
# A group of this size ends on a 64-bit word boundary for any bit width.
_IDS_PER_GROUP = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def _packing_layout(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and bit offset of each id in a group, and the indices of ids that span two words."""
    word_idx, bit_offsets = np.divmod(np.arange(_IDS_PER_GROUP) * bits, 64)
    return (
        word_idx,
        bit_offsets.astype(np.uint64),
        np.flatnonzero(bit_offsets + bits > 64),
    )


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, zero-padding the last group."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit {bits} bits")
    word_idx, bit_offsets, split_idx = _packing_layout(bits)
    groups = (
        np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP))
        .astype(np.uint64)
        .reshape(-1, _IDS_PER_GROUP)
    )
    words = np.bitwise_or.reduceat(
        groups << bit_offsets, np.searchsorted(word_idx, np.arange(bits)), axis=1
    )
    words[:, word_idx[split_idx] + 1] |= groups[:, split_idx] >> (
        64 - bit_offsets[split_idx]
    )
    return words.astype("<u8", copy=False).tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of ids, including any padding."""
    word_idx, bit_offsets, split_idx = _packing_layout(bits)
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    groups = words.take(word_idx, axis=1) >> bit_offsets
    groups[:, split_idx] |= words[:, word_idx[split_idx] + 1] << (
        64 - bit_offsets[split_idx]
    )
    return (groups & (2**bits - 1)).astype("<u4").ravel()


class TokenFileWriter:
    """Appends documents in ``doc_id`` order, keeping only the index and at most one partial block in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting = np.zeros(0, np.uint32)
        self._block_offsets = array("q", [0])
        self._checksums = array("q")
        self.lengths = array("q")
        self.doc_ids = array("q")

    def append(
        self, doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.doc_ids.extend(doc_id for doc_id in doc_ids if doc_id is not None)
        self.lengths.extend(np.diff(offsets).tolist())
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        offsets = lengths_to_offsets(self.lengths)
        for section in (self._block_offsets, self._checksums, offsets, self.doc_ids):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(
            _FOOTER.pack(
                self._bits, offsets[-1], len(self.lengths), len(self.doc_ids), MAGIC
            )
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = memoryview(pack(ids, self._bits))
        block_bytes = BLOCK_IDS * self._bits // 8
        for start in range(0, len(packed), block_bytes):
            block = packed[start : start + block_bytes]
            self._checksums.append(zlib.crc32(block))
            self._block_offsets.append(self._block_offsets[-1] + len(block))
        self._stream.write(packed)


class TokenFile:
    """Random-access reader that loads the index once, then reads only the blocks each request needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _FOOTER.size
        if index_end < 0 or not (
            footer := file.read_at(_FOOTER.size, index_end)
        ).endswith(MAGIC):
            raise MalformedFileError("the token file is cut off or of another format")
        self.bits, self.tokens, num_docs, num_doc_ids, _ = _FOOTER.unpack(footer)
        num_blocks = -(-self.tokens // BLOCK_IDS)
        *splits, num_entries = np.cumsum(
            [num_blocks + 1, num_blocks, num_docs + 1, num_doc_ids]
        )
        index = np.frombuffer(
            file.read_at(8 * num_entries, index_end - 8 * num_entries), "<i8"
        )
        self._block_offsets, self._checksums, self.offsets, self.doc_ids = np.split(
            index, splits
        )
        self.unidentified = num_docs - num_doc_ids

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this file."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"{start} to {stop} is not within {self.tokens} tokens")
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        bounds = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        )
        packed = memoryview(
            self._file.read_at(bounds[-1], self._block_offsets[start_block])
        )
        for block, checksum in enumerate(self._checksums[start_block:stop_block]):
            if zlib.crc32(packed[bounds[block] : bounds[block + 1]]) != checksum:
                raise MalformedFileError(
                    f"block {start_block + block} of the token file is damaged"
                )
        return unpack(packed, self.bits)[
            start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.ids(*self.offsets[self.unidentified + index :][:2])
