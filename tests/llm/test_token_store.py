import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.errors import InvalidLayoutError, MalformedFileError
from tallyhouse.llm.token_format import (
    BLOCK_IDS,
    TokenFile,
    TokenFileWriter,
    required_bit_width,
    pack,
    unpack,
)
from tallyhouse.llm.token_store import (
    MANIFEST,
    TokenStore,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, prose


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_big_integer_encoding(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 150), 2**bits - 1)
    packed = pack(ids, bits)
    assert packed == sum(
        int(value) << bits * i for i, value in enumerate(ids)
    ).to_bytes(192 * bits // 8, "little")
    assert unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()


def test_required_bit_width_is_minimal():
    assert [
        required_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


def serialize_token_ids(ids: np.ndarray, bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits)
    writer.append([None, 4], ids[:5000], np.array([0, 10, 5000]))
    writer.append([7], ids[5000:], np.array([0, len(ids) - 5000]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("count", [3 * BLOCK_IDS, 3 * BLOCK_IDS + 1])
def test_token_file_supports_range_reads(count):
    ids = np.random.default_rng(0).integers(0, 2**17, count)
    content = serialize_token_ids(ids, 17)
    token_file = TokenFile(pa.BufferReader(content))
    assert len(content) < count * 17 / 8 + 400
    for start, stop in [
        (0, count),
        (0, 0),
        (count, count),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (BLOCK_IDS, 2 * BLOCK_IDS),
    ]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert token_file.document(4).tolist() == ids[10:5000].tolist()


def test_detects_corrupt_blocks_and_truncation_on_read():
    # The file is deliberately corrupted for the test.
    content = bytearray(serialize_token_ids(np.arange(3 * BLOCK_IDS), 16))
    content[2 * BLOCK_IDS + 5] ^= 1
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.ids(1, 3).tolist() == [1, 2]
    with pytest.raises(MalformedFileError, match="block 1"):
        token_file.ids(0, BLOCK_IDS + 1)
    with pytest.raises(MalformedFileError, match="cut off"):
        TokenFile(pa.BufferReader(content[:-1]))


def store_order(row: tuple[int | None, list[int]]) -> tuple:
    doc_id = row[0]
    encoded = np.array(row[1], "<u2").tobytes()
    return doc_id is not None, doc_id, zlib.crc32(encoded), encoded


@pytest.mark.parametrize("files", [1, 5])
def test_store_contains_reference_token_ids_in_order(
    spark, documents, library_ids, tmp_path, files
):
    rows = make_document_rows(map(prose, range(60))) + EDGE_CASE_ROWS
    path = str(tmp_path / "token store")
    write_token_store(documents(rows), path, files=files)
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "token store" / "tokens-00000000-lost.bin").write_bytes(b"half")

    expected = [(doc_id, [*library_ids(text), 0]) for doc_id, text, *_ in rows]
    expected.sort(key=store_order)
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    stored_rows = sorted(
        read_token_store(spark, path).collect(), key=lambda row: row.start
    )
    assert [
        (*row[:3], np.frombuffer(row.id_bytes, "<u4").tolist()) for row in stored_rows
    ] == [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(expected, offsets, strict=False)
    ]

    store = TokenStore(path)
    token_stream = [token for _, ids in expected for token in ids]
    assert (
        store.tokens == len(token_stream)
        and store.ids(7, len(token_stream) - 3).tolist() == token_stream[7:-3]
    )
    assert all(
        store.document(doc_id).tolist() == ids
        for doc_id, ids in expected
        if doc_id not in (None, 2000)
    )
    with pytest.raises(KeyError):
        store.document(500)


@pytest.mark.parametrize("hot_id", [None, 50])
def test_skewed_doc_id_is_spread_across_files(
    spark, documents, library_ids, tmp_path, hot_id
):
    rows = [
        (seed if seed < 100 else hot_id, prose(seed, 12), "en", "web")
        for seed in range(600)
    ]
    write_token_store(documents(rows), str(tmp_path), files=6)
    manifest_entries = json.loads((tmp_path / MANIFEST).read_text())["files"]
    assert (
        len(manifest_entries) == 6
        and max(entry["documents"] for entry in manifest_entries) < 170
    )

    expected = sorted(
        ((doc_id, [*library_ids(text), 0]) for doc_id, text, *_ in rows),
        key=store_order,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.id_bytes, "<u4").tolist()) for row in stored_rows
    ] == expected
    store = TokenStore(str(tmp_path))
    first_match_by_doc_id = dict(reversed(expected))
    assert all(
        store.document(doc_id).tolist() == first_match_by_doc_id[doc_id]
        for doc_id in range(100)
    )


def test_allows_empty_store_and_rejects_missing_store_or_overwrite(
    spark, documents, tmp_path
):
    with pytest.raises(InvalidLayoutError):
        read_token_store(spark, str(tmp_path))
    write_token_store(documents([]), str(tmp_path))
    assert (
        read_token_store(spark, str(tmp_path)).count()
        == TokenStore(str(tmp_path)).tokens
        == 0
    )
    with pytest.raises(InvalidLayoutError):
        write_token_store(documents([]), str(tmp_path))
