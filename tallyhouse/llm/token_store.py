"""Write a corpus as bit-packed token files in ``doc_id`` order, and read it back with or without Spark.

Each id range is written by one task to one file, using the ``token_format`` layout. Every task attempt
uses a unique file name, and a manifest listing the successful attempts is committed last. An executor
failure can therefore leave an orphaned file, but never a partially written store. Executors access the
files through Arrow file systems, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidLayoutError
from tallyhouse.files import Location
from tallyhouse.llm.arrays import as_binaries, bounded_slices, from_binary_array
from tallyhouse.llm.id_ranges import IdRanges
from tallyhouse.llm.tasks import ship_package, with_text_columns
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_format import TokenFile, TokenFileWriter, required_bit_width
from tallyhouse.llm.tokenization import ID_TYPE, LibraryEncoder
from tallyhouse.operators.frames import create_literal_df

MANIFEST = "manifest.json"

_ID_BATCH_SIZE = 2**18
_MAX_OPEN_FILES = 64


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    files: int | None = None,
) -> None:
    """Tokenize each full text, append ``end_id``, and store the ids at the minimum bit width for the vocabulary.

    Writes at most ``files`` files, by default one per shuffle partition. A null or empty text is stored as
    just ``end_id``. Null ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all stored,
    ordered by the CRC-32 of their encoded bytes and then by the bytes. They may span files, and are only
    guaranteed to share a file if their text is also identical. Other columns are ignored. An empty input
    produces a store with no token files. Raises ``InvalidLayoutError`` if the store already exists.
    """
    folder = Location(docs_df.sparkSession, path)
    encoder = LibraryEncoder(tokenizer)
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    if (folder / MANIFEST).exists():
        raise InvalidLayoutError(f"{path} already holds a token store")
    folder.create_folder()
    bits = required_bit_width(encoder.vocabulary_size)
    shuffle_dtype = np.min_scalar_type(encoder.vocabulary_size - 1)
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def encode(texts: Texts) -> dict:
        ids, offsets = broadcast_encoder.value.encode(texts)
        terminated_ids = np.insert(ids.astype(shuffle_dtype), offsets[1:], end_id)
        return {"ids": as_binaries(terminated_ids, offsets + np.arange(len(offsets)))}

    encoded_df = with_text_columns(
        docs_df.selectExpr("bigint(doc_id) AS doc_id", "text"), encode, "ids binary"
    ).drop("text")
    # Checksums are uniformly distributed, so estimate range boundaries from random values to avoid reading the text.
    estimated_keys_df = docs_df.select(
        F.col("doc_id").cast("bigint"), F.floor(F.rand(0) * 2**32).alias("checksum")
    )
    file_stats_df = (
        IdRanges(estimated_keys_df, files)
        .partition(encoded_df.withColumn("checksum", F.crc32("ids")))
        .sortWithinPartitions("doc_id", "checksum", "ids")
        .mapInArrow(
            partial(_write_file, folder.uri, bits, shuffle_dtype),
            "name string, documents bigint, tokens bigint, last_doc_id bigint",
        )
    )
    entries = [row.asDict() for row in sorted(file_stats_df.collect())]
    for entry, end in zip(
        entries, accumulate(entry["tokens"] for entry in entries), strict=True
    ):
        entry["start"] = end - entry["tokens"]
    manifest = {
        "tokenizer": encoder.version,
        "bits": bits,
        "end_id": end_id,
        "files": entries,
    }
    folder.create_file(MANIFEST, json.dumps(manifest, indent=1))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``id_bytes``.

    Token ids include the end id and are encoded as little-endian 32-bit integers. A corrupt block fails the read.
    """
    folder = Location(spark, path)
    if not (folder / MANIFEST).exists():
        raise InvalidLayoutError(f"{path} holds no complete token store")
    ship_package(spark)
    entries = json.loads((folder / MANIFEST).read_bytes())["files"]
    files_df = create_literal_df(
        spark, map(itemgetter("name", "start"), entries), "name string, start bigint"
    )
    return files_df.repartitionByRange(max(len(entries), 1), "start").mapInArrow(
        partial(_read_files, folder.uri),
        "doc_id bigint, start bigint, n_tokens bigint, id_bytes binary",
    )


class TokenStore:
    """Random-access reader for training processes. ``path`` is absolute or a URI; no Spark session is required."""

    def __init__(self, path: str):
        folder = _open_folder(path)
        with folder.open_input_stream(MANIFEST) as stream:
            self._entries = json.load(stream)["files"]
        self._identified = [
            entry for entry in self._entries if entry["last_doc_id"] is not None
        ]
        self._file = lru_cache(_MAX_OPEN_FILES)(
            lambda name: TokenFile(folder.open_input_file(name))
        )
        self.tokens = sum(entry["tokens"] for entry in self._entries)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, across document and file boundaries."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"{start} to {stop} is not within {self.tokens} tokens")
        chunks = [np.zeros(0, ID_TYPE)]
        while start < stop:
            entry = self._entries[
                bisect_right(self._entries, start, key=itemgetter("start")) - 1
            ]
            end = min(stop, entry["start"] + entry["tokens"])
            chunks.append(
                self._file(entry["name"]).ids(
                    start - entry["start"], end - entry["start"]
                )
            )
            start = end
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching ``doc_id``, including its end id."""
        file_index = bisect_left(
            self._identified, doc_id, key=itemgetter("last_doc_id")
        )
        if file_index == len(self._identified):
            raise KeyError(doc_id)
        return self._file(self._identified[file_index]["name"]).document(doc_id)


def _open_folder(uri: str) -> FileSystem:
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, file_system)


def _write_file(
    uri: str, bits: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = (
        f"tokens-{first_batch['id_range'][0].as_py():08d}-{uuid.uuid4().hex[:12]}.bin"
    )
    with _open_folder(uri).open_output_stream(file_name) as stream:
        writer = TokenFileWriter(stream, bits)
        for batch in chain([first_batch], batches):
            ids, offsets = from_binary_array(batch["ids"], id_type)
            for start, stop in bounded_slices(offsets, _ID_BATCH_SIZE):
                doc_ids = batch["doc_id"][start:stop].to_pylist()
                writer.append(
                    doc_ids,
                    ids[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1],
                )
        writer.finish()
    last_doc_id = pa.array([max(writer.doc_ids, default=None)], pa.int64())
    counts = {"documents": [len(writer.lengths)], "tokens": [sum(writer.lengths)]}
    yield pa.record_batch({"name": [file_name], **counts, "last_doc_id": last_doc_id})


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_folder(uri).open_input_file(entry["name"]) as stream:
            token_file = TokenFile(stream)
            doc_ids = pa.concat_arrays(
                [
                    pa.nulls(token_file.unidentified, pa.int64()),
                    pa.array(token_file.doc_ids),
                ]
            )
            for start, stop in bounded_slices(token_file.offsets, _ID_BATCH_SIZE):
                offsets = token_file.offsets[start : stop + 1]
                columns = {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "id_bytes": as_binaries(
                        token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
                yield pa.record_batch(columns)
