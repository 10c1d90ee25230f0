"""Incrementally maintain token totals by source, language and tokenizer version.

Every change is a signed delta: an insert adds a document and its tokens, a delete subtracts them, and
an update does both. Each batch of deltas is aggregated per group and merged into the stored totals, so
the cost scales with the batch size and the number of groups, not the corpus. Partial aggregation before
the shuffle keeps skewed sources cheap.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.files import Location
from tallyhouse.llm.tasks import with_text_columns
from tallyhouse.llm.tokenization import LibraryEncoder
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.scratch import TempParquet

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens`` (untruncated token count) and ``tokenizer`` (tokenizer file name and content hash).

    Null and empty texts have zero tokens. Existing columns with these names are replaced, and all rows are kept.
    """
    encoder = LibraryEncoder(tokenizer)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    counts = with_text_columns(
        docs,
        lambda texts: {"n_tokens": np.diff(broadcast_encoder.value.encode(texts)[1])},
        "n_tokens bigint",
    )
    return counts.drop("tokenizer").withColumn("tokenizer", F.lit(encoder.version))


def get_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for new documents from rows with ``GROUP_COLUMNS`` and ``n_tokens``. Null counts become 0."""
    return _to_signed_deltas(counts, 1)


def get_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for deleted documents, given their rows as originally inserted."""
    return _to_signed_deltas(counts, -1)


def get_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language changed."""
    return get_delete_deltas(before).unionByName(get_insert_deltas(after))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    group_cols = (F.col(name).cast("string") for name in GROUP_COLUMNS)
    return counts.select(
        *group_cols,
        F.expr(f"{sign}L AS documents"),
        F.expr(f"{sign}L * zeroifnull(n_tokens) AS tokens"),
    )


class TokenRollup:
    """Persisted token totals with a commit log of applied batches. Assumes a single writer.

    A commit writes a new snapshot of the totals, then a log entry referencing the snapshot and the batch.
    The entry is written atomically, so each batch is applied exactly once even if a run fails partway.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = Location(spark, path) / "totals"
        self._log = Location(spark, path) / "log"

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-empty group. Null is a valid source or language."""
        entries = self._entries()
        if not entries:
            return create_literal_df(self.spark, [], TOTALS_SCHEMA)
        latest = self._versions / json.loads(entries[-1].read_bytes())["totals"]
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(latest.path)

    def batches(self) -> DataFrame:
        """Return the ``sequence`` number and ``batch_id`` of each commit."""
        schema = "sequence bigint, batch_id string"
        if not self._log.exists():
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).json(
            self._log.path, pathGlobFilter="*.json", mode="FAILFAST"
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch to the totals and return True, or return False if ``batch_id`` is already committed.

        Rows are not deduplicated, and an empty batch is logged without changing the totals. A batch that
        subtracts more than a group contains is rejected entirely. The signature matches a ``foreachBatch`` sink.
        Batch ids start at 0 for each checkpoint, so any additional stream must prefix its ids with its name.
        """
        if not self.batches().filter(F.col("batch_id") == str(batch_id)).isEmpty():
            return False
        sequence = len(self._entries())
        updated = (
            self.totals()
            .unionByName(deltas.select(*GROUP_COLUMNS, "documents", "tokens"))
            .groupBy(*GROUP_COLUMNS)
            .agg(
                *(
                    F.zeroifnull(F.sum(name)).cast("bigint").alias(name)
                    for name in ("documents", "tokens")
                )
            )
            .filter("documents != 0 OR tokens != 0")
        )
        invalid_count = F.count_if(F.expr("documents <= 0 OR tokens < 0"))
        snapshot = TempParquet(
            updated,
            f"{sequence:010d}",
            parent=self._versions,
            observe={"overdrawn": invalid_count},
        )
        if num_invalid := snapshot.observed["overdrawn"]:
            snapshot.discard()
            raise ConstraintViolationError(
                "token totals",
                [f"batch {batch_id} deletes what {num_invalid} groups do not hold"],
            )
        entry = {
            "sequence": sequence,
            "batch_id": str(batch_id),
            "totals": snapshot.folder.name,
        }
        self._log.create_file(f"{sequence:010d}.json", json.dumps(entry))
        return True

    def _entries(self) -> list[Location]:
        return [entry for entry in self._log.children() if entry.name.endswith(".json")]
