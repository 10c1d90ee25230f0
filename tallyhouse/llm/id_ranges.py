"""Range-partition documents by id into contiguous ranges with similar row counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _format_bigint_literals(values: Iterable[int | None]) -> str:
    return ", ".join(
        "bigint(NULL)" if value is None else f"{value}L" for value in values
    )


def integer_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal from a single SQL expression, regardless of its length."""
    return F.expr(f"array({_format_bigint_literals(values)})").cast("array<bigint>")


class IdRanges:
    """Split the sort ``keys`` into at most ``count`` ranges, by default one per shuffle partition.

    The keys are integers: ``doc_id``, followed by any tiebreaker columns. A boundary may fall between rows
    with the same id, so a heavily skewed id, including null, is spread across ranges like any other data.

    Spark's range partitioner resamples its boundaries on every run and evaluates its entire input to do so.
    Here it runs on the keys only, and the boundaries are stored. A row's range then depends only on its key
    columns, so it is stable across passes over the table and task retries. Nulls sort first.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        count = count or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_type = f"struct<{', '.join(f'{name} bigint' for name in keys.columns)}>"
        self._key = F.struct(*keys.columns).cast(key_type)
        by_partition = keys.repartitionByRange(count, *keys.columns).groupBy(
            F.spark_partition_id()
        )
        boundaries = [
            min_key
            for _, min_key in sorted(by_partition.agg(F.min(self._key)).collect())[1:]
        ]
        boundaries_sql = ", ".join(
            f"struct({_format_bigint_literals(boundary)})" for boundary in boundaries
        )
        self._cuts = F.expr(f"array({boundaries_sql})").cast(f"array<{key_type}>")
        self.count = len(boundaries) + 1

    @property
    def number(self) -> Column:
        """The index of the row's range, found by binary search."""
        steps = integer_array(
            2**power for power in reversed(range(self.count.bit_length()))
        ).cast("array<int>")

        def advance(low: Column, step: Column) -> Column:
            return F.when(
                F.get(self._cuts, low + step - 1) <= self._key, low + step
            ).otherwise(low)

        return F.aggregate(steps, F.lit(0), advance)

    def partition(self, df: DataFrame) -> DataFrame:
        """Add the ``id_range`` column and repartition into one partition per range."""
        return df.withColumn("id_range", self.number).repartitionById(
            self.count, F.col("id_range")
        )
