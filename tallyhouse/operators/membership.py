"""Check a large table's keys against another table's ids, avoiding a shuffle where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.broadcasts import fits_broadcast
from tallyhouse.operators.words import pack_ids


class IdLookup:
    """A lookup of a column's values for foreign key checks.

    The ids are broadcast directly if they fit, or else packed into 64-bit bitmaps, which fit up to 64 times
    as many. If that is still too large, the join shuffles and AQE splits skewed partitions.
    """

    def __init__(self, table: DataFrame, column: str = "id"):
        lookup_df = table.select(F.col(column).alias("known"))
        self.is_broadcast = fits_broadcast(lookup_df)
        if not self.is_broadcast and lookup_df.dtypes == [("known", "bigint")]:
            bitmap_df = (
                lookup_df.withColumns(pack_ids("known"))
                .groupBy("word")
                .agg(F.bit_or("bits"))
            )
            if fits_broadcast(bitmap_df):
                lookup_df = bitmap_df.toDF("known", "known_bits")
                self.is_broadcast = True
        self._known = F.broadcast(lookup_df) if self.is_broadcast else lookup_df

    def unknown_rows(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is null or missing from the lookup."""
        return df.join(self._known, self._holds(key), "left_anti")

    def flag_unknown(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for unmatched keys. The lookup ids must be unique."""
        return df.join(self._known, self._holds(key), "left").select(
            *df.columns, F.isnull("known").alias(flag_col)
        )

    def _holds(self, key: str) -> Column:
        if "known_bits" not in self._known.columns:
            return F.col(key) == F.col("known")
        packed_key = pack_ids(key)
        return (packed_key["word"] == F.col("known")) & (
            packed_key["bits"].bitwiseAND(F.col("known_bits")) != 0
        )
