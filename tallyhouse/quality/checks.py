"""Individual data tests. Each returns its failing rows or values, and passes if the result is empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.membership import IdLookup


def check_rows(df: DataFrame, failure_condition: Column, reason: str) -> DataFrame:
    """Return the rows that match a custom failure condition, with a ``failure_reason`` column."""
    return df.filter(failure_condition).withColumn("failure_reason", F.lit(reason))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per listed column that is null, with that column's name in ``column_name``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    has_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return df.filter(has_null).withColumn("column_name", F.explode(null_columns))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count in ``n_records``. Keys containing a null are ignored."""
    counts_df = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("n_records"))
    )
    return counts_df.filter("n_records > 1")


def check_relationship(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str = "id"
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent table."""
    return IdLookup(parent_df, parent_column).unknown_rows(
        child_df.filter(F.col(column).isNotNull()), column
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each non-null ``value`` that is not in the accepted list, with its row count in ``n_records``."""
    invalid_df = df.filter(~F.col(column).isin(*accepted_values))
    return invalid_df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n_records")
    )


def has_forbidden_name(column: str, forbidden_names: Sequence[str]) -> Column:
    """Return whether the lowercased column value is a forbidden name. No other normalisation is applied."""
    return F.lower(column).isin(*forbidden_names)
