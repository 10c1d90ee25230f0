"""Detect changes between two snapshots of a table.

A dump contains only the current state. Diffing it against the previous dump shows which releases were
deleted (the source of new orphans) and which packages changed ownership.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import Refused
from tallyhouse.models.schema import Model
from tallyhouse.warehouse.store import STAGING, Warehouse
from tallyhouse.warehouse.tables import SnapshotTable

_DIGEST_LENGTH = 64


def latest_changes(warehouse: Warehouse, model: Model) -> DataFrame:
    """Return the changes from the latest refresh of a staging snapshot table. See ``compare_snapshots``."""
    table = warehouse.table(STAGING, model.name)
    if not isinstance(table, SnapshotTable):
        raise Refused(f"{model.name} accumulates history and has no snapshots")
    return compare_snapshots(table.read(age=1), table.read(), model.key)


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the key of each ``added``, ``removed`` or ``changed`` row, along with its ``changed_columns``.

    The keys must be unique or cover all columns, in which case rows are deduplicated. Comparisons are
    null-safe. Long strings are compared by SHA-256 digest to avoid shuffling large values such as readmes.
    """
    value_columns = {
        name: data_type for name, data_type in new_df.dtypes if name not in keys
    }

    def to_key_value(df: DataFrame, alias: str) -> DataFrame:
        values = F.struct(
            *(
                _hash_if_long(column, data_type)
                for column, data_type in value_columns.items()
            )
        )
        keyed_df = df.select(F.struct(*keys).alias("key"), values.alias(alias))
        return keyed_df if value_columns else keyed_df.distinct()

    changed_names = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in value_columns
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_columns = F.when(change_type == "changed", F.concat_ws(",", *changed_names))
    return (
        to_key_value(old_df, "old")
        .join(to_key_value(new_df, "new"), "key", "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            "key.*",
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
    )


def _hash_if_long(name: str, data_type: str) -> Column:
    if data_type != "string":
        return F.col(name)
    return (
        F.when(F.octet_length(name) < _DIGEST_LENGTH, F.col(name))
        .otherwise(F.sha2(name, 256))
        .alias(name)
    )
