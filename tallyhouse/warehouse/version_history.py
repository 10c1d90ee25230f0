"""SCD Type 2 history of releases, which preserves deletions, yanks and licence changes across full refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import Refused
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.warehouse.store import MARTS, VERSION_HISTORY, Warehouse

TRACKED_COLUMNS = {
    "crate_id": "bigint",
    "num": "string",
    "yanked": "boolean",
    "license": "string",
    "crate_size": "bigint",
}

_VALIDITY_SCHEMA = (
    "version_id bigint, valid_from date, valid_to date, end_reason string"
)
_LAST_DUMP = "last_dump"


def update_version_history(
    warehouse: Warehouse, versions: DataFrame, dump_date: dt.date
) -> DataFrame:
    """Merge one dump's staged versions into the stored history and return the result.

    The history has one row per release and run of consecutive dumps with unchanged ``TRACKED_COLUMNS``. A row
    is valid from ``valid_from`` until ``valid_to``, the date of the dump in which it was ``changed`` or ``deleted``.
    A dump older than the last one is rejected. A dump with the same date replaces it, so reruns are idempotent.
    The rows and the last dump date are committed atomically.
    """
    table = warehouse.table(MARTS, VERSION_HISTORY)
    schema = ", ".join(
        [
            _VALIDITY_SCHEMA,
            *(f"{name} {data_type}" for name, data_type in TRACKED_COLUMNS.items()),
        ]
    )
    history_df = (
        table.read()
        if table.exists()
        else create_literal_df(warehouse.spark, [], schema)
    )
    if (
        last_dump_date := history_df.schema["valid_from"].metadata.get(_LAST_DUMP, "")
    ) > dump_date.isoformat():
        raise Refused(
            f"the dump of {dump_date} is older than that of {last_dump_date}, which is already recorded"
        )

    effective_date = F.lit(dump_date)
    tracked_struct = F.struct(*TRACKED_COLUMNS)
    prior_df = history_df.filter(F.col("valid_from") < effective_date)
    closed_df = prior_df.filter(F.col("valid_to") < effective_date)
    active_df = prior_df.filter(
        F.isnull("valid_to") | (F.col("valid_to") == effective_date)
    )
    joined_df = active_df.select(
        "version_id", "valid_from", tracked_struct.alias("old")
    ).join(
        versions.select(F.col("id").alias("version_id"), tracked_struct.alias("new")),
        "version_id",
        "full",
    )
    intervals_expr = f"""inline(IF(old = new, array(struct(valid_from, NULL, NULL, old)), array(
        struct(valid_from, DATE '{dump_date}', IF(new IS NULL, 'deleted', 'changed'), old),
        struct(DATE '{dump_date}' AS valid_from, NULL, NULL, new AS old)
    ))) AS (valid_from, valid_to, end_reason, state)"""
    updated_df = (
        joined_df.selectExpr("version_id", intervals_expr)
        .filter("state IS NOT NULL")
        .select("*", "state.*")
        .drop("state")
    )
    table.replace(
        closed_df.unionByName(updated_df).withMetadata(
            "valid_from", {_LAST_DUMP: dump_date.isoformat()}
        )
    )
    return table.read()
