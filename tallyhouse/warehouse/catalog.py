"""Describe warehouse tables and register them in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.models.schema import Model
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.warehouse.store import LAYERS, Warehouse


def list_tables(warehouse: Warehouse, layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """List the tables in the given layers with exact row counts, without reading any column data."""
    tables = {
        (layer, name): table
        for (layer, name), table in warehouse.tables().items()
        if layer in layers
    }
    tables_df = create_literal_df(
        warehouse.spark,
        [
            (table_id, layer, name.lower())
            for table_id, (layer, name) in enumerate(tables)
        ],
        "number int, table_schema string, table_name string",
    )
    tagged_dfs = [
        table.read().selectExpr(f"{table_id} AS number")
        for table_id, table in enumerate(tables.values())
    ]
    combined = union_all(
        [create_literal_df(warehouse.spark, [], "number int"), *tagged_dfs]
    )
    counts = combined.groupBy("number").agg(F.count("*").alias("row_count"))
    return (
        tables_df.join(counts, "number", "left")
        .drop("number")
        .fillna(0)
        .orderBy("table_schema", "table_name")
    )


def register_table(warehouse: Warehouse, layer: str, name: str) -> None:
    """Create or replace the catalog view ``layer.name`` over a table's current directory, for use by SQL clients."""
    table = warehouse.table(layer, name)
    types = dict(table.read().dtypes)
    if folder := table.current():
        columns = (f"`{column}`" for column in types)
        source_clause = f"FROM parquet.`{folder}`"
    else:
        columns = (f"CAST(NULL AS {types[column]}) AS `{column}`" for column in types)
        source_clause = "WHERE false"
    # Dropping a database deletes its location, so keep that location separate from the table data.
    location = warehouse.root / "_catalog" / layer
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION :path", {"path": location.path}
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {layer}.`{name}` AS SELECT {', '.join(columns)} {source_clause}"
    )


def data_dictionary(tables: Mapping[Model, DataFrame]) -> DataFrame:
    """List each model column with its data type, tests, observed null percentage and description."""
    columns = [(model, column) for model in tables for column in model.fields]
    column_metadata = create_literal_df(
        next(iter(tables.values())).sparkSession,
        [
            (
                model.name,
                column.name,
                column.data_type,
                ",".join(column.tests),
                column.description,
            )
            for model, column in columns
        ],
        "table_name string, column_name string, data_type string, rules string, description string",
    )

    def count_nulls(model: Model, df: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"'{name}', count(*) - count(`{name}`)" for name in model.column_types
        )
        return df.selectExpr(
            "count(*) AS rows", f"map({null_counts_sql}) AS nulls"
        ).selectExpr(
            f"'{model.name}' AS table_name",
            "explode(nulls) AS (column_name, nulls)",
            "rows",
        )

    null_counts = union_all(count_nulls(model, df) for model, df in tables.items())
    return column_metadata.join(null_counts, ["table_name", "column_name"]).select(
        "table_name",
        "column_name",
        "data_type",
        "rules",
        percent("nulls", "rows").alias("null_pct"),
        "description",
    )
