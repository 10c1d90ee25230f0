"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.archives import DailyArchives

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return _sort_rows(map(tuple, df.collect()))


def write_archives(
    spark: SparkSession, archive_dir: Path, rows_by_date: dict[str, list[tuple]]
) -> DailyArchives:
    """Write one CSV archive of (version_id, downloads) rows per date."""
    archive_dir.mkdir(exist_ok=True)
    for date, rows in rows_by_date.items():
        csv_text = "".join(
            f"{version_id},{count}\n"
            for version_id, count in [("version_id", "downloads"), *rows]
        )
        (archive_dir / f"{date}.csv").write_text(csv_text)
    return DailyArchives(spark, str(archive_dir))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def run_duckdb_sql(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query over a directory's Parquet tables and return the column types and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return dict(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's columns, types and rows, ignoring order."""
    types, expected = run_duckdb_sql(data_dir, sql)
    assert dict(df.dtypes) == types
    actual = collect_sorted_rows(df.select(*types))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(actual, _sort_rows(expected), strict=True):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{list(types)}: {found} instead of {wanted}"


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (x is None, round(x, 6) if isinstance(x, float) else x) for x in row
        ],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
