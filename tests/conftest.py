from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.scratch import TempParquet
from tallyhouse.session import open_local_session
from tallyhouse.warehouse.store import Warehouse
from tests.odd_registry import (
    generate_edge_case_tables,
    with_previous_dump,
    write_export,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a non-UTC time zone to expose time zone dependencies. Failed tasks are retried, as on a cluster.
    session = open_local_session(
        4,
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.master": "local[4,2]",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the folder containing the Parquet exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("odd"), with_previous_dump(generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_literal_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def drafts(monkeypatch) -> list[tuple[str, int]]:
    """Record the purpose and row count of every ``TempParquet`` written during the test."""
    writes, original_init = [], TempParquet.__init__

    def record_write(temp_table, df, purpose="rows", **options):
        original_init(temp_table, df, purpose, **options)
        writes.append((purpose, temp_table.rows.count()))

    monkeypatch.setattr(TempParquet, "__init__", record_write)
    return writes


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of a ``with`` block."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
