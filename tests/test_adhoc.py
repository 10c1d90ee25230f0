import pytest

from tallyhouse.errors import QueryAnalysisError, QueryRejectedError
from tallyhouse.models.declarations import VERSION_DOWNLOADS
from tallyhouse.warehouse.adhoc import read_only_sql, get_referenced_tables
from tallyhouse.warehouse.store import RAW, STAGING, Warehouse
from tests.support import day, collect_sorted_rows


@pytest.fixture
def ask(spark, warehouse):
    warehouse.replace(STAGING, "stg_crates", spark.range(3))
    return lambda query: collect_sorted_rows(read_only_sql(warehouse, query))


@pytest.mark.parametrize(
    "text",
    [
        "  select count(*) from STG_CRATES;",
        "-- a note\nWITH c AS (SELECT * FROM staging.stg_crates) SELECT count(*) FROM c",
        "SELECT count('; DROP TABLE x; TRANSFORM USING') FROM stg_crates",
        "SELECT count(*) FROM stg_crates; -- a note; and more\n/* the; end */",
        "SELECT count('; -- no note') FROM stg_crates; -- a note",
        "WITH stg_crates AS (SELECT id + 1 AS id FROM stg_crates) SELECT max(id) FROM stg_crates -- a note",
    ],
)
def test_executes_single_read_only_query(ask, text):
    assert ask(text) == [(3,)]


# These statements are synthetic test inputs and must never execute.
@pytest.mark.parametrize(
    "text",
    [
        "",
        "DROP VIEW stg_crates",
        "INSERT INTO stg_crates VALUES (9)",
        "WITH c AS (SELECT 9) INSERT INTO stg_crates SELECT * FROM c",
        "FROM stg_crates INSERT INTO stg_crates SELECT id",
        "SELECT 1; INSERT INTO stg_crates VALUES (9)",
        "EXECUTE IMMEDIATE 'INSERT INTO stg_crates VALUES (9)'",
        "BEGIN INSERT INTO stg_crates VALUES (9); END",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM (id) USING 'cat' FROM stg_crates",
        "WITH t AS (SELECT TRANSFORM (id) USING 'cat' AS x FROM stg_crates) SELECT (SELECT max(x) FROM t)",
        "SELECT 1 WHERE EXISTS (SELECT TRANSFORM (id) USING 'cat' FROM stg_crates)",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime')",
        "SELECT try_reflect('java.lang.System', 'nanoTime')",
    ],
)
def test_rejects_unsafe_or_empty_statements(ask, text):
    ask("SELECT * FROM stg_crates")
    with pytest.raises(QueryRejectedError):
        ask(text)
    assert ask("SELECT count(*) FROM stg_crates") == [(3,)]


def test_propagates_analysis_errors(ask):
    with pytest.raises(QueryAnalysisError, match="nothing"):
        ask("SELECT nothing FROM stg_crates")


@pytest.mark.parametrize("name", ["stg_leaks", "staging.stg_leaks"])
def test_table_names_are_scoped_to_one_call(spark, warehouse, tmp_path, name):
    warehouse.replace(STAGING, "stg_leaks", spark.range(3))
    tables_before = spark.catalog.listTables()
    assert read_only_sql(
        warehouse, f"SELECT * FROM {name} ORDER BY id DESC"
    ).collect() == [(2,), (1,), (0,)]
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(QueryAnalysisError, match="stg_leaks"):
        read_only_sql(
            Warehouse(spark, str(tmp_path / "empty")), f"SELECT * FROM {name}"
        )


def test_referenced_tables_include_only_relations(spark):
    query = "WITH c AS (TABLE A) SELECT d, 'FROM e', (SELECT max(x) FROM marts.b) FROM c -- FROM f"
    assert get_referenced_tables(spark, query) == {"a", "marts.b", "c"}


def test_dropping_catalog_database_preserves_table_data(spark, ask):
    for _ in range(2):
        spark.sql("DROP DATABASE IF EXISTS staging CASCADE")
        assert ask("SELECT count(*) FROM staging.stg_crates") == [(3,)]


def test_queries_read_latest_data_across_layers(spark, warehouse, frame, ask):
    warehouse.history.append(frame(VERSION_DOWNLOADS.schema))
    assert ask("SELECT date FROM staging.stg_version_downloads") == []
    warehouse.history.append(
        frame(VERSION_DOWNLOADS.schema, [(1, 2, day("2025-01-01"))])
    )
    assert ask("SELECT * FROM staging.stg_version_downloads") == [
        (1, 2, day("2025-01-01"))
    ]
    for row_count in (1, 2):
        warehouse.replace(RAW, "crates", spark.range(row_count))
        assert ask("SELECT count(*) FROM raw.crates") == [(row_count,)]
