"""End-to-end tests of the warehouse lifecycle, run through the CLI on a small dataset."""

import csv
import datetime as dt
import gzip
import re
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tallyhouse.models.declarations import MODELS, USERS
from tallyhouse.plans.refresh import Project, build, build_warehouse
from tallyhouse.plans.sql_steps import refresh_sql_marts, run_sql_tests
from tallyhouse.warehouse.store import MARTS, RAW, STAGING
from tests.support import day, final_plan, collect_sorted_rows, write_archives

# One placeholder value per data type. Every ID is 1, so all foreign keys resolve.
DEFAULT_VALUES_BY_TYPE = {
    "bigint": "1",
    "string": "x",
    "boolean": "f",
    "timestamp_ntz": "2024-01-01 00:00:00+02",
    "date": "2025-01-10",
}


def write_dump(root: Path, **overrides: list[dict]) -> str:
    """Write a dump and return its path. Each source gets one valid default row, or one row per override dict."""
    data_dir = root / "snapshot" / "data"
    data_dir.mkdir(parents=True)
    (data_dir / "metadata.csv").write_text("total_downloads\n5\n")
    for model in MODELS:
        default_row = {
            name: DEFAULT_VALUES_BY_TYPE[data_type]
            for name, data_type in model.column_types.items()
        }
        with open(data_dir / f"{model.source}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, sorted(default_row), lineterminator="\n")
            writer.writeheader()
            writer.writerows(
                default_row | override for override in overrides.get(model.source, [{}])
            )
    return str(root)


def make_date_overrides(*days: int) -> list[dict]:
    return [{"date": f"2025-01-{day_of_month:02}"} for day_of_month in days]


@pytest.fixture
def run(spark, warehouse):
    return lambda command, *args: cli.main(
        [command, warehouse.root.path, *map(str, args)], spark
    )


def test_blocked_model_does_not_block_other_models(spark, warehouse, tmp_path):
    dump = write_dump(
        tmp_path / "dump",
        crates=[{}, {}],
        users=[{"gh_id": "one", "gh_avatar": ""}],
        categories=[{"crates_cnt": "many"}],
        dependencies=[{"kind": 3}],
        version_downloads=[{"version_id": 9}],
    )
    Path(dump, "snapshot/data/teams.csv").write_text("id\n1\n")
    result = build_warehouse(spark, dump, warehouse.root.path)
    assert result.failed
    assert {
        row.table_name: (row.rows_after, row.status)
        for row in result.outcomes
        if row.status != "pass"
    } == {
        "stg_crates": (None, "blocked"),
        "stg_users": (None, "blocked"),
        "stg_categories": (None, "blocked"),
        "stg_teams": (None, "blocked"),
        "stg_dependencies": (1, "fail"),
        "stg_version_downloads": (1, "warn"),
    }
    assert (STAGING, "stg_crates") not in warehouse.tables()
    assert collect_sorted_rows(
        JOBS["check_not_null"](spark, warehouse.root.path, [USERS])
    ) == [("stg_users", "gh_avatar", 1)]


def test_checks_cover_blocked_models_and_marts_ignore_stale_dump(
    spark, settings, run, warehouse, tmp_path
):
    def run_job(name: str):
        return JOBS[name](spark, warehouse.root.path)

    invalid_rows = {
        "crates": [{"id": 2}] * 2,
        "teams": [{"org_id": ""}],
        "categories": [{"crates_cnt": "many"}],
    }
    assert (
        run(
            "build",
            write_dump(
                tmp_path / "first",
                version_downloads=make_date_overrides(9, 10),
                **invalid_rows,
            ),
        )
        == 1
    )
    report_df = run_job("quality_report")
    assert (report_df.count(), run_job("data_dictionary").count()) == (87, 85)
    assert collect_sorted_rows(
        report_df.filter("table_name = 'stg_teams' AND failures > 0").select(
            "column_name"
        )
    ) == [("org_id",)]
    assert (
        run_job("check_relationship").filter("parent_table = 'stg_crates'").count() == 7
    )

    marts = {
        name: collect_sorted_rows(run_job(name))
        for name in ("owner_downloads", "keyword_trends")
    }
    stale_dump = write_dump(
        tmp_path / "stale", version_downloads=[{"date": "2024-12-01", "downloads": 99}]
    )
    assert run("update", stale_dump, "--as-of", "2025-01-11") == 1
    assert all(marts.values()) and marts == {
        name: collect_sorted_rows(run_job(name)) for name in marts
    }
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(run_job("keyword_trends"))
        assert re.search(
            r"PartitionFilters: \[[^\]]*>= 2024-11-15[^\]]*< 2025-01-10", plan
        )


def test_pipeline_with_type_inference_and_custom_sql_marts_and_tests(
    run, warehouse, tmp_path
):
    sql_files = {
        "marts/a_total.sql": "SELECT sum(downloads) AS downloads FROM marts.days;",
        "marts/days.sql": "SELECT date, sum(downloads) AS downloads FROM stg_version_downloads GROUP BY date",
        "tests/few_downloads.sql": "SELECT * FROM a_total WHERE downloads > 1",
    }
    for name, query in sql_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(query)
    options = [
        "--infer-types",
        "--sql-marts",
        tmp_path / "marts",
        "--sql-tests",
        tmp_path / "tests",
    ]
    castable_strings = [{"rust_version": "1.70", "checksum": "007", "links": "TRUE"}]

    assert run("build", write_dump(tmp_path / "first"), *options) == 0
    later_dump = write_dump(
        tmp_path / "later",
        versions=castable_strings,
        version_downloads=make_date_overrides(10, 11),
    )
    Path(later_dump, "snapshot/data/extra.csv.gz").write_bytes(gzip.compress(b"n\n5\n"))
    assert run("update", later_dump, "--as-of", "2025-03-01", *options) == 1
    assert collect_sorted_rows(warehouse.read(MARTS, "a_total")) == [(1,)]
    assert run("update", later_dump, "--as-of", "2025-01-12", *options) == 1
    assert collect_sorted_rows(warehouse.read(MARTS, "a_total")) == [(2,)]
    failed_df = warehouse.read(MARTS, "quality_report").filter("status != 'pass'")
    assert collect_sorted_rows(failed_df) == [
        (None, None, "few_downloads", "error", 1, "fail")
    ]

    columns = ["rust_version", "checksum", "links", "yanked", "created_at"]
    created_at = dt.datetime(2023, 12, 31, 22)
    assert collect_sorted_rows(warehouse.read(RAW, "versions").select(columns)) == [
        (1.7, 7, True, False, created_at)
    ]
    assert collect_sorted_rows(
        warehouse.read(STAGING, "stg_versions").select(columns)
    ) == [("1.70", "007", "TRUE", False, created_at)]
    assert collect_sorted_rows(warehouse.read(RAW, "extra")) == [(5,)]


def test_skips_intermediate_string_copy_when_initial_type_inference_is_correct(
    spark, warehouse, drafts
):
    string_df = spark.range(1500).selectExpr(
        "string(id) AS id", "'t' AS flag", "'2024-01-01' AS day", "string(NULL) AS none"
    )
    build(warehouse, {"plain": string_df}, [], Project(infer_types=True))
    assert [data_type for _, data_type in warehouse.read(RAW, "plain").dtypes] == [
        "bigint",
        "boolean",
        "date",
        "string",
    ]
    assert "text" not in dict(drafts)


def test_raw_type_inference_accounts_for_last_row(spark, warehouse):
    cases = [
        ("'1'", "1.5", "double"),
        ("'1'", " 1", "string"),
        ("'t'", "yes", "string"),
        ("'t'", "TRUE", "boolean"),
        ("'2024-01-01'", "2024-02-30", "string"),
        ("NULL", "7", "bigint"),
    ]
    sources = {
        f"case{i}": spark.range(0, 1500, 1, 1).selectExpr(
            f"IF(id < 1499, {default_expr}, '{last_value}') AS value"
        )
        for i, (default_expr, last_value, _) in enumerate(cases)
    }
    build(warehouse, sources, [], Project(infer_types=True))
    assert [warehouse.read(RAW, name).dtypes for name in sources] == [
        [("value", data_type)] for *_, data_type in cases
    ]


def test_failed_sql_step_blocks_only_downstream_steps(warehouse):
    refresh_sql_marts(warehouse, {"base": "SELECT 1 AS x", "top": "TABLE base"})
    queries = {
        "top": "SELECT x + 1 AS x FROM base",
        "base": "SELECT 1 / id AS x FROM range(1)",
        "hen": "TABLE egg",
        "egg": "TABLE hen",
        "writes": "DROP VIEW base",
        "quality_report": "SELECT 1 AS x",
        "fine": "SELECT 1 AS top",
    }
    assert [outcome.status for outcome in refresh_sql_marts(warehouse, queries)] == [
        "error"
    ] * 6 + ["pass"]
    assert (
        collect_sorted_rows(warehouse.read(MARTS, "top"))
        == collect_sorted_rows(warehouse.read(MARTS, "base"))
        == [(1,)]
    )
    tests = dict(
        writes="DROP VIEW base",
        unknown="SELECT y FROM top",
        some="TABLE top",
        none="TABLE top LIMIT 0",
    )
    outcomes = [outcome[1:3] for outcome in run_sql_tests(warehouse, tests)]
    assert outcomes == [(None, "error"), (None, "error"), (1, "fail"), (0, "pass")]


def test_sql_output_exports_full_result_only_to_new_path_outside_warehouse(
    spark, run, warehouse, tmp_path
):
    outputs = [
        tmp_path / "out",
        tmp_path / "out",
        f"{tmp_path}/x/../warehouse/staging/stg_keywords",
    ]
    assert [
        run("sql", "SELECT * FROM range(500)", "--output", output) for output in outputs
    ] == [0, 2, 2]
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() == 500
        and not warehouse.root.exists()
    )


def test_build_rejects_dump_with_missing_source_before_writing(
    run, warehouse, tmp_path
):
    (tmp_path / "dump/snapshot/data").mkdir(parents=True)
    (tmp_path / "dump/snapshot/data/crates.csv").write_text("id,flag\n1,t\n")
    assert run("build", tmp_path / "dump") == 2
    assert warehouse.tables() == {}
    assert run("load", tmp_path / "dump", "--infer-types") == 0
    assert collect_sorted_rows(warehouse.read(RAW, "crates")) == [(1, True)]


def test_load_accepts_parquet_export(run, warehouse, odd_export):
    assert run("load", odd_export) == 0
    assert warehouse.tables().keys() == {(RAW, model.source) for model in MODELS}


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text for name, job in JOBS.items()
    )


def test_query_runtime_error_is_reported(run, capsys):
    assert run("sql", "SELECT 1 / id FROM range(1)") == 1
    assert "failed: [DIVIDE_BY_ZERO]" in capsys.readouterr().err


def test_build_update_backfill_and_report(spark, run, warehouse, tmp_path, capsys):
    def get_loaded_days() -> list[int]:
        return [date.day for date in warehouse.history.days()]

    def get_crate_name(layer: str, table: str) -> str:
        return warehouse.read(layer, table).first()["name"]

    assert (
        run(
            "build",
            write_dump(
                tmp_path / "first", version_downloads=make_date_overrides(9, 10)
            ),
        )
        == 0
    )
    later_dump = write_dump(
        tmp_path / "later",
        version_downloads=make_date_overrides(10, 13, 14, 15),
        crates=[{"name": "new"}],
    )

    assert run("update", later_dump, "--as-of", "2025-01-18T00:00:01") == 1
    assert (
        get_loaded_days(),
        get_crate_name(RAW, "crates"),
        get_crate_name(STAGING, "stg_crates"),
    ) == ([9, 10], "new", "x")
    assert [run("freshness"), run("freshness", "--as-of", "2025-01-18")] == [1, 0]
    for options in ([], ["--lookback-days", 2]):
        assert run("update", later_dump, "--as-of", "2025-01-15T06:00", *options) == 0
        assert (get_loaded_days(), get_crate_name(STAGING, "stg_crates")) == (
            [9, 10, 13, 14],
            "new",
        )
        assert warehouse.history.read().count() == 4

    archives = tmp_path / "archives"
    write_archives(
        spark,
        archives,
        {f"2025-01-{day_of_month:02}": [(2, 10)] for day_of_month in (8, 10, 11)},
    )
    assert run("backfill", archives, "--days", 1) == 1
    assert "no archive for 2025-01-07" in capsys.readouterr().out
    assert run("backfill", archives, "--days", 0, "--skip", "2025-01-07") == 0
    assert run("fill-gaps", archives) == 0
    assert get_loaded_days() == [8, 9, 10, 11, 13, 14]

    assert run("run", "orphan_report") == 0
    assert collect_sorted_rows(warehouse.read(MARTS, "monthly_valid_vs_orphan")) == [
        (day("2025-01-01"), 20, 4, 24, 83.333)
    ]
    assert run("run", "release_cadence", "as_of=2024-01-02", "--save", "cadence") == 0
    assert run("sql", "SELECT days_quiet FROM marts.cadence", "--save", "quiet") == 0
    assert collect_sorted_rows(warehouse.read(MARTS, "quiet")) == [(2,)]
    assert run("run", "release_cadence", "--save", "cadence") == 0
    assert (
        warehouse.read(MARTS, "cadence").first()["days_quiet"]
        == (day("2025-01-15") - day("2023-12-31")).days
    )
    assert run("run", "license_usage", "--save", "licenses") == 0
    assert collect_sorted_rows(warehouse.read(MARTS, "licenses")) == [("x", 1, 1, 1)]
    assert run("reconcile", archives, "--save", "sources") == 0
    assert collect_sorted_rows(warehouse.read(MARTS, "sources")) == [
        (day("2025-01-10"), 0, 0, 1, 1, -9)
    ]

    assert run("stream", archives, tmp_path / "progress") == 0
    assert warehouse.history.read().count() == 7
    assert [
        run(command)
        for command in ("test", "record-versions", "tables", "register", "superseded")
    ] == [0] * 5
    assert [
        run("changes", "stg_crates"),
        run("volumes", archives, "2025-01-07", "2025-01-11"),
    ] == [0, 0]
    (tmp_path / "nothing_new.sql").write_text(
        "SELECT * FROM stg_crates WHERE name = 'new'"
    )
    assert run("test", tmp_path / "nothing_new.sql") == 1
    assert [
        run("sql", "DROP TABLE stg_crates"),
        run("run", "top_orphans", "size=3"),
    ] == [2, 2]
    assert run("run", "backfill_report") == 2
