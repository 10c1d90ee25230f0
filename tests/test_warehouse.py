import shutil
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import (
    InvalidLayoutError,
    ConstraintViolationError,
    ContractViolationError,
    Refused,
    SchemaDriftError,
)
from tallyhouse.files import Location
from tallyhouse.functions.times import date_range
from tallyhouse.models.declarations import CRATE_DOWNLOADS, VERSION_DOWNLOADS
from tallyhouse.warehouse.backfill import backfill, fill_gaps
from tallyhouse.warehouse.catalog import list_tables
from tallyhouse.warehouse.store import MARTS, RAW, STAGING, Warehouse
from tests.support import day, collect_sorted_rows, write_archives


def january(day_of_month: int):
    return day(f"2025-01-{day_of_month:02}")


@pytest.fixture
def facts(frame):
    """Return a factory that builds a DataFrame from (version_id, downloads, day of January) tuples."""
    return lambda *rows: frame(
        VERSION_DOWNLOADS.schema,
        [(*row[:2], row[2] and january(row[2])) for row in rows],
    )


@pytest.fixture
def history(warehouse):
    return warehouse.history


def read_history_rows(history) -> list[tuple]:
    return [
        (version_id, downloads, date.day)
        for version_id, downloads, date in collect_sorted_rows(history.read())
    ]


def list_parquet_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root.path).rglob("*.parquet"))


def test_publish_replaces_snapshot_without_affecting_existing_readers(warehouse, frame):
    warehouse.publish(
        CRATE_DOWNLOADS, frame(CRATE_DOWNLOADS.schema, [(1, 10), (2, 20)])
    )
    previous_df = warehouse.read(STAGING, "stg_crate_downloads")
    assert (
        warehouse.publish(
            CRATE_DOWNLOADS, frame("downloads long, crate_id long", [(30, 2)])
        )
        == 1
    )
    assert collect_sorted_rows(warehouse.read(STAGING, "stg_crate_downloads")) == [
        (2, 30)
    ]
    assert collect_sorted_rows(previous_df) == [(1, 10), (2, 20)]
    assert [folder.name[:17] for folder in warehouse.superseded()] == [
        "snapshot-00000001"
    ]


@pytest.mark.parametrize(
    "schema, rows, error, findings",
    [
        (
            CRATE_DOWNLOADS.schema,
            [(5, 1)] * 3,
            ConstraintViolationError,
            [("crate_id", "unique", 2)],
        ),
        (
            CRATE_DOWNLOADS.schema,
            [(None, 1)] * 2,
            ConstraintViolationError,
            [("crate_id", "not_null", 2)],
        ),
        (
            "crate_id long",
            [(5,)],
            ContractViolationError,
            [("downloads", "missing", "bigint", None)],
        ),
        (
            "crate_id int, downloads long",
            [],
            ContractViolationError,
            [("crate_id", "type", "bigint", "int")],
        ),
        (
            CRATE_DOWNLOADS.schema + ", x date",
            [],
            ContractViolationError,
            [("x", "extra", None, "date")],
        ),
    ],
)
def test_invalid_snapshot_writes_no_files(
    warehouse, frame, schema, rows, error, findings
):
    warehouse.publish(CRATE_DOWNLOADS, frame(CRATE_DOWNLOADS.schema, [(1, 10)]))
    files_before = list_parquet_files(warehouse)
    with pytest.raises(error) as exc_info:
        warehouse.publish(CRATE_DOWNLOADS, frame(schema, rows))
    assert exc_info.value.findings == findings
    assert list_parquet_files(warehouse) == files_before


def test_failed_write_keeps_previous_snapshot_current(spark, warehouse):
    warehouse.replace(MARTS, "numbers", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            MARTS,
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "lost").isNull()),
        )
    assert collect_sorted_rows(warehouse.read(MARTS, "numbers")) == [(0,), (1,)]
    assert collect_sorted_rows(warehouse.save_mart("numbers", spark.range(1))) == [(0,)]


def test_list_tables_includes_only_known_layers(spark, warehouse, facts):
    assert collect_sorted_rows(list_tables(warehouse)) == []
    warehouse.replace(RAW, "Extra", spark.range(3))
    warehouse.replace("elsewhere", "hidden", spark.range(3))
    warehouse.history.append(facts())
    assert collect_sorted_rows(list_tables(warehouse)) == [
        ("raw", "extra", 3),
        ("staging", "stg_version_downloads", 0),
    ]


def test_publish_rejects_history_table(warehouse, facts):
    with pytest.raises(Refused):
        warehouse.publish(VERSION_DOWNLOADS, facts((1, 1, 1)))


def test_extend_appends_only_new_complete_days(history, facts):
    history.append(facts((1, 5, 10)))
    dump_df = facts(
        (1, 6, 9), (1, 6, 10), (2, 6, 10), (1, 7, 11), (1, 7, 11), (1, 8, 12)
    )
    assert history.extend(dump_df, january(12)) == (2, [january(11)])
    assert history.extend(dump_df, january(12)) == (0, [])
    assert read_history_rows(history) == [(1, 5, 10), (1, 7, 11), (1, 7, 11)]


def test_extend_has_no_lower_bound_when_history_is_empty(history, facts):
    history.append(facts())
    assert history.extend(facts((1, 1, 1), (1, 1, 20)), None).rows == 2


def test_lookback_merges_late_arriving_rows_idempotently(history, facts):
    history.append(facts((1, 5, 8), (1, 5, 9), (2, 5, 9), (1, 5, 10)))
    for _ in range(2):
        history.extend(
            facts((1, 6, 8), (1, 6, 9), (3, 6, 10), (1, 6, 11)),
            january(20),
            lookback_days=2,
        )
        assert read_history_rows(history) == [
            (1, 5, 8),
            (1, 5, 10),
            (1, 6, 9),
            (1, 6, 11),
            (2, 5, 9),
            (3, 6, 10),
        ]


def test_upsert_rewrites_only_affected_partitions(warehouse, history, facts):
    history.append(facts((1, 5, 1), (1, 5, 2), (1, 6, 2), (2, -1, 2)))
    unaffected_files = {
        path for path in list_parquet_files(warehouse) if "2025-01-01" in str(path)
    }
    for _ in range(2):
        history.upsert(facts((1, 7, 2), (1, 7, 2), (1, 8, 3)))
        assert read_history_rows(history) == [
            (1, 5, 1),
            (1, 7, 2),
            (1, 7, 2),
            (1, 8, 3),
            (2, -1, 2),
        ]
    assert unaffected_files < list_parquet_files(warehouse)


def test_upsert_retry_recovers_from_failure_at_any_rename(
    spark, tmp_path, monkeypatch, facts
):
    original_move_to = Location.move_to
    batch_df = facts((1, 7, 1), (1, 7, 2), (2, 7, 2)).repartition(2)
    initial_rows = [(1, 5, 1), (2, 5, 1)]
    merged_rows = [(1, 7, 1), (1, 7, 2), (2, 5, 1), (2, 7, 2)]

    def move_with_partial_failure(source: Location, target: Location):
        """Fail the selected rename partway, simulating an object store's non-atomic, file-by-file copy."""
        if next(rename_counter) != failure_index:
            return original_move_to(source, target)
        for file in source.children()[:1]:
            Path(target.path).mkdir()
            shutil.copy(file.path, target.path)
        raise OSError("stopped")

    for failure_index in count():
        history, rename_counter = (
            Warehouse(spark, str(tmp_path / str(failure_index))).history,
            count(),
        )
        history.append(facts(*initial_rows))
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(Location, "move_to", move_with_partial_failure)
            history.upsert(batch_df, daily_files=True)
            break
        with suppress(InvalidLayoutError):
            assert read_history_rows(history) in (
                initial_rows,
                merged_rows[::2],
                merged_rows,
            )
        assert january(1) in history.days()
        history.upsert(batch_df, daily_files=True)
        assert read_history_rows(history) == merged_rows
    assert failure_index > 5 and len(history.table.superseded()) == 1


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, settings, warehouse, history
):
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id AS version_id",
        "xxhash64(id) AS downloads",
        "make_date(2025, 1, IF(id % 3 = 0, 1, 2 + id % 20)) AS date",
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k"}):
        history.append(skewed_df)
    assert (
        len(
            [
                path
                for path in list_parquet_files(warehouse)
                if "2025-01-01" in str(path)
            ]
        )
        > 2
    )


@pytest.mark.parametrize(
    "name", ["../staging/stg_keywords", "..", "a/b", "", "_hidden", "a`b", "a*"]
)
def test_save_mart_rejects_invalid_table_name(spark, warehouse, name):
    with pytest.raises(Refused, match="no table name"):
        warehouse.save_mart(name, spark.range(1))
    assert not warehouse.root.exists()


def test_schema_drift_and_null_violations_leave_history_unchanged(
    warehouse, history, facts
):
    history.append(facts((1, 5, 1)))
    files_before = list_parquet_files(warehouse)
    batch_df = facts((2, 6, 2))
    with pytest.raises(SchemaDriftError) as drift_exc_info:
        history.extend(
            batch_df.selectExpr("string(version_id)", "date", "1 AS source"), None
        )
    changes = {
        finding.column_name: finding.change for finding in drift_exc_info.value.findings
    }
    assert changes == {
        "version_id": "retyped",
        "downloads": "removed",
        "source": "added",
    }
    with pytest.raises(ConstraintViolationError) as null_exc_info:
        history.upsert(facts((1, None, 1), (2, 2, None), (3, 3, 3)))
    assert null_exc_info.value.findings == [
        ("date", "not_null", 1),
        ("downloads", "not_null", 1),
    ]
    assert list_parquet_files(warehouse) == files_before
    history.append(batch_df.select("date", "downloads", "version_id"))
    assert read_history_rows(history) == [(1, 5, 1), (2, 6, 2)]


@pytest.fixture
def archives(spark, tmp_path):
    """Write daily archives for 1 to 19 January, omitting the 5th. The file for the 8th is header-only."""
    rows_by_date = {
        str(date): [(date.day, -1)] * 2
        for date in date_range(january(1), january(19))
        if date.day != 5
    }
    return write_archives(
        spark, tmp_path / "archives", rows_by_date | {"2025-01-08": []}
    )


def test_backfill_date_range_is_inclusive(history, facts, archives):
    history.append(facts((1, 1, 20)))
    assert backfill(history, archives, days=0).days_added == [january(19)]
    assert backfill(history, archives, days=2, skip=[january(17)]).days_added == [
        january(16),
        january(18),
    ]
    assert backfill(history, archives, to_date=january(14)).rows_added == 4


def test_backfill_skips_known_archive_gap_but_counts_it_in_range(
    spark, tmp_path, history, frame
):
    history.append(frame(VERSION_DOWNLOADS.schema, [(1, 1, day("2014-11-17"))]))
    archives = write_archives(
        spark,
        tmp_path / "old",
        {f"2014-11-{day_of_month}": [(1, 1)] for day_of_month in (13, 14, 16)},
    )
    result = backfill(history, archives, days=2)
    assert (result.status, result.days_added) == (
        "complete",
        [day("2014-11-14"), day("2014-11-16")],
    )


def test_backfill_aborts_on_missing_archive_and_resumes(
    spark, tmp_path, history, facts, archives
):
    history.append(facts((1, 1, 10)))
    result = backfill(history, archives, to_date=january(2))
    assert (result.status, result.missing_day) == ("aborted", january(5))
    assert result.days_added == [january(6), january(7), january(9)]
    assert backfill(history, archives, to_date=january(2)).rows_added == 0
    write_archives(spark, tmp_path / "archives", {"2025-01-05": [(5, 0)]})
    assert backfill(history, archives, to_date=january(2)).status == "complete"
    assert len(read_history_rows(history)) == 14


def test_backfill_publish_failure_leaves_no_date_gaps(
    monkeypatch, history, facts, archives
):
    history.append(facts((1, 1, 20)))
    original_move_to = Location.move_to

    def fail_on_january_16(self, target):
        if target.name == "date=2025-01-16":
            raise OSError("storage went away")
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", fail_on_january_16)
        backfill(history, archives, to_date=january(12))
    assert history.days() == date_range(january(17), january(20))
    backfill(history, archives, to_date=january(12))
    assert read_history_rows(history) == [(1, 1, 20)] + [
        (day_of_month, -1, day_of_month)
        for day_of_month in range(12, 20)
        for _ in range(2)
    ]


@pytest.mark.parametrize(
    "options",
    [{"days": -1}, {"days": 1, "to_date": january(1)}, {"to_date": january(19)}],
)
def test_backfill_rejects_invalid_ranges(history, facts, archives, options):
    history.append(facts((1, 1, 20)))
    with pytest.raises(Refused):
        backfill(history, archives, **options)


def test_backfill_rejects_empty_history(history, archives):
    with pytest.raises(Refused, match="empty"):
        backfill(history, archives)


def test_fill_gaps_is_idempotent_and_tolerates_missing_archives(
    history, facts, archives
):
    history.append(facts((1, 1, 3), (1, 1, 7)))
    unavailable_row = (january(5), "unavailable", 0, 0)
    assert collect_sorted_rows(fill_gaps(history, archives)) == [
        (january(4), "filled", 2, -2),
        unavailable_row,
        (january(6), "filled", 2, -2),
    ]
    assert collect_sorted_rows(fill_gaps(history, archives)) == [unavailable_row]
    assert len(read_history_rows(history)) == 6


def test_snapshots_are_compressed(spark, warehouse, tmp_path):
    warehouse.replace(
        "raw",
        "digests",
        spark.range(20_000).selectExpr("sha2(string(id), 256) AS checksum"),
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.6 * 64 * 20_000
    )
