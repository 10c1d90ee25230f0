import os

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import Refused, SchemaDriftError
from tallyhouse.streaming import ingest, totals
from tallyhouse.warehouse.store import MARTS, Warehouse
from tests.support import day, collect_sorted_rows, write_archives


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes daily files to a landing directory and returns all archives in it."""
    return lambda rows_by_date, landing_dir="inbox": write_archives(
        spark, tmp_path / landing_dir, rows_by_date
    )


@pytest.fixture
def versions(frame):
    return lambda: frame("id long, crate_id long", [(1, 100), (2, 100)])


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a function that makes the next batch fail between its writes and checkpoint commit, forcing a replay."""
    original_start, pending_errors = ingest.start, []

    def start_with_fault_injection(stream_df, process_batch, *options):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if pending_errors:
                raise pending_errors.pop()

        return original_start(stream_df, process_batch_and_fail, *options)

    monkeypatch.setattr(ingest, "start", start_with_fault_injection)
    monkeypatch.setattr(totals, "start", start_with_fault_injection)
    return lambda: pending_errors.append(OSError("crashed"))


def test_files_are_ingested_exactly_once_across_restarts_and_redelivery(
    warehouse, tmp_path, arrive, crash_after_writing
):
    def run_ingest(rows_by_date, landing_dir="inbox"):
        checkpoint = f"{tmp_path}/{landing_dir}-progress"
        ingest.ingest_archives(
            arrive(rows_by_date, landing_dir), warehouse.history, checkpoint
        ).awaitTermination()

    run_ingest({"2025-01-05": [(1, 5), (1, 5)]})
    crash_after_writing()
    with pytest.raises(StreamingQueryException, match="crashed"):
        run_ingest({"2020-01-01": [(1, -1)]})
    run_ingest({"2025-01-06": []})
    run_ingest({"2025-01-05": [(1, 5), (1, 5)]}, landing_dir="again")
    assert (
        collect_sorted_rows(warehouse.history.read())
        == [(1, -1, day("2020-01-01"))] + [(1, 5, day("2025-01-05"))] * 2
    )


def test_ingests_late_file_with_old_modification_time(warehouse, tmp_path, arrive):
    ingest.ingest_archives(
        arrive({"2025-01-05": [(1, 5)]}), warehouse.history, f"{tmp_path}/done"
    ).awaitTermination()
    archives = arrive({"2015-01-01": [(1, 1)]})
    os.utime(tmp_path / "inbox/2015-01-01.csv", (1_420_156_800, 1_420_156_800))
    ingest.ingest_archives(
        archives, warehouse.history, f"{tmp_path}/done"
    ).awaitTermination()
    assert warehouse.history.days() == [day("2015-01-01"), day("2025-01-05")]


def test_ignores_renamed_and_nested_copies_of_archive_file(warehouse, tmp_path, arrive):
    archives = arrive({"2025-01-05": [(1, 5)], "2025-01-05 (1)": [(1, 5)]})
    arrive({"2025-01-05": [(1, 5)]}, landing_dir="inbox/retry")
    ingest.ingest_archives(
        archives, warehouse.history, f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.history.read()) == [(1, 5, day("2025-01-05"))]


def test_preserves_duplicate_rows_across_part_files(warehouse, tmp_path, arrive):
    archives = arrive({})
    arrive({"part-1": [(1, 5)], "part-2": [(1, 5)]}, landing_dir="inbox/2025-01-05.csv")
    ingest.ingest_archives(
        archives, warehouse.history, f"{tmp_path}/progress"
    ).awaitTermination()
    assert (
        collect_sorted_rows(warehouse.history.read()) == [(1, 5, day("2025-01-05"))] * 2
    )


def test_swapped_columns_fail_ingestion_until_file_is_corrected(
    warehouse, tmp_path, arrive
):
    archives = arrive({})
    (tmp_path / "inbox/2025-01-05.csv").write_text("downloads,version_id\n9,1\n")
    with pytest.raises(StreamingQueryException, match="header"):
        ingest.ingest_archives(
            archives, warehouse.history, f"{tmp_path}/progress"
        ).awaitTermination()
    assert warehouse.history.days() == []
    corrected_archives = arrive({"2025-01-05": [(1, 9), (2, 9)]})
    ingest.ingest_archives(
        corrected_archives, warehouse.history, f"{tmp_path}/progress"
    ).awaitTermination()
    assert warehouse.history.read().count() == 2


def test_nulls_and_schema_drift_fail_ingestion(warehouse, tmp_path, arrive):
    archives = arrive({"2025-01-05": [(1, 5), (2, "")]})
    with pytest.raises(StreamingQueryException, match="not_null"):
        ingest.ingest_archives(
            archives, warehouse.history, f"{tmp_path}/progress"
        ).awaitTermination()
    drifted_history = Warehouse(warehouse.spark, str(tmp_path / "narrower")).history
    drifted_history.table.create(archives.read([]).drop("downloads").schema)
    with pytest.raises(SchemaDriftError):
        ingest.ingest_archives(archives, drifted_history, f"{tmp_path}/progress")
    assert warehouse.history.days() == drifted_history.days() == []


def test_backlog_failure_preserves_committed_days_and_retry_skips_them(
    warehouse, tmp_path, arrive
):
    def run_ingest(rows_by_date):
        ingest.ingest_archives(
            arrive(rows_by_date), warehouse.history, f"{tmp_path}/at", days_per_commit=2
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="not_null"):
        run_ingest(
            {
                "2025-01-01": [(1, 1)],
                "2025-01-02": [(2, "")],
                "2025-01-03": [(3, 3)],
                "2025-01-04": [(4, 4)],
            }
        )
    assert warehouse.history.days() == [day("2025-01-03"), day("2025-01-04")]
    run_ingest({"2025-01-02": [(2, 2)], "2025-01-04": [(4, "read again")]})
    assert collect_sorted_rows(warehouse.history.read()) == [
        (i, i, day(f"2025-01-0{i}")) for i in (1, 2, 3, 4)
    ]


def test_streaming_mart_rejects_different_checkpoint(
    warehouse, tmp_path, arrive, versions
):
    def run_stream(rows_by_date, landing_dir):
        stream_df = arrive(rows_by_date, landing_dir).stream()
        query = totals.maintain_monthly_orphans(
            stream_df, versions, warehouse, f"{tmp_path}/{landing_dir}-at"
        )
        query.awaitTermination()

    run_stream({"2025-01-01": [(1, 1), (2, 1)]}, "first")
    with pytest.raises(Refused, match="another checkpoint"):
        run_stream({"2025-01-02": [(1, 1)]}, "second")
    assert warehouse.read(MARTS, totals.MONTHLY_ORPHANS).first()["total_records"] == 2


def test_running_stream_picks_up_new_releases(warehouse, tmp_path, arrive, frame):
    releases = [(1,)]
    stream_df = arrive({"2025-01-01": [(1, 1)]}).stream()
    query = totals.maintain_monthly_orphans(
        stream_df,
        lambda: frame("id long", releases),
        warehouse,
        f"{tmp_path}/at",
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        releases.append((2,))
        arrive({"2025-01-02": [(2, 1)]}, "downloading")
        (tmp_path / "downloading/2025-01-02.csv").rename(
            tmp_path / "inbox/2025-01-02.csv"
        )
        # The first call may return after a poll that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(MARTS, totals.MONTHLY_ORPHANS)) == [
        (day("2025-01-01"), 2, 2, 0, 0, 0)
    ]


def test_monthly_orphans_count_rows_and_distinct_ids_exactly_once(
    warehouse, tmp_path, arrive, versions, crash_after_writing
):
    def run_stream(rows_by_date):
        totals.maintain_monthly_orphans(
            arrive(rows_by_date).stream(), versions, warehouse, f"{tmp_path}/at"
        ).awaitTermination()
        return collect_sorted_rows(warehouse.read(MARTS, totals.MONTHLY_ORPHANS))

    assert run_stream({"2025-02-02": []}) == []
    assert run_stream({"2025-02-01": [(1, 5), (9, 2)]}) == [
        (day("2025-02-01"), 2, 7, 1, 2, 1)
    ]
    crash_after_writing()
    with pytest.raises(StreamingQueryException, match="crashed"):
        run_stream({"2025-02-03": [(9, -1), (8, 4), (8, 4)]})
    assert run_stream({"2024-01-31": [(2, 1)]}) == [
        (day("2024-01-01"), 1, 1, 0, 0, 0),
        (day("2025-02-01"), 5, 14, 4, 9, 2),
    ]


def test_weekly_downloads_include_late_arriving_rows(
    warehouse, tmp_path, arrive, versions
):
    for rows_by_date in (
        {"2025-01-12": [(1, 5), (9, 9)], "2025-03-03": [(1, 1)]},
        {"2025-01-06": [(2, 3), (2, -1), (1, "")]},
    ):
        query = totals.maintain_crate_weekly_downloads(
            arrive(rows_by_date).stream(), versions, warehouse, f"{tmp_path}/at"
        )
        query.awaitTermination()
    assert collect_sorted_rows(warehouse.read(MARTS, totals.WEEKLY_DOWNLOADS)) == [
        (100, day("2025-01-06"), 2, 8, day("2025-01-12")),
        (100, day("2025-03-03"), 1, 1, day("2025-03-03")),
    ]
