import pytest

from tallyhouse.errors import Refused
from tallyhouse.warehouse.version_history import update_version_history
from tests.support import day, collect_sorted_rows

VERSIONS_SCHEMA = "id long, license string, crate_id long, num string, yanked boolean, crate_size long, downloads long"


@pytest.fixture
def record(warehouse, frame):
    """Return a function that applies a snapshot of licenses by version ID on a given day in January.

    The function returns the SCD Type 2 history, with validity dates as days of the month.
    """

    def apply_snapshot(
        day_of_month: int, licenses: dict[int, str | None]
    ) -> list[tuple]:
        versions_df = frame(
            VERSIONS_SCHEMA,
            [
                (*entry, 1, "1.0.0", False, None, day_of_month)
                for entry in licenses.items()
            ],
        )
        history_df = update_version_history(
            warehouse, versions_df, day(f"2025-01-{day_of_month:02}")
        )
        return collect_sorted_rows(
            history_df.selectExpr(
                "version_id",
                "day(valid_from)",
                "day(valid_to)",
                "end_reason",
                "license",
            )
        )

    return apply_snapshot


def test_closes_history_record_when_version_is_changed_or_deleted(record):
    record(1, {1: "MIT", 2: None, 3: "MIT", 4: None})
    record(2, {1: "mit", 2: "", 4: None})
    for _ in range(2):
        assert record(3, {1: "MIT", 3: "MIT", 4: None}) == [
            (1, 1, 2, "changed", "MIT"),
            (1, 2, 3, "changed", "mit"),
            (1, 3, None, None, "MIT"),
            (2, 1, 2, "changed", None),
            (2, 2, 3, "deleted", ""),
            (3, 1, 2, "deleted", "MIT"),
            (3, 3, None, None, "MIT"),
            (4, 1, None, None, None),
        ]


def test_same_day_snapshot_replaces_previous_and_older_snapshot_is_rejected(
    spark, warehouse, record
):
    initial_history = record(1, {1: "MIT"})
    record(5, {2: "MIT"})
    assert record(5, {1: "MIT"}) == initial_history
    with pytest.raises(Refused, match="older"):
        record(3, {})
    with pytest.raises(Refused, match="accumulates"):
        warehouse.save_mart("version_history", spark.range(1))
