"""Check orphan download metrics against hand-computed results on small inputs."""

import pytest

from tallyhouse.marts import orphans
from tallyhouse.models.declarations import VERSION_DOWNLOADS
from tests.support import day, collect_sorted_rows


@pytest.fixture
def versions(frame):
    return frame("id long, yanked boolean", [(1, False), (2, True)])


@pytest.fixture(params=["whole", "condensed"])
def months(request, frame, versions):
    """Return a factory for orphan-flagged monthly aggregates built from (version_id, downloads, date) rows."""

    def build_aggregates(*rows):
        history_df = frame(
            VERSION_DOWNLOADS.schema, [(*row[:2], day(row[2])) for row in rows]
        )
        flagged_df = orphans.flagged_months(history_df, versions)
        return (
            orphans.compact_aggregates(flagged_df)
            if request.param == "condensed"
            else flagged_df
        )

    return build_aggregates


def test_yanked_version_is_not_an_orphan(months, versions):
    monthly_df = months((1, 4, "2025-01-01"), (2, 8, "2025-01-02"))
    metrics = orphans.headline(monthly_df, versions, versions).first()
    assert (
        metrics.orphan_versions,
        metrics.pct_of_downloads,
        metrics.span_days,
        metrics.avg_orphan,
    ) == (0, 0, 0, 0)
    assert (metrics.earliest, metrics.pct_diff, metrics.avg_all) == (None, None, 6)
    assert collect_sorted_rows(orphans.monthly_orphan_summary(monthly_df)) == [
        (None, None, None)
    ]


def test_orphan_versions_can_outnumber_existing_versions(months, versions):
    monthly_df = months(
        (7, 1, "2024-12-31"),
        (7, 1, "2025-01-01"),
        (8, 1, "2025-01-01"),
        (9, 1, "2025-02-01"),
    )
    metrics = orphans.headline(monthly_df, versions, versions).first()
    assert (
        metrics.pct_of_versions,
        metrics.pct_of_records,
        metrics.span_days,
        metrics.pct_diff,
    ) == (150, 100, 32, 0)


def test_counts_distinct_version_ids_per_period(months):
    rows = [
        (version_id, 1, date)
        for version_id in (1, 3)
        for date in ("2025-01-01", "2025-01-01", "2025-02-01")
    ]
    monthly_df = months(*rows, (2, 2, "2025-03-01"))
    assert collect_sorted_rows(orphans.monthly_orphan_summary(monthly_df)) == [
        (1, 1.0, 1.5)
    ]
    assert collect_sorted_rows(orphans.yearly_orphan_comparison(monthly_df)) == [
        (2025, 3, 3, 1, 3, 8, 33.33, 37.5)
    ]
    assert collect_sorted_rows(orphans.orphan_rate_summary(monthly_df)) == [
        (0, pytest.approx(100 / 3), 50)
    ]


def test_orphan_share_is_null_when_monthly_total_is_zero(months):
    monthly_df = months((1, 5, "2025-01-01"), (9, -5, "2025-01-02"))
    assert collect_sorted_rows(orphans.monthly_valid_vs_orphan(monthly_df)) == [
        (day("2025-01-01"), -5, 5, 0, None)
    ]


def test_top_orphans_breaks_ties_by_lowest_id(months):
    actual = collect_sorted_rows(
        orphans.top_orphans(
            months(*((version_id, 1, "2025-01-01") for version_id in range(50, 10, -1)))
        )
    )
    assert actual == [
        (version_id, 1, 1, day("2025-01-01"), day("2025-01-01"), 0)
        for version_id in range(11, 41)
    ]
