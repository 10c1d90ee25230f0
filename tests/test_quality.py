import datetime as dt
from collections import Counter

from tallyhouse.models.declarations import (
    CRATE_DOWNLOADS,
    CRATES,
    MODELS,
    VERSION_DOWNLOADS,
)
from tallyhouse.models.staging import stage_model
from tallyhouse.quality import checks
from tallyhouse.quality.freshness import source_freshness
from tallyhouse.quality.suite import constraint_report, has_failures, quality_report
from tallyhouse.quality.volumes import check_daily_volumes
from tests.support import day, collect_sorted_rows


def test_models_declare_expected_rule_counts():
    rules = [rule for model in MODELS for _, rule in model.rules()]
    test_counts = Counter(rule.test for rule in rules)
    assert test_counts == {
        "not_null": 56,
        "unique": 16,
        "relationships": 12,
        "accepted_values": 2,
        "forbidden_name": 1,
    }
    assert sum(rule.is_constraint for rule in rules) == 70
    assert sum(rule.severity == "warn" for rule in rules) == 19


def test_nulls_pass_all_checks_except_not_null(frame):
    df = frame("k long, other long", [(None, None), (None, 1), (7, 1), (7, 1), (1, 1)])
    assert collect_sorted_rows(checks.check_unique(df, ["k"])) == [(7, 2)]
    assert collect_sorted_rows(checks.check_accepted_values(df, "k", [1])) == [(7, 2)]
    assert (
        collect_sorted_rows(
            checks.check_relationship(df, "k", frame("id long", [(1,), (None,)]))
        )
        == [(7, 1)] * 2
    )
    assert collect_sorted_rows(
        checks.check_not_null(df, ["k", "other"]).select("column_name")
    ) == [("k",), ("k",), ("other",)]


def test_unique_constraint_counts_duplicate_rows_and_unique_test_counts_duplicate_keys(
    frame,
):
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1, None, None, *[127] * 4, -64, -64]
    tables = {
        CRATE_DOWNLOADS: frame(
            CRATE_DOWNLOADS.schema, [(crate_id, 1) for crate_id in ids]
        )
    }
    assert collect_sorted_rows(
        constraint_report(tables).filter("rule = 'unique'").select("violations")
    ) == [(4,)]
    assert collect_sorted_rows(
        quality_report(tables).filter("test = 'unique'").select("failures")
    ) == [(2,)]


def test_daily_volume_check_uses_same_weekday_baseline(frame):
    counts = {offset: 10 if offset % 7 == 5 else 100 for offset in range(18)} | {
        14: 49,
        15: 201,
        16: 50,
    }
    del counts[10]
    rows = [
        (1, count, day("2025-01-06") + dt.timedelta(offset))
        for offset, count in counts.items()
    ]
    statuses = [
        row[-1]
        for row in collect_sorted_rows(
            check_daily_volumes(frame(VERSION_DOWNLOADS.schema, rows))
        )
    ]
    assert statuses[:7] == ["unknown"] * 7
    assert statuses[7:] == [
        {10: "missing", 14: "low", 15: "high"}.get(offset, "normal")
        for offset in range(7, 18)
    ]


def test_warnings_do_not_fail_a_run(frame):
    def build_report(crate_name: str):
        return quality_report(
            {CRATES: frame(CRATES.schema, [(1, crate_name, *[None] * 9)])}
        )

    assert collect_sorted_rows(build_report("fine").groupBy("status").count()) == [
        ("pass", 5),
        ("warn", 2),
    ]
    assert not has_failures(build_report("fine"))
    assert has_failures(build_report("CLAUDE-bot"))


def test_relationship_checks_are_skipped_when_parent_table_is_missing(frame):
    report_df = quality_report(
        {
            VERSION_DOWNLOADS: frame(
                VERSION_DOWNLOADS.schema, [(1, 1, day("2025-01-01"))]
            )
        }
    )
    assert (
        collect_sorted_rows(report_df.select("test", "status"))
        == [("not_null", "pass")] * 3
    )


def test_freshness_thresholds_are_exclusive_and_ignore_daylight_saving(frame):
    midnight = dt.datetime(2025, 3, 8)
    status_by_age = {
        -1: "pass",
        86_400: "pass",
        86_401: "warn",
        259_200: "warn",
        259_201: "error",
    }
    as_of_times = [midnight + dt.timedelta(seconds=age) for age in status_by_age]
    dates_df = frame("date string", [("2025-03-08",), ("2025-01-01",)])
    assert (
        dict(
            source_freshness(dates_df, as_of_times)
            .select("age_seconds", "status")
            .collect()
        )
        == status_by_age
    )
    assert collect_sorted_rows(source_freshness(dates_df.limit(0), [midnight])) == [
        (midnight, None, None, "error")
    ]


def test_staging_casts_strings_and_filters_invalid_download_counts(frame):
    rows = [("2025-01-01", count, "9000000000", "x") for count in ("0", "-1", None)]
    raw_df = frame(
        "date string, downloads string, version_id string, extra string", rows
    )
    assert collect_sorted_rows(stage_model(VERSION_DOWNLOADS, raw_df)) == [
        (9_000_000_000, 0, day("2025-01-01"))
    ]
