"""Check each mart against hand-computed results on small inputs covering ties, nulls and boundaries."""

import json

import pytest
from pytest import approx

from tallyhouse.jobs import JOBS
from tests.odd_registry import write_export
from tests.support import day, collect_sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2025-0{month}-01") for month in range(1, 5))


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def downloads(*rows: tuple) -> list[dict]:
    """Build download records for 2025 from (version_id, downloads, "MM-DD") tuples."""
    return table(
        "version_id downloads date",
        *((*row[:2], day(f"2025-{row[2]}")) for row in rows),
    )


# Crate n has a single version, with ID 10 * n, which is its default version.
CRATES = table(
    "id name default_version_id",
    *((crate_id, f"c{crate_id}", 10 * crate_id) for crate_id in range(1, 10)),
)
VERSIONS = table(
    "id crate_id", *((10 * crate_id, crate_id) for crate_id in range(1, 10))
)


@pytest.fixture
def mart(spark, tmp_path):
    def run_mart(
        name: str, columns: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        raw_tables = {
            f"raw_{source}": rows
            for source, rows in (
                {"crates": CRATES, "versions": VERSIONS} | tables
            ).items()
        }
        export_dir = write_export(tmp_path, raw_tables)
        return collect_sorted_rows(
            JOBS[name](spark, export_dir, **options or {}).select(columns.split())
        )

    return run_mart


def test_trends_rank_ties_equally_and_treat_missing_months_as_zero(mart):
    facts = downloads(
        (10, 4, "01-31"),
        (20, 4, "01-01"),
        (30, 1, "01-05"),
        (10, 6, "02-01"),
        (10, 5, "04-01"),
    )
    facts += downloads((10, -9, "01-31"), (10, None, "03-01"), (999, 50, "01-02"))
    columns = "crate_id month downloads previous_downloads growth_pct cumulative_downloads month_rank"
    assert mart("crate_download_trends", columns, version_downloads=facts) == [
        (1, JANUARY, 4, 0, None, 4, 1),
        (1, FEBRUARY, 6, 4, 50.0, 10, 1),
        (1, APRIL, 5, 0, None, 15, 1),
        (2, JANUARY, 4, 0, None, 4, 1),
        (3, JANUARY, 1, 0, None, 1, 3),
    ]


def test_concentration_at_exactly_50_and_90_percent(mart):
    facts = downloads(
        (10, 5, "01-01"), (20, 4, "01-01"), (30, 1, "01-01"), (40, 0, "01-01")
    )
    facts += downloads((10, 3, "02-01"), (20, 3, "02-01"))
    columns = "month crates crates_for_50_pct crates_for_90_pct gini"
    assert mart("download_concentration", columns, version_downloads=facts) == [
        (JANUARY, 3, 1, 2, approx(4 / 15)),
        (FEBRUARY, 2, 1, 2, approx(0)),
    ]


def test_spike_requires_28_day_history_100_downloads_and_over_5x_baseline(mart):
    facts = downloads(
        (10, 560, "01-01"), (10, 100, "01-29"), (20, 560, "01-01"), (20, 101, "01-29")
    )
    facts += downloads(
        (30, 99, "01-29"), (40, 999, "01-28"), (50, 9999, "01-01"), (50, 100, "01-30")
    )
    assert mart(
        "download_spikes",
        "crate_id date downloads baseline ratio",
        version_downloads=facts,
    ) == [
        (2, day("2025-01-29"), 101, 20.0, 5.05),
        (5, day("2025-01-30"), 100, 0.0, None),
    ]


def test_newest_version_is_selected_by_utc_date_then_id(mart):
    versions = table(
        "id crate_id created_at yanked",
        (10, 1, "2025-01-02 00:00:00", "f"),
        (11, 1, "2025-01-04 23:00:00-08", "f"),
        (12, 1, "2025-01-05 07:00:00", "t"),
    )
    facts = downloads(
        (10, 1, "01-01"),
        (10, 2, "01-04"),
        (10, 4, "01-05"),
        (11, 8, "01-05"),
        (12, 17, "01-05"),
    )
    columns = "month downloads newest_downloads yanked_downloads newest_pct"
    facts += downloads((12, 0, "02-01"))
    actual = mart(
        "newest_version_adoption", columns, versions=versions, version_downloads=facts
    )
    assert actual == [(JANUARY, 32, 19, 17, 59.375), (FEBRUARY, 0, 0, 0, None)]


def test_null_edition_defaults_to_zero(mart):
    versions = table("id crate_id edition", (10, 1, 2021), (11, 1, 2021), (20, 2, None))
    facts = downloads(
        (10, 1, "01-01"),
        (10, 1, "01-01"),
        (11, 1, "01-02"),
        (20, 1, "01-02"),
        (20, 0, "02-01"),
    )
    columns = "month edition versions crates downloads share_pct"
    assert mart(
        "edition_usage", columns, versions=versions, version_downloads=facts
    ) == [
        (JANUARY, 0, 1, 1, 1, 25.0),
        (JANUARY, 2021, 2, 1, 3, 75.0),
        (FEBRUARY, 0, 1, 1, 0, None),
    ]


def test_coverage_counts_distinct_days_and_includes_duplicate_records(mart):
    facts = downloads(
        (10, 1, "01-01"),
        (10, 1, "01-01"),
        (999, 5, "01-31"),
        (10, 0, "02-01"),
        (10, -1, "02-02"),
    )
    columns = "month days records total_downloads orphan_downloads"
    assert mart("monthly_coverage", columns, version_downloads=facts) == [
        (JANUARY, 2, 3, 7, 5),
        (FEBRUARY, 1, 1, 0, 0),
    ]


def test_category_ranking_breaks_ties_by_lowest_id(mart):
    actual = mart(
        "top_crates_by_category",
        "category_id position crate_id downloads",
        {"count": 2},
        categories=table("id category", (1, "Web"), (2, "Idle")),
        crates_categories=table(
            "crate_id category_id",
            (1, 1),
            (2, 1),
            (3, 1),
            (3, 1),
            (4, 2),
            (5, 2),
            (1, 9),
        ),
        version_downloads=downloads(
            (10, 5, "01-01"), (20, 5, "01-01"), (30, 6, "01-01"), (50, 0, "01-01")
        ),
    )
    assert actual == [(1, 1, 3, 6), (1, 2, 1, 5), (2, 1, 5, 0)]


def test_keyword_trends_use_28_day_windows_excluding_partial_day(mart):
    days = ["03-01", "02-28", "02-01", "01-31", "01-04", "01-03"]
    actual = mart(
        "keyword_trends",
        "keyword crates recent_downloads earlier_downloads growth_pct",
        keywords=table("id keyword", (1, "cli"), (2, "new"), (3, "unused")),
        crates_keywords=table("crate_id keyword_id", (1, 1), (1, 1), (2, 1), (2, 2)),
        version_downloads=downloads(*((10, 2**i, date) for i, date in enumerate(days))),
    )
    assert actual == [("cli", 2, 6, 24, -75.0), ("new", 1, 0, 0, None)]


def test_category_rollup_counts_distinct_crates(mart):
    actual = mart(
        "category_rollup",
        "category_id depth direct_crates total_crates total_downloads",
        crates=table("id downloads", (1, 10), (2, None), (3, 100)),
        categories=table(
            "id category",
            (1, "Web"),
            (2, "Web::Http"),
            (3, "Webs"),
            (4, "Web::Http::Idle"),
        ),
        crates_categories=table(
            "crate_id category_id", (1, 1), (1, 2), (1, 2), (2, 2), (3, 3), (9, 1)
        ),
    )
    assert actual == [
        (1, 1, 1, 2, 10),
        (2, 2, 2, 2, 10),
        (3, 1, 1, 1, 100),
        (4, 3, 0, 0, 0),
    ]


def test_counter_audit_reports_null_and_mismatched_counters(mart):
    actual = mart(
        "stored_counter_audit",
        "counter id stored_value recounted_value difference",
        crates=table("id num_versions downloads", (1, 2, 6), (2, None, 0)),
        versions=table("id crate_id downloads", (10, 1, 3), (11, 1, 4)),
        categories=table("id crates_cnt", (1, 2)),
        crates_categories=table("crate_id category_id", (1, 1), (1, 1), (99, 1)),
        keywords=table("id crates_cnt", (1, 3)),
    )
    assert actual == [
        ("crate_downloads", 1, 6, 7, -1),
        ("crate_versions", 2, None, 0, None),
        ("keyword_crates", 1, 3, 0, 3),
    ]


def test_best_version_prefers_unyanked_then_stable_then_highest_then_latest(mart):
    releases = [
        *[
            (10, "0.9.0", "f"),
            (11, "0.10.0", "f"),
            (12, "1.0.0-rc.1", "f"),
            (13, "2.0.0", "t"),
        ],
        *[(20, "1.0.0-alpha.10", "f"), (21, "1.0.0-alpha.2", "f"), (22, "1.0.0", "t")],
        *[(30, "1.0.0", "f"), (31, "1.0.0", "f"), (40, "1.0", "f")],
    ]
    versions = table(
        "id num_no_build yanked crate_id", *((*row, row[0] // 10) for row in releases)
    )
    actual = mart(
        "default_version_audit",
        "crate_id best_version_id agrees",
        crates=CRATES[:4],
        versions=versions,
    )
    assert actual == [(1, 11, False), (2, 20, True), (3, 31, False), (4, None, False)]


def test_keyword_audit_ignores_case_and_surrounding_whitespace(mart):
    actual = mart(
        "keyword_copy_audit",
        "crate_id keyword found_in",
        versions=table("id keywords", (10, "{ CLI ,,web,web}"), (20, None)),
        keywords=table("id keyword", (1, "cli")),
        crates_keywords=table("crate_id keyword_id", (1, 1), (1, 9), (2, 1), (3, 1)),
    )
    assert actual == [(1, "web", "version"), (2, "cli", "links")]


def test_owners_with_same_id_are_resolved_by_kind(mart):
    # The accounts are synthetic test data.
    owner_rows = [
        (1, 0, 7, "03:00:00"),
        (1, 0, 7, "04:00:00+02"),
        (1, 1, 7, "05:00:00"),
        (99, 2, 7, "06:00:00"),
    ]
    owner_rows = [(*ids, f"2025-01-01 {time}") for *ids, time in owner_rows]
    actual = mart(
        "owners_resolved",
        "crate_name owner_kind owner_type login org deleted_account owner_since",
        crate_owners=table("crate_id owner_kind owner_id created_at", *owner_rows),
        users=table("id gh_id gh_login", (7, -1, "gone")),
        teams=table("id login", (7, "host:org:team")),
    )
    assert [(*row[:-1], row[-1].hour) for row in actual] == [
        ("c1", 0, "user", "gone", None, True, 2),
        ("c1", 1, "team", "host:org:team", "org", False, 5),
        (None, 2, "unknown", None, None, False, 6),
    ]


def test_co_owned_crate_counts_for_each_owner_but_not_as_solely_owned(mart):
    owners = table(
        "crate_id owner_kind owner_id",
        (1, 0, 7),
        (1, 0, 7),
        (1, 2, 8),
        (2, 0, 7),
        (2, 1, 7),
        (3, 1, 7),
    )
    facts = downloads((10, 1, "01-01"), (20, 2, "01-01"))
    columns = "owner_kind crates downloads sole_crates sole_downloads"
    actual = mart(
        "owner_downloads", columns, crate_owners=owners, version_downloads=facts
    )
    assert actual == [(0, 2, 3, 1, 1), (1, 2, 2, 1, 0)]


def test_feature_usage_counts_default_versions_and_is_case_sensitive(mart):
    actual = mart(
        "feature_usage",
        "crate_id feature dependents is_defined",
        versions=table("id features", (10, '{"std": []}'), (20, "unreadable")),
        dependencies=table(
            "version_id crate_id features",
            *[
                (20, 1, "{std, std,}"),
                (20, 1, "{std}"),
                (10, 1, "{std,Std}"),
                (21, 1, "{old}"),
                (30, 2, "{std}"),
            ],
        ),
    )
    assert actual == [(1, "Std", 1, False), (1, "std", 2, True), (2, "std", 1, False)]


def test_default_feature_closure_handles_cycles_and_long_chains(mart):
    chain = {f"f{i}": [f"f{i + 1}"] for i in range(100_000)}
    cyclic_features = {
        "default": ["b", "dep:c", "C"],
        "b": ["Z", "default"],
        "Z": ["b", "c/x"],
        "c": [],
    }
    features = [
        cyclic_features,
        {"default": []},
        {"std": []},
        {"default": ["f0"], **chain},
    ]
    versions = table("id features", *enumerate([*map(json.dumps, features), None, "{"]))
    columns = "version_id defined_features enabled_features enabled_names"
    actual = mart("default_feature_closure", columns, versions=versions)
    assert actual == [
        (0, 3, 2, "Z,b"),
        (1, 0, 0, ""),
        (3, 100_000, 100_000, ",".join(sorted(chain))),
    ]


def test_lookalikes_are_within_edit_distance_one_of_more_popular_name(mart):
    names = ["ab-c", "AB_C", "abc", "ab-🦀", "ba-c", "ab-cd", "xyz", "xy"]
    counts = [100_000, None, 5, 5, 5, 100_000, 99_999, 0]
    crates = table("id name downloads", *zip(range(8), names, counts, strict=True))
    actual = mart(
        "lookalike_crate_names", "popular_id lookalike_id distance", crates=crates
    )
    assert actual == [(0, 1, 0), (0, 2, 1), (0, 3, 1), (5, 1, 1)]


def test_direct_dependents_exclude_duplicates_and_self_dependencies(mart):
    deps = table(
        "version_id crate_id kind",
        (10, 1, 0),
        (20, 1, 0),
        (20, 1, 0),
        (20, 1, 2),
        (30, 1, 7),
        (41, 1, 1),
    )
    columns = "crate_id dependents normal_dependents build_dependents dev_dependents ever_dependents"
    versions = VERSIONS + table("id crate_id", (41, 4))
    actual = mart("direct_dependents", columns, dependencies=deps, versions=versions)
    assert actual[:2] == [(1, 2, 1, 0, 1, 3), (2, 0, 0, 0, 0, 0)]


def test_dependency_changes_order_versions_by_utc_timestamp_then_id(mart):
    times = [(12, "05:00:00+05"), (10, "01:00:00"), (11, "01:00:00")]
    deps = [
        (12, 2, "^1", 0),
        (12, 3, "^1", 0),
        (10, 2, "^1", 0),
        (10, 2, "^1", 0),
        (10, 3, "^1", 2),
    ]
    actual = mart(
        "dependency_changes",
        "version_id needed_crate_id previous_version_id change",
        versions=table(
            "id crate_id created_at",
            *((version_id, 1, f"2025-01-01 {time}") for version_id, time in times),
        ),
        dependencies=table(
            "version_id crate_id req kind", *deps, (11, 2, "^1.0", 0), (11, 4, "*", 0)
        ),
    )
    assert actual == [
        (10, 3, 12, "removed"),
        (11, 2, 10, "changed"),
        (11, 4, 10, "added"),
    ]


def test_dependency_pairs_require_five_shared_dependents(mart):
    dependents = {1: range(4, 10), 2: range(4, 9), 3: [4, 4, 5, 6, 7]}
    deps = [
        (10 * dependent, crate, 0)
        for crate in dependents
        for dependent in dependents[crate]
    ] + [(80, 3, 2), (10, 9, 0)]
    columns = "crate_a crate_b both_users a_users b_users lift"
    actual = mart(
        "dependency_pairs",
        columns,
        dependencies=table("version_id crate_id kind", *deps),
    )
    assert actual == [(1, 2, 5, 6, 5, approx(7 / 6))]


def test_growth_includes_empty_months_and_ignores_null_publishers(mart):
    versions = table(
        "id crate_id published_by created_at",
        (10, 1, 7, "2025-02-01 01:00:00+02"),
        (11, 1, 7, "2025-03-01 00:00:00"),
        (20, 2, None, "2025-03-31 23:59:59"),
    )
    columns = (
        "month new_versions new_crates active_publishers new_publishers total_crates"
    )
    assert mart("registry_growth", columns, versions=versions) == [
        (JANUARY, 1, 1, 1, 1, 1),
        (FEBRUARY, 0, 0, 0, 0, 1),
        (MARCH, 2, 1, 1, 0, 2),
    ]


def test_outdated_requirements_ignore_yanked_and_prerelease_versions(mart):
    releases = [
        (10, "1.0.0", "f"),
        (11, "2.0.0", "f"),
        (12, "3.0.0", "t"),
        (13, "4.0.0-rc.1", "f"),
    ]
    actual = mart(
        "outdated_requirements",
        "crate_id needed_crate_id req resolved_num latest_num",
        versions=table(
            "id num yanked num_no_build crate_id",
            *((*row, row[1], 1) for row in releases),
        ),
        dependencies=table(
            "version_id crate_id req",
            (20, 1, "^1"),
            (20, 1, "^1"),
            (30, 1, "^2"),
            (40, 1, "^9"),
            (51, 1, "^1"),
        ),
    )
    assert actual == [(2, 1, "^1", "1.0.0", "2.0.0")]
