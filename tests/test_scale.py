"""Tests for query plans that matter at scale and for code paths used only by large tables."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from tallyhouse.jobs import JOBS
from tallyhouse.marts import orphans
from tallyhouse.operators.broadcasts import (
    BROADCAST_LIMIT_KEY,
    broadcast_limit,
    fits_broadcast,
)
from tallyhouse.operators.membership import IdLookup
from tallyhouse.registry import open_registry
from tallyhouse.warehouse.store import MARTS
from tests.support import final_plan, collect_sorted_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the DataFrame's plan, last shuffle first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", final_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_broadcast_requires_measured_size_within_limit(spark, settings):
    with settings({BROADCAST_LIMIT_KEY: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(100), at_most=1000)
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 10000) AS text"), at_most=1
        )
        with pytest.raises(ValueError, match="nested"):
            fits_broadcast(spark.range(1).selectExpr("array(id) AS nested"))
    with settings(NO_BROADCASTS):
        assert not fits_broadcast(spark.range(0))


def test_broadcast_limit_is_derived_from_heap_size_unless_configured(spark, settings):
    assert (
        2**20
        < broadcast_limit(spark)
        < spark._jvm.Runtime.getRuntime().maxMemory() / 10
    )
    with settings({BROADCAST_LIMIT_KEY: "2GB"}):
        assert broadcast_limit(spark) == 2**31


@pytest.mark.parametrize(
    "limit, is_broadcast", [(10**6, True), (1000, True), (10, False)]
)
def test_id_lookup_results_match_across_join_strategies(
    frame, settings, limit, is_broadcast
):
    ids = [-(2**63), 2**63 - 1, *range(-70, 70, 3)]
    keys = [-(2**63), 2**63 - 2, *range(-75, 75), 5, 6, None]
    df = frame("key long", zip(keys))
    with settings({BROADCAST_LIMIT_KEY: str(limit)}):
        lookup = IdLookup(frame("id long", zip([*ids, None])))
    assert lookup.is_broadcast == is_broadcast
    assert Counter(
        collect_sorted_rows(lookup.flag_unknown(df, "key", "unknown"))
    ) == Counter((k, k not in ids) for k in keys)
    assert Counter(collect_sorted_rows(lookup.unknown_rows(df, "key"))) == Counter(
        (k,) for k in keys if k not in ids
    )


def test_history_is_shuffled_by_version_only_when_versions_exceed_broadcast_limit(
    spark, settings, odd_export
):
    def get_monthly_totals_shuffle_keys() -> list[list[str]]:
        registry = open_registry(spark, odd_export)
        return shuffle_keys(
            orphans.monthly_totals(
                orphans.flagged_months(registry.history, registry.versions)
            )
        )

    with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert get_monthly_totals_shuffle_keys() == [["month"]]
        with settings({BROADCAST_LIMIT_KEY: "1000"}):
            assert get_monthly_totals_shuffle_keys() == [["month"], ["word"]]
        with settings({BROADCAST_LIMIT_KEY: "100"}):
            assert ["version_id", "month"] in get_monthly_totals_shuffle_keys()


@pytest.mark.parametrize("name", ["newest_version_adoption", "download_spikes"])
def test_daily_downloads_use_shuffled_hash_join_without_aggregating_by_version(
    spark, settings, odd_export, monkeypatch, name
):
    monkeypatch.setattr("tallyhouse.marts.downloads.materialize", lambda df, *_: df)
    with settings(NO_BROADCASTS):
        plan = final_plan(JOBS[name](spark, odd_export))
    assert (
        "ShuffledHashJoin [version_id" in plan
        and "HashAggregate(keys=[version_id" not in plan
    )


def test_marts_prune_partitions_and_columns(spark, settings, warehouse, odd_export):
    registry = open_registry(spark, odd_export)
    warehouse.history.append(registry.recent_downloads.filter("date >= '2025-02-15'"))
    recent_df = warehouse.history.read().filter("date = '2025-02-16'")
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            orphans.monthly_orphan_rate(
                orphans.flagged_months(recent_df, registry.versions)
            )
        )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-02-16", plan)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "version_id:bigint",
        "id:bigint",
    }


def test_rows_are_written_and_counted_exactly_once_on_task_retry(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 100_000, 1, 2).selectExpr(
        "id AS version_id",
        "1L AS downloads",
        "date_add('2025-01-01', int(id % 3)) AS date",
    )
    df = df.mapInArrow(fail_first_attempt, df.schema)
    assert (
        warehouse.replace(MARTS, "copy", df)
        == warehouse.read(MARTS, "copy").count()
        == 100_000
    )
    assert (
        warehouse.history.append(df, daily_files=True).rows
        == warehouse.history.read().count()
        == 100_000
    )
    assert (
        warehouse.history.upsert(df).rows == warehouse.history.read().count() == 100_000
    )
