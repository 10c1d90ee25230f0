import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.operators.scratch import TempParquet, get_scratch_root
from tallyhouse.operators.skew import (
    assign_range_blocks,
    skew_join,
    max_before,
    rank_descending,
    sum_before,
    top_n_per_group,
)
from tests.support import final_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    return spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key", "hash(id) % 50 AS value"
    )


def test_temp_parquet_is_written_under_scratch_root(spark):
    temp_parquet = TempParquet(spark.range(5), observe={"rows": F.count("*")})
    assert temp_parquet.folder.path.startswith(get_scratch_root(spark).path)
    assert (temp_parquet.observed, temp_parquet.rows.count()) == ({"rows": 5}, 5)
    temp_parquet.discard()
    assert not temp_parquet.folder.exists()


def test_skew_join_lets_aqe_split_skewed_partitions(skewed, settings):
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(small_partition_conf):
        counts_df = skewed.groupBy("key").count()
        assert "skew=true" not in final_plan(skewed.join(counts_df, "key"))
        assert "skew=true" in final_plan(skew_join(skewed, counts_df, ["key"]))


def test_top_n_per_group_limits_before_shuffle(skewed):
    top_df = top_n_per_group(
        skewed.filter("key = 0").withColumn("key", F.expr("id % 4")),
        ["key"],
        [F.desc("id")],
        1,
    )
    assert collect_sorted_rows(top_df.select("id", "position")) == [
        (19_996, 1),
        (19_998, 1),
    ]
    assert "row_number(), 1, Partial" in final_plan(top_df)


def test_blockwise_prefix_scans_match_window_functions(skewed, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blocks_df = assign_range_blocks(skewed, ["key", "id"])
    assert blocks_df.filter("key = 0").select("block").distinct().count() > 1
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.when(F.col("id") % 7 == 0, F.col("value") * F.col("id"))
    expected_by_scan = {
        sum_before: F.zeroifnull(F.sum(value).over(window)),
        max_before: F.max(value).over(window),
    }
    for scan, expected_col in expected_by_scan.items():
        actual_df = scan(blocks_df, ["key"], ["id"], value)
        assert collect_sorted_rows(
            actual_df.select("id", "before")
        ) == collect_sorted_rows(skewed.select("id", expected_col))


def test_rank_descending_matches_window_rank(skewed):
    expected_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked_df = rank_descending(skewed, ["key"], "value", "rank")
    assert collect_sorted_rows(ranked_df.select("id", "rank")) == collect_sorted_rows(
        skewed.select("id", expected_rank)
    )


@pytest.mark.parametrize("min_baskets, tile_width", [(3, 256), (3, 6), (5, 2), (1, 6)])
def test_frequent_pairs_match_brute_force(frame, min_baskets, tile_width):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(-5, 45), size)
        for size in [50, 40, 40, 25, 12, 7, 7, 6, 1] + [4] * 25
    ]
    basket_items_df = frame(
        "basket long, item long",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert (
        collect_sorted_rows(frequent_pairs(basket_items_df, min_baskets, tile_width))
        == expected
    )


def test_largest_baskets_generate_no_candidate_pairs(spark):
    items_df = spark.range(100_000)
    basket_items_df = items_df.selectExpr(
        "id AS item", "explode(array(-1, -2, id DIV 2)) AS basket"
    )
    assert collect_sorted_rows(
        frequent_pairs(basket_items_df, 3).groupBy(F.expr("b - a"), "baskets").count()
    ) == [(1, 3, 50_000)]
