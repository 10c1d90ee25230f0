"""Compute exact item co-occurrence counts while limiting pair explosion in large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import repartition_by
from tallyhouse.operators.scratch import TempParquet, materialize
from tallyhouse.operators.skew import skew_join, top_n_per_group

TILE_WIDTH = 256


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return item pairs ``a < b`` that share at least ``min_support`` baskets, with the count in ``baskets``.

    ``basket_items`` must have distinct (``basket``, ``item``) rows. Three optimizations preserve exact counts:

    * Items below the minimum support cannot be in a frequent pair and are pruned first.
    * A frequent pair must also occur outside the ``min_support - 1`` largest baskets of either item. Where
      those baskets exceed ``tile_width``, the item's rows are excluded from candidate generation and only
      used to complete the candidates' counts. This avoids the quadratic cost of a few very large baskets.
    * The remaining items of a large basket are split into tiles, which are distributed across tasks.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .select("item")
    )
    basket_items = skew_join(basket_items, frequent_items, ["item"], "left_semi")
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
    checkpoint = TempParquet(
        skew_join(basket_items, basket_sizes, ["basket"]),
        "baskets",
        observe={"widest": F.max("width")},
    )
    basket_items = checkpoint.rows
    if (checkpoint.observed["widest"] or 0) <= tile_width:
        return _count_pairs(_build_tiles(basket_items, tile_width)).filter(
            F.col("baskets") >= min_support
        )

    large_baskets = basket_items.filter(F.col("width") > tile_width)
    excluded_df = materialize(
        top_n_per_group(
            large_baskets, ["item"], [F.desc("width"), "basket"], min_support - 1
        ),
        "aside",
    )
    candidates = _count_pairs(
        _build_tile_pairs(
            basket_items.join(excluded_df, ["basket", "item"], "left_anti"), tile_width
        )
    )
    return _add_excluded_basket_counts(
        candidates, excluded_df, large_baskets, min_support
    ).filter(F.col("baskets") >= min_support)


def _build_tiles(basket_items: DataFrame, tile_width: int) -> DataFrame:
    """Split each basket into tiles (sorted arrays of about ``tile_width`` items) and pair each with itself."""
    tile_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("width") / tile_width))
    tiles = basket_items.groupBy("basket", tile_id.alias("tile")).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return tiles.withColumn("partners", F.col("items"))


def _build_tile_pairs(basket_items: DataFrame, tile_width: int) -> DataFrame:
    """Pair each tile with itself and with every other tile in the same basket."""
    tiles = _build_tiles(basket_items, tile_width)
    max_tile_ids = tiles.groupBy("basket").agg(F.max("tile").alias("last"))
    tiles = tiles.join(max_tile_ids, "basket").withColumn(
        "other", F.explode(F.sequence(F.lit(0), "last"))
    )
    right_tiles = tiles.selectExpr(
        "basket", "other AS tile", "tile AS other", "partners"
    )
    join_keys = ["basket", "tile", "other"]
    return repartition_by(tiles.drop("partners"), *join_keys).join(
        right_tiles.hint("merge"), join_keys
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.select(F.explode("items").alias("a"), "partners")
        .select("a", F.explode("partners").alias("b"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )


def _add_excluded_basket_counts(
    candidates: DataFrame,
    excluded_df: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were excluded for at least one."""
    excluded_by_item = excluded_df.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    for item_col in ("a", "b"):
        candidates = skew_join(
            candidates,
            excluded_by_item.toDF(item_col, f"{item_col}_aside"),
            [item_col],
            "left",
        )
    unchecked_baskets = F.array_union(
        F.coalesce("a_aside", F.array()), F.coalesce("b_aside", F.array())
    )
    candidates = candidates.select(
        "a", "b", "baskets", unchecked_baskets.alias("unchecked")
    )
    candidates = materialize(
        candidates.filter(F.col("baskets") + F.size("unchecked") >= min_support),
        "pairs",
    )
    matched_df = candidates.select("a", "b", F.explode("unchecked").alias("basket"))
    for item_col in ("a", "b"):
        matched_df = matched_df.join(
            large_baskets.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "left_semi",
        )
    counts = candidates.drop("unchecked").unionByName(
        matched_df.selectExpr("a", "b", "1L AS baskets")
    )
    return counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))
