"""Reconcile the registry's denormalized values against its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import semver
from tallyhouse.functions.text import set_items
from tallyhouse.marts.releases import default_releases
from tallyhouse.operators.frames import union_all


def stored_counter_audit(
    categories: DataFrame,
    category_links: DataFrame,
    keywords: DataFrame,
    keyword_links: DataFrame,
    packages: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    """Return stored package, release and download counters that are null or differ from their recomputed values."""

    def recount_crates(entity: str, entities: DataFrame, links: DataFrame) -> DataFrame:
        counts = links.groupBy(F.col(f"{entity}_id").alias("id")).agg(
            F.count_distinct("crate_id").alias("crates")
        )
        return entities.join(counts, "id", "left").selectExpr(
            f"'{entity}_crates' AS counter",
            "id",
            "crates_cnt AS stored_value",
            "crates AS recounted_value",
        )

    release_totals = versions.groupBy(F.col("crate_id").alias("id")).agg(
        F.count("*").alias("releases"), F.sum("downloads").alias("release_downloads")
    )
    per_package = packages.join(release_totals, "id", "left").selectExpr(
        "id",
        "stack(2, 'crate_versions', num_versions, releases, 'crate_downloads', downloads, release_downloads)"
        " AS (counter, stored_value, recounted_value)",
    )
    per_category = recount_crates("category", categories, category_links)
    per_keyword = recount_crates("keyword", keywords, keyword_links)
    return (
        union_all([per_category, per_keyword, per_package])
        .fillna(0, "recounted_value")
        .filter("stored_value IS DISTINCT FROM recounted_value")
        .withColumn("difference", F.col("stored_value") - F.col("recounted_value"))
    )


def default_version_audit(packages: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare each package's top-ranked release with its stored default version.

    Only valid semantic versions are ranked. Non-yanked releases are preferred, then stable releases, then
    the highest version, with the highest id as the tiebreaker.
    """
    version = F.col("num_no_build")
    rank_key = F.struct(
        ~F.col("yanked"),
        semver.prerelease_tag(version) == "",
        semver.sort_key(version),
        "id",
        "num",
    )
    best_releases = (
        versions.filter(semver.is_valid(version))
        .select("crate_id", rank_key.alias("merit"))
        .groupBy("crate_id")
        .agg(F.max("merit").alias("best"))
    )
    return (
        packages.selectExpr("id AS crate_id", "default_version_id")
        .join(best_releases, "crate_id", "left")
        .selectExpr(
            "crate_id",
            "best.id AS best_version_id",
            "best.num AS best_num",
            "default_version_id",
            "coalesce(best.id = default_version_id, false) AS agrees",
        )
    )


def keyword_copy_audit(
    packages: DataFrame, versions: DataFrame, links: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return package keywords found only on the default release or only in the link table, ignoring case."""
    release_keywords = default_releases(packages, versions, "keywords").select(
        "crate_id", set_items(F.lower("keywords")).alias("keywords")
    )
    from_version = release_keywords.selectExpr(
        "crate_id", "explode(keywords) AS keyword", "'version' AS found_in"
    )
    from_links = (
        links.join(
            keywords.selectExpr("id AS keyword_id", "lower(trim(keyword)) AS keyword"),
            "keyword_id",
        )
        .filter("keyword != ''")
        .join(release_keywords, "crate_id", "left_semi")
        .selectExpr("crate_id", "keyword", "'links' AS found_in")
    )
    return (
        from_version.unionByName(from_links)
        .groupBy("crate_id", "keyword")
        .agg(
            F.expr("bool_or(found_in = 'version') AS on_version"),
            F.expr("bool_or(found_in = 'links') AS in_links"),
        )
        .filter("on_version != in_links")
        .selectExpr(
            "crate_id", "keyword", "IF(on_version, 'version', 'links') AS found_in"
        )
    )
