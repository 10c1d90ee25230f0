"""Analyze direct dependencies between packages and how they change across releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.releases import successive_releases
from tallyhouse.models.declarations import BUILD, DEV, NORMAL
from tallyhouse.operators.broadcasts import broadcast_if_small
from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import skew_join

MIN_COMMON_USERS = 5


def current_dependencies(packages: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the dependency rows of default releases, with the declaring package's id as ``dependent``."""
    return dependencies.join(
        packages.selectExpr("id AS dependent", "default_version_id AS version_id"),
        "version_id",
    )


def dependency_edges(packages: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return distinct edges from a package (``src``) to other known packages (``dst``) its default release depends on."""
    return (
        current_dependencies(packages, dependencies)
        .selectExpr("dependent AS src", "crate_id AS dst")
        .filter("src != dst")
        .distinct()
        .join(packages.selectExpr("id AS dst"), "dst")
        .select("src", "dst")
    )


def runtime_edges(packages: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the edges for normal dependencies, including optional ones."""
    return dependency_edges(packages, dependencies.filter(F.col("kind") == NORMAL))


def build_edges(packages: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the edges required by every build: non-optional normal and build dependencies."""
    return dependency_edges(
        packages,
        dependencies.filter(F.col("kind").isin(NORMAL, BUILD) & ~F.col("optional")),
    )


def direct_dependents(
    packages: DataFrame, versions: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Count each package's current (total and by kind) and all-time direct dependents, excluding itself."""
    kinds = {
        "normal_dependents": NORMAL,
        "build_dependents": BUILD,
        "dev_dependents": DEV,
    }
    current = (
        current_dependencies(packages, dependencies)
        .filter("dependent != crate_id")
        .groupBy("crate_id", "dependent")
        .agg(
            *(
                F.bool_or(F.col("kind") == kind).alias(name)
                for name, kind in kinds.items()
            )
        )
        .groupBy("crate_id")
        .agg(
            F.count("*").alias("dependents"),
            *(F.count_if(name).alias(name) for name in kinds),
        )
    )
    releases = broadcast_if_small(
        versions.selectExpr("id AS version_id", "crate_id AS dependent")
    )
    all_time = (
        dependencies.join(releases, "version_id")
        .filter("dependent != crate_id")
        .groupBy("crate_id")
        .agg(F.count_distinct("dependent").alias("ever_dependents"))
    )
    return (
        packages.selectExpr("id AS crate_id")
        .join(current, "crate_id", "left")
        .join(all_time, "crate_id", "left")
        .fillna(0)
    )


def dependency_changes(versions: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return the normal dependencies that each release added, removed or changed since the previous release.

    Each dependency row is used in up to two comparisons: as the new side for its own release and as
    the old side for the next. This way the large table is joined only once and then aggregated.
    """
    group_cols = ["version_id", "needed_crate_id", "crate_id", "previous_version_id"]
    sides = successive_releases(versions).withColumn(
        "side", F.explode(F.array("version_id", "previous_version_id"))
    )
    requirements = dependencies.filter(F.col("kind") == NORMAL).selectExpr(
        "version_id AS side", "crate_id AS needed_crate_id", "req"
    )
    change_type = (
        F.when(~F.col("old"), "added")
        .when(~F.col("new"), "removed")
        .otherwise("changed")
    )
    return (
        requirements.join(sides, "side")
        .groupBy(*group_cols, "req")
        .agg(
            F.expr("bool_or(side = version_id) AS new"),
            F.expr("bool_or(side != version_id) AS old"),
        )
        .groupBy(*group_cols)
        .agg(
            F.bool_or("new").alias("new"),
            F.bool_or("old").alias("old"),
            F.expr("bool_or(new != old) AS differs"),
        )
        .filter("differs")
        .select(*group_cols, change_type.alias("change"))
    )


def dependency_pairs(
    edges: DataFrame, min_support: int = MIN_COMMON_USERS
) -> DataFrame:
    """Return package pairs with at least ``min_support`` common dependents, and the lift of each pair.

    Lift is the ratio of observed co-occurrence to that expected if the two were chosen independently.
    """
    edges = materialize(edges, "edges")
    dependent_counts = edges.groupBy("dst").count()
    pairs = frequent_pairs(
        edges.selectExpr("src AS basket", "dst AS item"), min_support
    )
    pairs = pairs.selectExpr("a AS crate_a", "b AS crate_b", "baskets AS both_users")
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            dependent_counts.toDF(f"crate_{side}", f"{side}_users"),
            [f"crate_{side}"],
        )
    total_dependents = edges.select(F.count_distinct("src")).scalar()
    lift = (
        F.col("both_users").cast("double")
        * total_dependents
        / (F.col("a_users").cast("double") * F.col("b_users"))
    )
    return pairs.select(
        "crate_a", "crate_b", "both_users", "a_users", "b_users", lift.alias("lift")
    )
