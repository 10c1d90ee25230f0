"""Package ownership marts. Owners have a composite key of kind and id, since a user and a team may share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.marts.tallies import aggregate_by_crate
from tallyhouse.models.declarations import DELETED_ACCOUNT_IDS, TEAM, USER
from tallyhouse.operators.skew import skew_join

OWNER_KEY = ["owner_kind", "owner_id"]


def distinct_ownerships(owners: DataFrame) -> DataFrame:
    """Return the distinct (package, owner) pairs where the owner is a user or team."""
    return (
        owners.filter(F.col("owner_kind").isin(USER, TEAM))
        .select("crate_id", *OWNER_KEY)
        .distinct()
    )


def owners_resolved(
    owners: DataFrame, users: DataFrame, teams: DataFrame, crates: DataFrame
) -> DataFrame:
    """Resolve each ownership to its user or team, flagging unknown and deleted owners."""
    user_accounts = users.select(
        F.lit(USER).alias("owner_kind"),
        F.col("id").alias("owner_id"),
        F.lit("user").alias("owner_type"),
        F.col("gh_login").alias("login"),
        F.col("gh_id").isin(*DELETED_ACCOUNT_IDS).alias("deleted_account"),
    )
    team_accounts = teams.select(
        F.lit(TEAM).alias("owner_kind"),
        F.col("id").alias("owner_id"),
        F.lit("team").alias("owner_type"),
        "login",
        F.get(F.split("login", ":"), 1).alias("org"),
    )
    return (
        owners.groupBy("crate_id", *OWNER_KEY)
        .agg(F.min("created_at").alias("owner_since"))
        .join(
            crates.selectExpr("id AS crate_id", "name AS crate_name"),
            "crate_id",
            "left",
        )
        .join(
            user_accounts.unionByName(team_accounts, allowMissingColumns=True),
            OWNER_KEY,
            "left",
        )
        .fillna({"owner_type": "unknown", "deleted_account": False})
        .select(
            "crate_id",
            *OWNER_KEY,
            "crate_name",
            "owner_type",
            "login",
            "org",
            "deleted_account",
            "owner_since",
        )
    )


def owner_downloads(
    downloads: DataFrame, versions: DataFrame, owners: DataFrame
) -> DataFrame:
    """Compute package counts and downloads per owner, for all owned packages and for solely owned ones."""
    ownerships = distinct_ownerships(owners)
    crate_stats = (
        ownerships.groupBy("crate_id")
        .agg((F.count("*") == 1).alias("sole"))
        .join(aggregate_by_crate(downloads, versions), "crate_id", "left")
    )
    return (
        skew_join(ownerships, crate_stats, ["crate_id"])
        .groupBy(*OWNER_KEY)
        .agg(
            F.count("*").alias("crates"),
            sum_or_zero("downloads").alias("downloads"),
            F.count_if("sole").alias("sole_crates"),
            sum_or_zero("downloads", F.col("sole")).alias("sole_downloads"),
        )
    )
