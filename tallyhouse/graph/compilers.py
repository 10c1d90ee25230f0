"""Minimum compiler version required by a package and its transitive dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.dependencies import build_edges
from tallyhouse.marts.releases import default_releases
from tallyhouse.operators.propagation import PropagationGraph, make_aggregate_merge
from tallyhouse.operators.scratch import materialize

_VERSION_PATTERN = r"^[0-9]{1,9}(\.[0-9]{1,9}){0,2}\z"


def required_compiler_version(
    packages: DataFrame, versions: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return each package's declared compiler version and the maximum across it and its transitive dependencies.

    Platform-specific dependencies are excluded. ``cause_id`` is the package itself if it declares the required
    version, otherwise the smallest dependency id that does. Declarations other than one to three dot-separated
    numbers are ignored. Each package propagates only its maximum requirement, and only when that increases,
    so the state is one row per package.
    """
    declared_versions = materialize(
        default_releases(packages, versions, "rust_version")
        .filter(F.col("rust_version").rlike(_VERSION_PATTERN))
        .selectExpr(
            "crate_id",
            "CAST(slice(split(rust_version || '.0.0', '[.]'), 1, 3) AS array<bigint>) AS own",
        ),
        "compilers",
    )
    # Append the id's bitwise complement to the version components so that max() breaks ties by smallest id.
    initial_state = declared_versions.selectExpr(
        "crate_id AS node", "array_append(own, ~crate_id) AS demand", "true AS active"
    )
    merge = make_aggregate_merge(
        ["node"],
        "max(demand) AS demand",
        "NOT max(demand) <=> max(IF(sent, NULL, demand)) AS active",
    )
    edges = build_edges(packages, dependencies.filter("target IS NULL"))
    requirements = PropagationGraph(
        edges.selectExpr("dst AS node", "src AS target")
    ).settle(initial_state, merge)
    return (
        packages.selectExpr("id AS crate_id")
        .join(declared_versions, "crate_id", "left")
        .join(
            requirements.selectExpr(
                "node AS crate_id", "slice(demand, 1, 3) AS required", "demand"
            ),
            "crate_id",
            "left",
        )
        .selectExpr(
            "crate_id",
            "array_join(CAST(own AS array<string>), '.') AS declared_version",
            "array_join(CAST(required AS array<string>), '.') AS required_version",
            "IF(own = required, crate_id, ~demand[3]) AS cause_id",
            "coalesce(own < required, false) AS understated",
        )
    )
