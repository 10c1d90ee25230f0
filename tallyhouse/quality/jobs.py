"""Check the tables of a warehouse or Parquet export against their declared rules."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.errors import ContractViolationError
from tallyhouse.models import declarations as models
from tallyhouse.models.schema import Model, Rule
from tallyhouse.operators.frames import create_literal_df, run_concurrently, union_all
from tallyhouse.quality import checks, columns, freshness, suite, volumes
from tallyhouse.registry import open_export, open_registry
from tallyhouse.warehouse.history import MERGE_KEY

log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every data test on the latest dump, including blocked models, and save the results as a mart."""
    registry = open_registry(spark, folder)
    report_df = registry.warehouse.save_mart(
        "quality_report", suite.quality_report(registry.staged_sources())
    )
    if suite.has_failures(report_df):
        log.error("the data tests of %s failed", folder)
    return report_df


def enforce_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the export's main tables that match their model without casts, and report the others' schema mismatches."""
    registry = open_export(spark, folder)
    models_by_table = {
        "raw_crates": models.CRATES,
        "raw_versions": models.VERSIONS,
        "raw_dependencies": models.DEPENDENCIES,
        "raw_version_downloads": models.VERSION_DOWNLOADS,
        "download_archives": models.VERSION_DOWNLOADS,
    }
    mismatches = []
    for name, model in models_by_table.items():
        try:
            validated_df = columns.enforce_contract(registry.export.read(name), model)
        except ContractViolationError as error:
            mismatches += [(name, *mismatch) for mismatch in error.findings]
        else:
            registry.warehouse.load(model, validated_df)
    schema = "table_name string, column_name string, problem string, expected_type string, actual_type string"
    return create_literal_df(spark, mismatches, schema)


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report the violations of every not-null and unique constraint, and the tables they would block."""
    return suite.constraint_report(open_registry(spark, folder).staged_sources())


def check_not_null(
    spark: SparkSession,
    folder: str,
    checked: Sequence[Model] = (models.CRATES, models.TEAMS, models.USERS),
) -> DataFrame:
    """Return the ids of the dump's packages, teams and users with a null in a required column, once per column."""
    registry = open_registry(spark, folder)

    def find_nulls(model: Model) -> DataFrame:
        required_columns = [
            column for column, rule in model.rules() if rule.test == "not_null"
        ]
        invalid_df = checks.check_not_null(registry.source(model), required_columns)
        return invalid_df.select(
            F.lit(model.name).alias("table_name"),
            "column_name",
            F.col("id").cast("bigint"),
        )

    return union_all(map(find_nulls, checked))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys in the download history, where uniqueness is not enforced on write."""
    return checks.check_unique(open_registry(spark, folder).history, MERGE_KEY)


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched foreign key of every orphan row, across all declared relationships."""
    tables = {
        model.name: df
        for model, df in open_registry(spark, folder).staged_sources().items()
    }
    relationships = [
        (model, column, rule.parent)
        for model, column, rule in _get_declared_rules("relationships")
    ]

    def find_orphans(relationship: tuple[Model, str, str]) -> DataFrame:
        model, column, parent = relationship
        orphans_df = checks.check_relationship(
            tables[model.name], column, tables[parent]
        )
        return orphans_df.selectExpr(
            *_table_column_literals(model, column),
            f"'{parent}' AS parent_table",
            f"{column} AS value",
        )

    return union_all(run_concurrently(spark, find_orphans, relationships).values())


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that are not in their column's accepted list, with the row count of each."""
    registry = open_registry(spark, folder)

    def find_invalid_values(model: Model, column: str, rule: Rule) -> DataFrame:
        invalid_df = checks.check_accepted_values(
            registry.table(model), column, rule.values
        )
        return invalid_df.selectExpr(*_table_column_literals(model, column), "*")

    return union_all(
        find_invalid_values(*declared_rule)
        for declared_rule in _get_declared_rules("accepted_values")
    )


def check_forbidden_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packages that have a forbidden name."""
    crates_df = (
        open_registry(spark, folder)
        .table(models.CRATES)
        .select("id", "name", "created_at")
    )
    is_forbidden = checks.has_forbidden_name("name", models.FORBIDDEN_NAMES)
    return checks.check_rows(crates_df, is_forbidden, models.FORBIDDEN_NAME_REASON)


def source_freshness(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Report raw download freshness at the warn and error deadlines of the ``as_of`` dump, and six hours after each."""
    midnight = dt.datetime.combine(as_of, dt.time())
    deadlines = (midnight + freshness.WARN_AFTER, midnight + freshness.ERROR_AFTER)
    check_times = [
        deadline + dt.timedelta(hours=hours)
        for deadline in deadlines
        for hours in (0, 6)
    ]
    return freshness.source_freshness(
        open_registry(spark, folder).source(models.VERSION_DOWNLOADS), check_times
    )


def check_daily_volumes(
    spark: SparkSession, folder: str, factor: float = volumes.TOLERANCE_FACTOR
) -> DataFrame:
    """Compare each day's volume in the history with its weekday baseline to detect missing and partial days."""
    return volumes.check_daily_volumes(
        open_registry(spark, folder).history, factor
    ).orderBy("date")


def _get_declared_rules(test: str) -> Iterator[tuple[Model, str, Rule]]:
    return (
        (model, column, rule)
        for model in models.MODELS
        for column, rule in model.rules()
        if rule.test == test
    )


def _table_column_literals(model: Model, column: str) -> list[str]:
    return [f"'{model.name}' AS table_name", f"'{column}' AS column_name"]
