"""Load a dump into a warehouse: raw tables, validated staging tables, SQL marts and test results."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import DateTimeException, NumberFormatException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InvalidLayoutError, ValueParseError, WriteRejectedError
from tallyhouse.functions.times import to_naive_utc
from tallyhouse.models.declarations import MODELS, VERSION_DOWNLOADS
from tallyhouse.models.schema import Model
from tallyhouse.operators.frames import create_literal_df, run_concurrently
from tallyhouse.operators.scratch import TempParquet
from tallyhouse.plans.sql_steps import (
    QUALITY_REPORT_TABLE,
    StepOutcome,
    read_queries,
    refresh_sql_marts,
    run_sql_tests,
)
from tallyhouse.quality.freshness import source_freshness
from tallyhouse.quality.suite import quality_report
from tallyhouse.registry import StoredRegistry
from tallyhouse.sources.dump import find_sources, read_dump_csv
from tallyhouse.sources.export import ParquetExport
from tallyhouse.sources.inference import (
    SampledSchema,
    TypeInferenceError,
    with_inferred_types,
)
from tallyhouse.warehouse.catalog import list_tables
from tallyhouse.warehouse.store import RAW, STAGING, Warehouse

log = logging.getLogger(__name__)


class ModelOutcome(NamedTuple):
    """The result of a run for one model. Row counts are None if the table does not exist.

    ``status`` is ``stale`` if the run stopped before staging, ``blocked`` if the write was
    rejected, and otherwise the worst result of the model's tests: ``fail``, ``warn`` or ``pass``.
    """

    table_name: str
    raw_rows: int
    rows_before: int | None
    rows_after: int | None
    status: str
    detail: str | None


@dataclass(frozen=True)
class Project:
    """User configuration for a run: type inference in the raw layer, and SQL marts and tests keyed by name."""

    infer_types: bool = False
    marts: Mapping[str, str] = field(default_factory=dict)
    tests: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        marts_path: str | None = None,
        tests_path: str | None = None,
        infer_types: bool = False,
    ) -> Project:
        return cls(
            infer_types,
            read_queries(spark, marts_path),
            read_queries(spark, tests_path),
        )


DEFAULT_PROJECT = Project()


@dataclass(frozen=True)
class Run:
    """The result of an initial load or an update. ``freshness`` is None for an initial load."""

    outcomes: list[ModelOutcome]
    freshness: str | None = None
    marts: Sequence[StepOutcome] = ()
    tests: Sequence[StepOutcome] = ()

    @property
    def statuses(self) -> Counter[str]:
        return Counter(
            outcome.status for outcome in (*self.outcomes, *self.marts, *self.tests)
        )

    @property
    def failed(self) -> bool:
        return not self.statuses.keys() <= {"pass", "warn"}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        count_fields = "raw_rows bigint, rows_before bigint, rows_after bigint"
        return create_literal_df(
            spark,
            self.outcomes,
            f"table_name string, {count_fields}, status string, detail string",
        )


def read_dump(spark: SparkSession, dump_root: str) -> dict[str, DataFrame]:
    """Read the dump's CSV files with string columns, keyed by file stem, or the sources of a Parquet export."""
    export = ParquetExport(spark, dump_root)
    if export.exists():
        return run_concurrently(
            spark, export.source, [model.source for model in MODELS]
        )
    paths = find_sources(spark, dump_root)
    return run_concurrently(
        spark, lambda name: read_dump_csv(spark, paths[name]), paths
    )


def load_dump(
    warehouse: Warehouse, dump_root: str, infer_types: bool = False
) -> dict[str, int]:
    """Overwrite one raw table per CSV file in the dump, and return the row count of each."""
    with _load_raw_sources(
        warehouse, read_dump(warehouse.spark, dump_root), infer_types
    ) as raw_sources:
        return {name: source.count for name, source in raw_sources.items()}


def build_warehouse(
    spark: SparkSession,
    dump_root: str,
    warehouse_root: str,
    project: Project = DEFAULT_PROJECT,
) -> Run:
    """Run the initial load of a dump; see ``build``."""
    return build(
        Warehouse(spark, warehouse_root), read_dump(spark, dump_root), project=project
    )


def update_warehouse(
    spark: SparkSession,
    dump_root: str,
    warehouse_root: str,
    as_of: dt.datetime | None = None,
    lookback_days: int = 0,
    project: Project = DEFAULT_PROJECT,
) -> Run:
    """Run an incremental update from a dump; see ``update``."""
    return update(
        Warehouse(spark, warehouse_root),
        read_dump(spark, dump_root),
        as_of,
        lookback_days,
        project=project,
    )


def build(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    models: Sequence[Model] = MODELS,
    project: Project = DEFAULT_PROJECT,
) -> Run:
    """Load the raw layer, stage the models, refresh the marts and run tests, with no freshness check or date cutoff."""
    _require_sources(sources, models)
    with _load_raw_sources(
        warehouse, sources, project.infer_types, models
    ) as raw_sources:
        return _log_run(_stage_and_test(warehouse, models, raw_sources, project))


def update(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime | None = None,
    lookback_days: int = 0,
    models: Sequence[Model] = MODELS,
    project: Project = DEFAULT_PROJECT,
) -> Run:
    """Reload the raw layer and, unless it is stale, overwrite the snapshots and marts and extend the history.

    Only days before the date of ``as_of`` (UTC, defaults to now) are added to the history, since that day
    is still incomplete. Rerunning an update, even after an interruption, does not create duplicate rows.
    """
    _require_sources(sources, [*models, VERSION_DOWNLOADS])
    as_of = to_naive_utc(as_of)
    with _load_raw_sources(
        warehouse, sources, project.infer_types, models
    ) as raw_sources:
        freshness = source_freshness(
            raw_sources[VERSION_DOWNLOADS.source].rows, [as_of]
        ).first()["status"]
        if freshness != "error":
            return _log_run(
                _stage_and_test(
                    warehouse,
                    models,
                    raw_sources,
                    project,
                    freshness,
                    as_of.date(),
                    lookback_days,
                )
            )
    counts = _get_staging_row_counts(warehouse)
    stale_outcomes = [
        ModelOutcome(
            model.name,
            raw_sources[model.source].count,
            counts.get(model.name),
            counts.get(model.name),
            "stale",
            None,
        )
        for model in models
    ]
    return _log_run(Run(stale_outcomes, freshness))


def run_tests(
    warehouse: Warehouse, queries: Mapping[str, str]
) -> tuple[DataFrame, list[StepOutcome]]:
    """Run the declared tests and SQL tests on the published tables. Return the saved report and SQL test outcomes.

    In the report, a SQL test has its name in ``test`` and null table and column names.
    """
    outcomes = run_sql_tests(warehouse, queries)
    report_df = create_literal_df(
        warehouse.spark,
        [
            (None, None, outcome.name, "error", outcome.rows, outcome.status)
            for outcome in outcomes
        ],
        "table_name string, column_name string, test string, severity string, failures bigint, status string",
    )
    if tables := StoredRegistry(warehouse).published_tables():
        report_df = quality_report(tables).unionByName(report_df)
    return warehouse.save_mart(QUALITY_REPORT_TABLE, report_df), outcomes


class _RawSource(NamedTuple):
    count: int
    rows: DataFrame


@contextmanager
def _load_raw_sources(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    infer_types: bool,
    models: Sequence[Model] = (),
) -> Iterator[dict[str, _RawSource]]:
    """Overwrite one raw table per source, and yield each source's stored rows for staging.

    Type inference can lose information that a model preserves, such as the trailing zero of version ``1.70``. For such
    sources, and those whose sampled types were wrong, an uncast copy stays in the shared folder until the context exits.
    """
    warehouse.create_layers()
    warehouse.history.table.recover()
    with ExitStack() as stack:

        def load_source(name: str) -> _RawSource:
            if not infer_types:
                return _RawSource(
                    warehouse.replace(RAW, name, sources[name]),
                    warehouse.read(RAW, name),
                )
            if all(data_type == "string" for _, data_type in sources[name].dtypes):
                sampled_schema = SampledSchema(sources[name])
                if all(
                    _can_stage_from_inferred_types(sampled_schema.rows, model)
                    for model in models
                    if model.source == name
                ):
                    with suppress(TypeInferenceError):
                        row_count = warehouse.replace(
                            RAW,
                            name,
                            sampled_schema.rows,
                            lambda _: sampled_schema.confirm(),
                        )
                        return _RawSource(row_count, warehouse.read(RAW, name))
            source_df = stack.enter_context(TempParquet(sources[name], "text")).rows
            return _RawSource(
                warehouse.replace(RAW, name, with_inferred_types(source_df)), source_df
            )

        yield run_concurrently(warehouse.spark, load_source, sources)


def _can_stage_from_inferred_types(typed_df: DataFrame, model: Model) -> bool:
    return all(
        data_type in ("string", model.column_types.get(name, data_type))
        for name, data_type in typed_df.dtypes
    )


def _log_run(result: Run) -> Run:
    if result.failed:
        log.error("the run failed: %s", dict(result.statuses))
    return result


def _require_sources(sources: Mapping[str, DataFrame], models: Sequence[Model]) -> None:
    if missing_sources := sorted(
        {model.source for model in models}.difference(sources)
    ):
        raise InvalidLayoutError(f"the dump lacks {', '.join(missing_sources)}")


def _get_staging_row_counts(warehouse: Warehouse) -> dict[str, int]:
    return dict(
        list_tables(warehouse, (STAGING,)).select("table_name", "row_count").collect()
    )


def _stage_and_test(
    warehouse: Warehouse,
    models: Sequence[Model],
    raw_sources: Mapping[str, _RawSource],
    project: Project,
    freshness: str | None = None,
    cutoff_date: dt.date | None = None,
    lookback_days: int = 0,
) -> Run:
    """Write the models concurrently, refresh the marts, and then test the stored tables."""

    def write_model(model: Model) -> int | WriteRejectedError:
        try:
            return warehouse.load(
                model, raw_sources[model.source].rows, cutoff_date, lookback_days
            )
        except WriteRejectedError as error:
            return error
        except (NumberFormatException, DateTimeException) as error:
            return ValueParseError(model.name, [error.getMessage().partition("\n")[0]])

    counts_before = _get_staging_row_counts(warehouse)
    # Start the history write first because it takes the longest.
    write_results = run_concurrently(
        warehouse.spark,
        write_model,
        sorted(models, key=lambda model: model is not VERSION_DOWNLOADS),
    )
    mart_outcomes = refresh_sql_marts(warehouse, project.marts)
    report_df, test_outcomes = run_tests(warehouse, project.tests)
    issues = report_df.filter("status != 'pass'").collect()

    def build_outcome(model: Model) -> ModelOutcome:
        rows_before = counts_before.get(model.name)
        result = write_results[model]
        if isinstance(result, WriteRejectedError):
            return ModelOutcome(
                model.name,
                raw_sources[model.source].count,
                rows_before,
                rows_before,
                "blocked",
                str(result),
            )
        if model is VERSION_DOWNLOADS:
            result = (
                warehouse.history.read().count()
                if lookback_days
                else (rows_before or 0) + result
            )
        model_issues = sorted(
            issue for issue in issues if issue.table_name == model.name
        )
        status = (
            "fail"
            if any(issue.status == "fail" for issue in model_issues)
            else "warn" if model_issues else "pass"
        )
        detail = "; ".join(
            f"{issue.column_name} {issue.test}: {issue.failures}"
            for issue in model_issues
        )
        return ModelOutcome(
            model.name,
            raw_sources[model.source].count,
            rows_before,
            result,
            status,
            detail or None,
        )

    return Run(
        [build_outcome(model) for model in models],
        freshness,
        mart_outcomes,
        test_outcomes,
    )
