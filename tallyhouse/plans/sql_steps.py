"""User-defined SQL marts and tests: folders of ``NAME.sql`` files, each containing one SELECT."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.errors import InvalidLayoutError, QueryRejectedError, Refused
from tallyhouse.files import Location
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.warehouse.adhoc import read_only_sql, get_referenced_tables
from tallyhouse.warehouse.store import MARTS, Warehouse

QUALITY_REPORT_TABLE = "quality_report"


class StepOutcome(NamedTuple):
    """The result of a SQL step. ``rows`` counts a mart's rows or a test's failing rows.

    ``status`` is pass, fail or error. For an error, ``detail`` holds the message.
    """

    name: str
    rows: int | None
    status: str
    detail: str | None = None


def read_queries(spark: SparkSession, *paths: str | None) -> dict[str, str]:
    """Read each ``.sql`` file from the given files and folders, keyed by file stem."""
    locations = [Location(spark, path) for path in paths if path]
    if missing_paths := [
        location.path for location in locations if not location.exists()
    ]:
        raise InvalidLayoutError(f"there is nothing at {', '.join(missing_paths)}")
    files = [
        file
        for location in locations
        for file in location.parts()
        if file.name.endswith(".sql")
    ]
    queries = {
        file.name.removesuffix(".sql"): file.read_bytes().decode("utf-8-sig")
        for file in files
    }
    if len(queries) < len(files):
        raise InvalidLayoutError("two SQL files have the same name")
    return queries


def run_sql_tests(
    warehouse: Warehouse, queries: Mapping[str, str]
) -> list[StepOutcome]:
    """Run every test, even if others fail. A test passes if its query returns no rows."""

    def run_test(name: str) -> StepOutcome:
        outcome = _run_step(
            name, lambda: read_only_sql(warehouse, queries[name]).count()
        )
        return outcome._replace(status="fail") if outcome.rows else outcome

    return list(run_concurrently(warehouse.spark, run_test, queries).values())


def refresh_sql_marts(
    warehouse: Warehouse, queries: Mapping[str, str]
) -> list[StepOutcome]:
    """Overwrite each mart with its query's result, in dependency order.

    A mart keeps its existing rows if its query fails, if an upstream mart failed, or if its dependencies
    contain a cycle. All others are refreshed.
    """
    dependencies = {
        name: _get_mart_dependencies(warehouse.spark, name, queries) for name in queries
    }
    outcomes: dict[str, StepOutcome] = {}

    def write_mart(name: str) -> int:
        if name == QUALITY_REPORT_TABLE:
            raise Refused("the test results are saved under this name")
        if failed_marts := sorted(
            upstream
            for upstream in dependencies[name]
            if outcomes[upstream].status != "pass"
        ):
            raise Refused(f"it reads {', '.join(failed_marts)}, which failed")
        return warehouse.replace(MARTS, name, read_only_sql(warehouse, queries[name]))

    while ready_marts := [
        name
        for name in queries
        if name not in outcomes and dependencies[name] <= outcomes.keys()
    ]:
        outcomes |= run_concurrently(
            warehouse.spark,
            lambda name: _run_step(name, lambda: write_mart(name)),
            ready_marts,
        )
    return [
        outcomes.get(name, StepOutcome(name, None, "error", "its inputs form a circle"))
        for name in queries
    ]


def _get_mart_dependencies(
    spark: SparkSession, name: str, queries: Mapping[str, str]
) -> set[str]:
    try:
        referenced_tables = {
            table.removeprefix(f"{MARTS}.")
            for table in get_referenced_tables(spark, queries[name])
        }
    except QueryRejectedError:
        return set()
    return {
        mart for mart in queries if mart != name and mart.lower() in referenced_tables
    }


def _run_step(name: str, action: Callable[[], int]) -> StepOutcome:
    try:
        return StepOutcome(name, action(), "pass")
    except (Refused, PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        return StepOutcome(name, None, "error", str(reason).strip().partition("\n")[0])
