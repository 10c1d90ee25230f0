"""The command line. It exits with 0 on success, 1 if a run failed and 2 if it was refused."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import Refused
from tallyhouse.files import Location
from tallyhouse.functions.platforms import PLATFORMS, Platform
from tallyhouse.functions.times import to_naive_utc, date_range
from tallyhouse.jobs import JOBS
from tallyhouse.models.declarations import MODELS, VERSION_DOWNLOADS
from tallyhouse.plans import refresh
from tallyhouse.plans.sql_steps import StepOutcome, read_queries
from tallyhouse.quality.freshness import source_freshness
from tallyhouse.quality.suite import has_failures
from tallyhouse.registry import StoredRegistry, open_registry
from tallyhouse.session import open_local_session, open_session
from tallyhouse.sources.archives import DailyArchives
from tallyhouse.streaming import ingest, totals
from tallyhouse.warehouse import adhoc, backfill, catalog, changes
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.version_history import update_version_history

Arguments = argparse.Namespace

_MODELS = {model.name: model for model in MODELS}
_INCREMENTAL_MARTS = {
    "monthly-orphans": totals.maintain_monthly_orphans,
    "weekly-downloads": totals.maintain_crate_weekly_downloads,
}
_OPTION_PARSERS = {
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    Platform: PLATFORMS.__getitem__,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = spark or (open_local_session(args.local) if args.local else open_session())
    try:
        return 1 if args.command(Warehouse(spark, args.warehouse), args) else 0
    except Refused as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 2
    except PySparkException as error:
        print(f"failed: {error.getMessage() or error}", file=sys.stderr)
        return 1
    except Py4JJavaError as error:
        print(f"failed: {error.java_exception.getMessage()}", file=sys.stderr)
        return 1


def _build(warehouse: Warehouse, args: Arguments) -> bool:
    """First load: raw tables, staged models and data tests from a dump."""
    run = refresh.build_warehouse(
        warehouse.spark, args.dump, args.warehouse, _load_project(warehouse, args)
    )
    return _report_run(warehouse, run)


def _update(warehouse: Warehouse, args: Arguments) -> bool:
    """Routine update: stop if the dump is stale, else replace the snapshots and extend the history."""
    project = _load_project(warehouse, args)
    run = refresh.update_warehouse(
        warehouse.spark,
        args.dump,
        args.warehouse,
        args.as_of,
        args.lookback_days,
        project,
    )
    print(f"freshness: {run.freshness}")
    return _report_run(warehouse, run)


def _load(warehouse: Warehouse, args: Arguments) -> None:
    """Replace only the raw layer from a dump."""
    for name, rows in refresh.load_dump(warehouse, args.dump, args.infer_types).items():
        print(f"raw.{name}: {rows} rows")


def _backfill(warehouse: Warehouse, args: Arguments) -> bool:
    """Extend the history backwards from the daily archives."""
    archives = DailyArchives(warehouse.spark, args.archives)
    skip = [*backfill.KNOWN_MISSING_DAYS, *args.skip]
    run = backfill.backfill(warehouse.history, archives, args.days, args.to_date, skip)
    print(run)
    return run.missing_day is not None


def _fill_gaps(warehouse: Warehouse, args: Arguments) -> None:
    """Load the days that are missing inside the history from the daily archives."""
    _output_result(
        warehouse,
        backfill.fill_gaps(
            warehouse.history, DailyArchives(warehouse.spark, args.archives)
        ),
        args,
    )


def _volumes(warehouse: Warehouse, args: Arguments) -> None:
    """Show what the daily archives hold for each day of a range."""
    days = date_range(args.first_day, args.last_day)
    volumes = DailyArchives(warehouse.spark, args.archives).volumes(days)
    _output_result(
        warehouse, backfill.backfill_report(warehouse.spark, days, volumes), args
    )


def _reconcile(warehouse: Warehouse, args: Arguments) -> None:
    """Compare the latest dump with the daily archives on the days that both cover."""
    dump = StoredRegistry(warehouse).recent_downloads
    archives = DailyArchives(warehouse.spark, args.archives)
    days = archives.days().intersection(
        row.date for row in dump.select("date").distinct().collect()
    )
    _output_result(warehouse, backfill.reconcile(dump, archives.read(days)), args)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Feed arriving daily archives into the history or into a live mart."""
    archives = DailyArchives(warehouse.spark, args.archives)
    if args.into == "history":
        query = ingest.ingest_archives(
            archives, warehouse.history, args.checkpoint, args.every
        )
    else:
        query = _INCREMENTAL_MARTS[args.into](
            archives.stream(),
            lambda: StoredRegistry(warehouse).versions,
            warehouse,
            args.checkpoint,
            args.every,
        )
    query.awaitTermination()


def _test(warehouse: Warehouse, args: Arguments) -> bool:
    """Run the declared tests and any SQL tests on the published tables, and show those that found something."""
    report, outcomes = refresh.run_tests(
        warehouse, read_queries(warehouse.spark, *args.sql_tests)
    )
    _output_result(warehouse, report.filter("status != 'pass'"), args)
    _print_steps("test", outcomes)
    return has_failures(report)


def _record_versions(warehouse: Warehouse, args: Arguments) -> None:
    """Add the staged versions to the history of their states. Run it after each build or update."""
    registry = StoredRegistry(warehouse)
    history = update_version_history(
        warehouse, registry.versions, args.dump_day or registry.dump_day()
    )
    print(f"version_history: {history.count()} rows")


def _freshness(warehouse: Warehouse, args: Arguments) -> bool:
    """Tell whether the raw downloads are recent enough to build from."""
    result = source_freshness(
        StoredRegistry(warehouse).source(VERSION_DOWNLOADS), [to_naive_utc(args.as_of)]
    ).first()
    print(f"{result.status}: the newest date is {result.max_loaded_at}")
    return result.status == "error"


def _tables(warehouse: Warehouse, args: Arguments) -> None:
    """List the tables of all layers with their row counts."""
    _output_result(warehouse, catalog.list_tables(warehouse), args)


def _changes(warehouse: Warehouse, args: Arguments) -> None:
    """Show the rows that the latest refresh added to, removed from or changed in a staged table."""
    _output_result(
        warehouse, changes.latest_changes(warehouse, _MODELS[args.table]), args
    )


def _register(warehouse: Warehouse, args: Arguments) -> None:
    """Enter every table in the session's metastore, for other SQL clients. Repeat it after each update."""
    for layer, name in warehouse.tables():
        catalog.register_table(warehouse, layer, name)


def _superseded(warehouse: Warehouse, args: Arguments) -> None:
    """Print the folders of replaced snapshots and days, for the storage's retention job to expire."""
    for folder in warehouse.superseded():
        print(folder)


def _sql(warehouse: Warehouse, args: Arguments) -> None:
    """Answer one read-only Spark SQL query."""
    _output_result(warehouse, adhoc.read_only_sql(warehouse, args.query), args)


def _run(warehouse: Warehouse, args: Arguments) -> None:
    """Run a named job on a warehouse or a Parquet export."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, text in (option.partition("=") for option in args.options):
        try:
            options[name] = _OPTION_PARSERS[type(parameters[name].default)](text)
        except (KeyError, ValueError):
            raise Refused(f"{args.job} does not take {name}={text}") from None
    if "as_of" in parameters.keys() - options.keys():
        options["as_of"] = open_registry(warehouse.spark, args.warehouse).dump_day()
    _output_result(warehouse, job(warehouse.spark, args.warehouse, **options), args)


def _load_project(warehouse: Warehouse, args: Arguments) -> refresh.Project:
    return refresh.Project.from_folders(
        warehouse.spark, args.sql_marts, args.sql_tests, args.infer_types
    )


def _report_run(warehouse: Warehouse, run: refresh.Run) -> bool:
    run.to_frame(warehouse.spark).show(len(run.outcomes), truncate=False)
    _print_steps("mart", run.marts)
    _print_steps("test", run.tests)
    return run.failed


def _print_steps(kind: str, outcomes: Sequence[StepOutcome]) -> None:
    for outcome in outcomes:
        print(
            f"{kind} {outcome.name}: {outcome.status}, {outcome.detail or f'{outcome.rows} rows'}"
        )


def _output_result(warehouse: Warehouse, result: DataFrame, args: Arguments) -> None:
    """Store the whole result where that is asked for, and print a preview."""
    output = args.output and Location(warehouse.spark, args.output)
    if output and (
        output.exists() or f"{output.uri}/".startswith(f"{warehouse.root.uri}/")
    ):
        raise Refused(f"{output} must be a new folder outside the warehouse")
    if args.save:
        result = warehouse.save_mart(args.save, result)
    if output:
        result.write.parquet(output.path)
        result = warehouse.spark.read.parquet(output.path)
    result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A Spark warehouse for package-registry data."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    date = dt.date.fromisoformat

    def command(
        action: Callable, *inputs: str, shows_rows: bool = False
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=action)
        for argument in ("warehouse", *inputs):
            sub.add_argument(argument)
        if shows_rows:
            sub.add_argument(
                "--save", metavar="MART", help="save the whole result as this mart"
            )
            sub.add_argument(
                "--output",
                metavar="PATH",
                help="write the whole result to this new Parquet folder",
            )
            sub.add_argument(
                "--show",
                type=int,
                default=100,
                metavar="ROWS",
                help="how many rows to preview",
            )
        return sub

    build, update, load = (
        command(action, "dump") for action in (_build, _update, _load)
    )
    for loading in (build, update, load):
        loading.add_argument(
            "--infer-types",
            action="store_true",
            help="store typed raw columns, not text",
        )
    for staging in (build, update):
        staging.add_argument(
            "--sql-marts",
            metavar="FOLDER",
            help="SELECT files whose results are stored as marts",
        )
        staging.add_argument(
            "--sql-tests",
            metavar="FOLDER",
            help="SELECT files that return rows at fault",
        )
    for timed in (update, command(_freshness)):
        timed.add_argument(
            "--as-of",
            type=dt.datetime.fromisoformat,
            help="the current time; UTC without an offset",
        )
    update.add_argument(
        "--lookback-days", type=int, default=0, help="also reload this many stored days"
    )
    extend = command(_backfill, "archives")
    extend.add_argument(
        "--days",
        type=int,
        help=f"how far to go back; {backfill.DEFAULT_DAYS} by default",
    )
    extend.add_argument("--to-date", type=date, help="the oldest day to load")
    extend.add_argument(
        "--skip",
        type=date,
        action="append",
        default=[],
        metavar="DAY",
        help="a day without a file",
    )
    command(_fill_gaps, "archives", shows_rows=True)
    volumes = command(_volumes, "archives", shows_rows=True)
    volumes.add_argument("first_day", type=date)
    volumes.add_argument("last_day", type=date)
    command(_reconcile, "archives", shows_rows=True)
    stream = command(_stream, "archives", "checkpoint")
    stream.add_argument(
        "--into", choices=["history", *_INCREMENTAL_MARTS], default="history"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    test = command(_test, shows_rows=True)
    test.add_argument(
        "sql_tests",
        nargs="*",
        metavar="SQL",
        help="a query for rows at fault, or a folder of them",
    )
    command(_record_versions).add_argument(
        "--dump-day", type=date, help="by default the dump's last day of downloads"
    )
    command(_tables, shows_rows=True)
    command(_changes, shows_rows=True).add_argument(
        "table", choices=_MODELS, metavar="table"
    )
    command(_register)
    command(_superseded)
    command(_sql, "query", shows_rows=True)
    run = command(_run, shows_rows=True)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="a parameter of the job"
    )
    run.epilog = "jobs:\n" + "\n".join(
        f"  {name:30}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    return parser
