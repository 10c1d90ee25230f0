"""Evaluate the declared rules of multiple models in one batch.

Rules of the same type are evaluated together. The values under test are tagged with their rule number
and unioned, so the number of shuffles does not grow with the number of rules. Values are pre-aggregated
before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.models.schema import Model, Rule
from tallyhouse.operators.frames import create_literal_df, run_concurrently, union_all
from tallyhouse.operators.membership import IdLookup
from tallyhouse.operators.words import pack_ids
from tallyhouse.quality.checks import has_forbidden_name

Tables = Mapping[Model, DataFrame]


class ConstraintViolation(NamedTuple):
    column_name: str
    rule: str
    violations: int

    def __str__(self) -> str:
        return f"{self.column_name} {self.rule}: {self.violations}"


class _Check(NamedTuple):
    """A rule applied to a column of ``rows``. ``parent`` is the table that a relationship references."""

    number: int
    model: Model
    column: str
    rule: Rule
    rows: DataFrame
    parent: DataFrame | None

    @property
    def is_integer(self) -> bool:
        return self.model.column_types[self.column] == "bigint"


def quality_report(tables: Tables) -> DataFrame:
    """Return one row per declared test, with its ``failures`` count and a ``status`` of pass, warn or fail.

    ``unique`` and ``accepted_values`` count distinct failing values, and the other tests count rows.
    A relationship whose parent is not among the tables is skipped.
    """
    table_names = {model.name for model in tables}
    checks = _build_checks(
        tables, lambda rule: rule.parent is None or rule.parent in table_names
    )
    status = "CASE WHEN faults = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END"
    return _build_check_results(
        checks, _count_failures(_drop_passing_unique_id_checks(checks), _TEST_COUNTERS)
    ).selectExpr(
        "table_name",
        "column_name",
        "test",
        "severity",
        "faults AS failures",
        f"{status} AS status",
    )


def has_failures(report_df: DataFrame) -> bool:
    """Return whether a quality report contains failures or errors. Warnings never fail a run."""
    return not report_df.filter("status IN ('fail', 'error')").isEmpty()


def constraint_report(tables: Tables) -> DataFrame:
    """Return one row per constraint, with its ``violations`` count and whether any violation blocks its table.

    A null counts once per row, and a duplicate value once for each occurrence after the first.
    """
    checks = _build_checks(tables, lambda rule: rule.is_constraint)
    return (
        _build_check_results(checks, _count_failures(checks, _CONSTRAINT_COUNTERS))
        .selectExpr("table_name", "column_name", "test AS rule", "faults AS violations")
        .withColumn(
            "table_blocked",
            F.max("violations").over(Window.partitionBy("table_name")) > 0,
        )
    )


def count_nulls(columns: Sequence[str]) -> Column:
    """Build an aggregate of null counts per column, for use as an observed metric during a write."""
    return F.expr(
        f"CAST(array({', '.join(f'count_if(`{name}` IS NULL)' for name in columns)}) AS array<bigint>)"
    )


def null_violations(
    columns: Sequence[str], null_counts: Sequence[int]
) -> list[ConstraintViolation]:
    return [
        ConstraintViolation(name, "not_null", count)
        for name, count in zip(columns, null_counts, strict=True)
        if count
    ]


def unique_violations(df: DataFrame, model: Model) -> list[ConstraintViolation]:
    """Return the violations of the model's unique constraints. Only the constrained columns are read."""
    checks = _build_checks(
        {model: df}, lambda rule: rule.is_constraint and rule.test == "unique"
    )
    failure_counts = (
        _count_failures(checks, _CONSTRAINT_COUNTERS).collect() if checks else []
    )
    return [
        ConstraintViolation(checks[number].column, "unique", violations)
        for number, violations in failure_counts
    ]


def _build_checks(tables: Tables, rule_filter: Callable[[Rule], bool]) -> list[_Check]:
    tables_by_name = {model.name: df for model, df in tables.items()}
    rules = [
        (model, column, rule)
        for model in tables
        for column, rule in model.rules()
        if rule_filter(rule)
    ]
    return [
        _Check(
            number, model, column, rule, tables[model], tables_by_name.get(rule.parent)
        )
        for number, (model, column, rule) in enumerate(rules)
    ]


def _drop_passing_unique_id_checks(checks: Sequence[_Check]) -> list[_Check]:
    """Run the id uniqueness checks first and drop those that pass.

    Verifying uniqueness shuffles far less data than finding which ids are duplicated.
    """
    id_checks = [
        check for check in checks if check.rule.test == "unique" and check.is_integer
    ]
    if not 0 < len(id_checks) < len(checks):
        return list(checks)
    failure_counts = dict(_count_failures(id_checks, _CONSTRAINT_COUNTERS).collect())
    passed_numbers = {check.number for check in id_checks}.difference(failure_counts)
    return [check for check in checks if check.number not in passed_numbers]


def _build_check_results(checks: Sequence[_Check], failures_df: DataFrame) -> DataFrame:
    """Join each check's metadata to its failure count (``faults``), defaulting to 0."""
    checks_df = create_literal_df(
        failures_df.sparkSession,
        [
            (
                check.number,
                check.model.name,
                check.column,
                check.rule.test,
                check.rule.severity,
            )
            for check in checks
        ],
        "number int, table_name string, column_name string, test string, severity string",
    )
    return checks_df.join(failures_df, "number", "left").fillna(0, "faults")


def _count_failures(
    checks: Sequence[_Check], counters: Mapping[str, Callable]
) -> DataFrame:
    """Return the ``number`` and total ``faults`` of each failing check. A counter may return several rows per check."""
    checks_by_counter = _group_checks(checks, lambda check: counters[check.rule.test])
    failures_df = union_all(
        counter(group).select("number", "faults")
        for counter, group in checks_by_counter.items()
    )
    return (
        failures_df.filter("faults > 0")
        .groupBy("number")
        .agg(F.sum("faults").alias("faults"))
    )


def _group_checks(
    checks: Iterable[_Check], key: Callable[[_Check], Hashable]
) -> dict[Hashable, list[_Check]]:
    groups = defaultdict(list)
    for check in checks:
        groups[key(check)].append(check)
    return groups


def _select_checked_values(checks: Sequence[_Check]) -> DataFrame:
    """Select each non-null ``value`` under test with its check's ``number``, cast to string unless all are integers."""
    data_type = "bigint" if all(check.is_integer for check in checks) else "string"

    def select_values(check: _Check) -> DataFrame:
        return check.rows.selectExpr(
            f"{check.number} AS number", f"{data_type}(`{check.column}`) AS value"
        )

    return union_all(map(select_values, checks)).filter("value IS NOT NULL")


def _count_invalid_rows(checks: Sequence[_Check]) -> DataFrame:
    """Count invalid rows in one scan per table. The filter lets Parquet statistics skip row groups without nulls."""

    def build_failure_condition(check: _Check) -> Column:
        if check.rule.test == "not_null":
            return F.isnull(check.column)
        return has_forbidden_name(check.column, check.rule.values)

    def scan_table(table_checks: list[_Check]) -> DataFrame:
        conditions = {
            check.number: build_failure_condition(check) for check in table_checks
        }
        failed_numbers = F.array(
            *(F.when(condition, number) for number, condition in conditions.items())
        )
        return (
            table_checks[0]
            .rows.filter(reduce(operator.or_, conditions.values()))
            .select(failed_numbers.alias("numbers"))
        )

    failures_df = union_all(
        map(scan_table, _group_checks(checks, lambda check: check.model).values())
    )
    return failures_df.selectExpr(
        "explode(array_compact(numbers)) AS number", "1L AS faults"
    )


def _count_duplicate_rows(checks: Sequence[_Check]) -> DataFrame:
    """Count duplicate rows as the non-null count minus the distinct count."""

    def count_duplicates(group: list[_Check]) -> DataFrame:
        values_df = _select_checked_values(group)
        key = "value"
        distinct_count_sql = "1"
        if group[0].is_integer:
            values_df = values_df.withColumns(pack_ids("value"))
            key = "word"
            distinct_count_sql = "bit_count(bit_or(bits))"
        return (
            values_df.groupBy("number", key)
            .agg(F.expr(f"count(*) - {distinct_count_sql} AS faults"))
            .drop(key)
        )

    return union_all(
        map(
            count_duplicates,
            _group_checks(checks, lambda check: check.is_integer).values(),
        )
    )


def _count_duplicate_values(checks: Sequence[_Check]) -> DataFrame:
    return (
        _select_checked_values(checks)
        .groupBy("number", "value")
        .agg(F.expr("bigint(count(*) > 1) AS faults"))
    )


def _count_unaccepted_values(checks: Sequence[_Check]) -> DataFrame:
    filtered_checks = [
        check._replace(
            rows=check.rows.filter(~F.col(check.column).isin(*check.rule.values))
        )
        for check in checks
    ]
    return (
        _select_checked_values(filtered_checks)
        .distinct()
        .selectExpr("number", "1L AS faults")
    )


def _count_orphan_rows(checks: Sequence[_Check]) -> DataFrame:
    """Count orphan rows with one join per parent table. Keys are pre-aggregated if the join requires a shuffle."""
    checks_by_parent = _group_checks(checks, lambda check: check.rule.parent)

    def count_orphans(parent: str) -> DataFrame:
        parent_ids = IdLookup(checks_by_parent[parent][0].parent)
        keys_df = _select_checked_values(checks_by_parent[parent])
        if parent_ids.is_broadcast:
            return parent_ids.unknown_rows(keys_df, "value").selectExpr(
                "*", "1L AS faults"
            )
        return parent_ids.unknown_rows(
            keys_df.groupBy("number", "value").agg(F.count("*").alias("faults")),
            "value",
        )

    return union_all(
        run_concurrently(
            checks[0].rows.sparkSession, count_orphans, checks_by_parent
        ).values()
    )


_CONSTRAINT_COUNTERS = {
    "not_null": _count_invalid_rows,
    "unique": _count_duplicate_rows,
}
_TEST_COUNTERS = {
    "not_null": _count_invalid_rows,
    "forbidden_name": _count_invalid_rows,
    "unique": _count_duplicate_values,
    "accepted_values": _count_unaccepted_values,
    "relationships": _count_orphan_rows,
}
