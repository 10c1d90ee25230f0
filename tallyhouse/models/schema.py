"""Classes and helpers for declaring model schemas, constraints and data tests."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A column-level data test. A constraint is a test that also blocks the write on failure."""

    test: str
    severity: str = "error"
    is_constraint: bool = False
    parent: str | None = None
    values: tuple = ()


NOT_NULL = Rule("not_null", is_constraint=True)
UNIQUE = Rule("unique", is_constraint=True)
NOT_NULL_WARN = Rule("not_null", severity="warn")


def warn(rule: Rule) -> Rule:
    """Report a failing test as a warning. A constraint still blocks the write."""
    return replace(rule, severity="warn")


def references(parent: str) -> Rule:
    """Build a foreign key test: every non-null value must match an ``id`` in the parent model."""
    return Rule("relationships", parent=parent)


def accepted_values(*values) -> Rule:
    """Build a test that requires every non-null value to be in ``values``."""
    return Rule("accepted_values", values=values)


def forbidden_names(*names: str) -> Rule:
    """Build a test that fails if any lowercased value is in ``names``."""
    return Rule("forbidden_name", values=names)


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    description: str
    rules: tuple[Rule, ...]

    @property
    def tests(self) -> list[str]:
        return sorted(rule.test for rule in self.rules)


def field(name: str, data_type: str, description: str, *rules: Rule) -> Field:
    return Field(name, data_type, description, rules)


@dataclass(frozen=True)
class Model:
    """The typed staging table definition for one source table in the dump."""

    source: str
    fields: tuple[Field, ...]

    @property
    def name(self) -> str:
        return f"stg_{self.source}"

    @property
    def column_types(self) -> dict[str, str]:
        return {column.name: column.data_type for column in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.data_type}" for column in self.fields
        )

    @property
    def key(self) -> list[str]:
        """The key columns: the first unique column, or all columns if none is unique."""
        unique_columns = [
            column for column, rule in self.rules() if rule.test == "unique"
        ]
        return unique_columns[:1] or list(self.column_types)

    @property
    def required(self) -> list[str]:
        """The columns with a NOT NULL constraint."""
        return [
            column
            for column, rule in self.rules()
            if rule.is_constraint and rule.test == "not_null"
        ]

    def rules(self) -> Iterator[tuple[str, Rule]]:
        """Iterate over all (column name, rule) pairs."""
        return ((column.name, rule) for column in self.fields for rule in column.rules)


def model(source: str, *fields: Field) -> Model:
    return Model(source, fields)
