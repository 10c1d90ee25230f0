"""Compare schemas by column name and type, ignoring column order and nullability."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.errors import ContractViolationError, SchemaDriftError
from tallyhouse.models.schema import Model


class ColumnMismatch(NamedTuple):
    """A column that is ``missing``, ``extra`` or has the wrong ``type``."""

    column_name: str
    problem: str
    expected_type: str | None
    actual_type: str | None

    @property
    def change(self) -> str:
        """The mismatch expressed as a schema change from the stored table to the incoming batch."""
        return {"missing": "removed", "extra": "added", "type": "retyped"}[self.problem]

    def __str__(self) -> str:
        return f"{self.column_name} is {self.actual_type or 'absent'} instead of {self.expected_type or 'absent'}"


def compare_columns(
    expected: Mapping[str, str], actual: Mapping[str, str]
) -> list[ColumnMismatch]:
    """Compare two mappings of column name to type, and return one mismatch per column that differs."""
    mismatches = []
    for name in {**expected, **actual}:
        if expected.get(name) != actual.get(name):
            problem = (
                "missing"
                if name not in actual
                else "extra" if name not in expected else "type"
            )
            mismatches.append(
                ColumnMismatch(name, problem, expected.get(name), actual.get(name))
            )
    return mismatches


def enforce_contract(df: DataFrame, model: Model) -> DataFrame:
    """Return ``df`` in the model's column order. Raise ``ContractViolationError`` if the schemas differ."""
    mismatches = compare_columns(model.column_types, dict(df.dtypes))
    if mismatches:
        raise ContractViolationError(model.name, mismatches)
    return df.select(*model.column_types)


def check_schema_drift(
    batch_df: DataFrame, table_name: str, stored_schema: StructType
) -> DataFrame:
    """Return the batch in the stored column order. Raise ``SchemaDriftError`` if the schemas differ."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    mismatches = compare_columns(stored_types, dict(batch_df.dtypes))
    if mismatches:
        raise SchemaDriftError(table_name, mismatches)
    return batch_df.select(*stored_schema.names)
