"""Exceptions raised when a job rejects its input. Validation errors leave the warehouse unchanged."""

from __future__ import annotations

from collections.abc import Sequence


class Refused(Exception):
    """A job's input or arguments are invalid."""


class WriteRejectedError(Refused):
    """A table write was rejected. ``findings`` lists the reasons."""

    def __init__(self, table_name: str, findings: Sequence):
        super().__init__(f"{table_name}: {'; '.join(map(str, findings))}")
        self.table_name = table_name
        self.findings = list(findings)


class ContractViolationError(WriteRejectedError):
    """Column names or types do not match the model's declared schema."""


class SchemaDriftError(WriteRejectedError):
    """Column names or types do not match the existing table's schema."""


class ConstraintViolationError(WriteRejectedError):
    """Rows violate a not-null or unique constraint."""


class ValueParseError(WriteRejectedError):
    """A string cannot be parsed as its column's numeric or date type."""


class InvalidLayoutError(Refused):
    """A required directory or file is missing or ambiguous."""


class MalformedFileError(Refused):
    """A file is truncated or missing its header."""


class QueryRejectedError(Refused):
    """SQL text is not a single read-only query."""


class QueryAnalysisError(Refused):
    """A read-only query has an unresolved reference or otherwise fails analysis."""
