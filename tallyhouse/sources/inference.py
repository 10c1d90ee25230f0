"""Infer column types from all values in a table, so the result is independent of row order and sampling."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.times import CLOCK_PATTERN, DATE_PATTERN, OFFSET_PATTERN, utc
from tallyhouse.operators.frames import union_all

# One bit per type, in order of precedence. Columns that match no type fall back to string.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}
_SAMPLE_ROWS = 1000

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_TIME_PATTERN = f"{DATE_PATTERN} {CLOCK_PATTERN}{OFFSET_PATTERN}?"


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the inferred type and count of non-missing values for each column of each table.

    The inferred type is the first that matches the string form of every value. Nulls and empty strings
    count as missing, and columns with only missing values default to string. Each table is scanned once,
    and each task shuffles a single row.
    """

    def profile_table(name: str) -> DataFrame:
        profiles = F.array(
            *(
                _profile_column(column, data_type)
                for column, data_type in tables[name].dtypes
            )
        )
        return (
            tables[name]
            .agg(profiles.alias("columns"))
            .select(F.lit(name).alias("table_name"), F.inline("columns"))
        )

    candidate_types = (
        F.when(F.col("fits").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    inferred_type = F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type")
    return union_all(map(profile_table, tables)).select(
        "table_name", "column_name", inferred_type, "present_values"
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types. Timestamps are normalized to UTC wall-clock time."""
    types = dict(
        infer_types({"rows": df}).select("column_name", "inferred_type").collect()
    )
    return df.select(
        [_cast_column(name, types.get(name, "string")) for name in df.columns]
    )


class TypeInferenceError(Exception):
    """Raised when a value contradicts the types inferred from a table's first rows."""


class SampledSchema:
    """Infer ``types`` from a sample of a string table and validate them on all values while ``rows`` is written.

    Additional values can only eliminate candidate types, so a sampled type that matches every value equals the
    result of full inference. This takes one scan instead of three. Booleans pass validation only as ``t`` or
    ``f``, the only values that flag parsing accepts.
    """

    def __init__(self, text: DataFrame):
        sample_profiles = infer_types({"rows": text.limit(_SAMPLE_ROWS)}).collect()
        self.types = {
            profile.column_name: profile.inferred_type for profile in sample_profiles
        }
        self._observation = Observation()
        type_checks = [
            _matches_type(name, data_type)
            for name, data_type in self.types.items()
            if data_type != "string"
        ]
        empty_columns = [
            f"`{profile.column_name}`"
            for profile in sample_profiles
            if not profile.present_values
        ]
        # The sampled types are valid if a bitwise AND over all rows gives 1 for the first mask and no bits for the rest.
        masks = [reduce(operator.and_, type_checks, F.lit(True)).cast("int")]
        masks += [
            F.expr(f"IF({column} != '', {_type_mask_sql(column)}, NULL)")
            for column in empty_columns
        ]
        typed_columns = [
            _cast_column(name, self.types[name]).alias(f"value_{i}")
            for i, name in enumerate(text.columns)
        ]
        mask_names = [f"sign_{i}" for i in range(len(masks))]
        self.rows = (
            text.select(
                *typed_columns,
                *(
                    mask.alias(name)
                    for mask, name in zip(masks, mask_names, strict=True)
                ),
            )
            .observe(
                self._observation, *(F.bit_and(name).alias(name) for name in mask_names)
            )
            .drop(*mask_names)
            .toDF(*text.columns)
        )

    def confirm(self) -> None:
        """Raise ``TypeInferenceError`` if the sampled types failed validation while ``rows`` was written."""
        masks = dict(self._observation.get)
        if masks.pop("sign_0") == 0 or any(masks.values()):
            raise TypeInferenceError


def _cast_column(name: str, data_type: str) -> Column:
    text = F.col(f"`{name}`")
    return (utc(text) if data_type == "timestamp" else text.try_cast(data_type)).alias(
        name
    )


def _matches_type(name: str, data_type: str) -> Column:
    """Check whether a value is null or definitely matches one type. Much cheaper than computing its full type mask."""
    text = F.col(f"`{name}`")
    if data_type == "boolean":
        return text.isNull() | text.isin("t", "f")
    patterns = {
        "bigint": _INTEGER_PATTERN,
        "double": _DECIMAL_PATTERN,
        "date": DATE_PATTERN,
        "timestamp": _TIME_PATTERN,
    }
    cast_value = text.try_cast(data_type)
    matches = text.rlike(rf"^(?:{patterns[data_type]})\z")
    if data_type == "bigint":
        matches = (cast_value.cast("string") == text) | matches
    return text.isNull() | (cast_value.isNotNull() & matches)


def _profile_column(name: str, data_type: str) -> Column:
    """Aggregate a column into its name, the bitmask of types matching all values, and its non-missing count."""
    column = f"`{name}`"
    # The type mask of integers and dates can be determined without casting to string.
    is_present = f"{column} IS NOT NULL"
    if data_type == "bigint":
        type_mask = _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
    elif data_type == "date":
        type_mask = f"IF(year({column}) BETWEEN 0 AND 9999, {_TYPE_BITS['date']}, 0)"
    else:
        is_present = f"string({column}) != ''"
        type_mask = _type_mask_sql(f"string({column})")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.expr(f"bit_and(IF({is_present}, {type_mask}, NULL)) AS fits"),
        F.expr(f"count_if({is_present}) AS present_values"),
    )


def _type_mask_sql(text: str) -> str:
    """Build SQL for the bitmask of types a string matches. First-character and length checks skip most regexes."""

    def matches(pattern: str) -> str:
        return rf"{text} RLIKE r'^(?:{pattern})\z'"

    def can_cast(data_type: str) -> str:
        return f"try_cast({text} AS {data_type}) IS NOT NULL"

    is_bool_char = f"{text} IN ('t', 'f', 'T', 'F')"
    is_bool_word = (
        f"octet_length({text}) IN (4, 5) AND lower({text}) IN ('true', 'false')"
    )
    is_integer = f"{matches(_INTEGER_PATTERN)} AND (octet_length({text}) < 19 OR {can_cast('bigint')})"
    return f"""CASE
        WHEN {text} < '+' OR {text} >= ':' THEN IF({is_bool_char} OR {is_bool_word}, {_TYPE_BITS["boolean"]}, 0)
        WHEN {matches(DATE_PATTERN)} AND {can_cast("date")} THEN {_TYPE_BITS["date"]}
        WHEN {is_integer} THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
        WHEN {matches(_TIME_PATTERN)} AND {can_cast("timestamp")} THEN {_TYPE_BITS["timestamp"]}
        WHEN {matches(_DECIMAL_PATTERN)} THEN {_TYPE_BITS["double"]}
        ELSE 0
    END"""
