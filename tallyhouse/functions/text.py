"""Parsers for values that the dump stores as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_LICENSE = "(none)"


def flag(text: Column) -> Column:
    """Parse ``t`` as true, ``f`` as false and anything else as null."""
    return F.when(text == "t", True).when(text == "f", False)


def set_items(text: Column) -> Column:
    """Parse a set literal such as ``{a, b}`` into an array of distinct, trimmed, non-empty items."""
    items = F.split(F.regexp_replace(text, r"^ *\{|\} *\z", ""), ",")
    return F.array_distinct(
        F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
    )


def feature_map(text: Column) -> Column:
    """Parse JSON into a map of feature names to the entries they enable, or null if it is malformed."""
    return F.from_json(
        text, "map<string, array<string>>", {"allowSingleQuotes": "false"}
    )


def license_names(expression: Column) -> Column:
    """Extract the distinct lowercase license names from an expression such as ``(MIT OR Zlib) AND X WITH Y``.

    Operators and the exception after ``WITH`` are excluded. If no license remains, the result is
    ``[NO_LICENSE]``.
    """
    tokens = F.array_remove(F.split(F.lower(expression), r"[\s/()]+"), "")
    names = F.filter(
        tokens,
        lambda token, i: ~token.isin("or", "and", "with")
        & ~F.get(tokens, i - 1).eqNullSafe("with"),
    )
    return F.when(F.size(names) > 0, F.array_distinct(names)).otherwise(
        F.array(F.lit(NO_LICENSE))
    )
