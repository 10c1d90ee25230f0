"""Sums and percentages that handle empty input and division by zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(col_name: str, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching an optional condition, returning 0 if there are none."""
    value = F.col(col_name) if condition is None else F.when(condition, F.col(col_name))
    return F.coalesce(F.sum(value), F.lit(0))


def percent(
    part: Column | str, total: Column | str, digits: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0. Rounding is half-even."""
    percentage = F.try_divide(part, total) * 100
    return (
        percentage if digits is None else F.rint(percentage * 10**digits) / 10**digits
    )


def percent_of_positive(part: Column | str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is not positive."""
    return F.when(F.col(total) > 0, percent(part, total))


def growth_percent(current: str, previous: str) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is not positive."""
    return percent_of_positive(F.col(current) - F.col(previous), previous)


def weighted_sum(
    col_names: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Build a column expression that evaluates a fitted linear model.

    Coefficients are rounded to remove floating-point noise from nondeterministic summation order in training.
    """
    bias, *coefs = (round(float(value), 6) for value in (intercept, *weights))
    return sum(
        (F.col(name) * coef for name, coef in zip(col_names, coefs, strict=True)),
        F.lit(bias),
    )
