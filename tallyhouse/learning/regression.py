"""Linear regression on a small number of features, fitted in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import weighted_sum

# A small L2 penalty keeps the system solvable when features are collinear.
RIDGE_PENALTY = 1e-4


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> Column | None:
    """Fit ``label`` by weighted least squares and return the prediction expression, or None if ``df`` is empty.

    Spark aggregates the normal equations, whose size depends only on the number of features.
    """
    terms = [*features, "1"]
    sum_exprs = ", ".join(
        f"sum(weight * ({a} * {b}))" for a in terms for b in [*terms, "label"]
    )
    training_df = df.withColumns({"label": label, "weight": weight})
    row_count, sums = training_df.agg(
        F.count("*"), F.expr(f"array({sum_exprs})")
    ).first()
    if not row_count:
        return None
    equations = np.reshape(sums, (len(terms), len(terms) + 1))
    lhs, rhs = equations[:, :-1], equations[:, -1]
    penalty = RIDGE_PENALTY * lhs[-1, -1] * np.diag([1] * len(features) + [0])
    *coefficients, intercept = np.linalg.solve(lhs + penalty, rhs)
    return weighted_sum(features, coefficients, intercept)
