"""Cast a raw source to its model's schema in a single projection, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import flag
from tallyhouse.functions.times import utc, to_utc_timestamp_ntz
from tallyhouse.models.declarations import VERSION_DOWNLOADS
from tallyhouse.models.schema import Model


def stage_model(
    model: Model, raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = True
) -> DataFrame:
    """Apply ``cast_to_model`` and, for version downloads, drop rows with null or negative counts."""
    df = cast_to_model(model, raw_df, keep, strict)
    return (
        df.filter("downloads >= 0")
        if model is VERSION_DOWNLOADS and "downloads" in df.columns
        else df
    )


def cast_to_model(
    model: Model, raw_df: DataFrame, keep: Sequence[str] = (), strict: bool = True
) -> DataFrame:
    """Cast string or already typed raw columns to the model's declared types.

    Undeclared columns are dropped unless listed in ``keep``. Declared columns missing from the source
    are omitted so that the column contract can report them. A malformed number or date fails the job
    if ``strict`` is set, and becomes null otherwise.
    """
    raw_types = dict(raw_df.dtypes)
    target_types = {
        name: dtype for name, dtype in model.column_types.items() if name in raw_types
    }
    return raw_df.select(
        *(
            _cast(name, raw_types[name], dtype, strict)
            for name, dtype in target_types.items()
        ),
        *keep,
    )


def _cast(name: str, source_type: str, target_type: str, strict: bool) -> Column | str:
    if source_type == target_type:
        return name
    column = F.col(name)
    if target_type == "timestamp_ntz" and source_type in ("string", "timestamp"):
        return (
            utc(column) if source_type == "string" else to_utc_timestamp_ntz(column)
        ).alias(name)
    if target_type == "boolean" and source_type == "string":
        return flag(column).alias(name)
    return (column.cast(target_type) if strict else column.try_cast(target_type)).alias(
        name
    )
