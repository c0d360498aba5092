"""Downcasting of output tables to smaller storage types.

Narrow types can overflow or lose precision in arithmetic, so downcast only after all computation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from riskloom.functions.names import quoted
from riskloom.operators.cleaning import nans_to_null
from riskloom.operators.columns import numeric_columns
from riskloom.operators.features import FeatureFrame, select_slots

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Maximum absolute error allowed when downcasting a column by tolerance.
FLOAT_TOLERANCE = 5e-4

# Absolute error from casting to single precision. Infinite values are unchanged, so theirs is 0.
_FLOAT_ERROR = "nanvl(abs({x} - CAST({x} AS float)), 0D)"


class RangeDowncast(NamedTuple):
    """A column's min and max, and the target type chosen from them."""

    column_name: str
    min_value: float | None
    max_value: float | None
    new_type: str


class ToleranceDowncast(NamedTuple):
    """A column's single-precision rounding error, and the target type chosen from it."""

    column_name: str
    max_error: float
    n_over: int
    new_type: str


def column_ranges(frame: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Return each column's min and max in its original type, ignoring null and NaN."""
    return _aggregate_columns(frame, {name: "min({x}), max({x})" for name in columns})


def narrowest_integer(
    min_value: int | None, max_value: int | None, current_type: str
) -> str:
    """Return the smallest signed type that fits the range, or ``current_type`` if it is empty."""
    if min_value is None:
        return current_type
    return next(
        name
        for name, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= min_value and max_value < 2 ** (bits - 1)
    )


def choose_types_by_range(frame: DataFrame) -> list[RangeDowncast]:
    """Choose the narrowest type for each integer column, and float for other numeric columns."""
    dtypes = dict(frame.dtypes)
    downcasts = []
    for name, (min_value, max_value) in column_ranges(
        frame, numeric_columns(frame)
    ).items():
        is_integer = dtypes[name] in INTEGER_BITS
        new_type = (
            narrowest_integer(min_value, max_value, dtypes[name])
            if is_integer
            else "float"
        )
        bounds = (
            (None, None) if min_value is None else (float(min_value), float(max_value))
        )
        downcasts.append(RangeDowncast(name, *bounds, new_type))
    return downcasts


def choose_types_by_tolerance(
    frame: DataFrame, tolerance: float = FLOAT_TOLERANCE
) -> list[ToleranceDowncast]:
    """Choose types by range, but keep double if any finite value's error exceeds ``tolerance``."""
    dtypes = dict(frame.dtypes)
    error_sql = (
        f"coalesce(max({_FLOAT_ERROR}), 0D), count_if({_FLOAT_ERROR} > {tolerance!r}D)"
    )
    agg_templates = {
        name: "min({x}), max({x})" if dtypes[name] in INTEGER_BITS else error_sql
        for name in numeric_columns(frame)
    }
    downcasts = []
    for name, stats in _aggregate_columns(frame, agg_templates).items():
        if dtypes[name] in INTEGER_BITS:
            downcasts.append(
                ToleranceDowncast(name, 0.0, 0, narrowest_integer(*stats, dtypes[name]))
            )
        else:
            max_error, n_over = stats
            new_type = "double" if n_over else "float"
            downcasts.append(ToleranceDowncast(name, max_error, n_over, new_type))
    return downcasts


def compact_features(
    frame: FeatureFrame, tolerance: float | None = None
) -> FeatureFrame:
    """Downcast the types of packed features by range, or by ``tolerance`` if one is given."""
    integer_slots = [
        slot for slot, f in enumerate(frame.features) if f.dtype in INTEGER_BITS
    ]
    double_slots = [
        slot for slot, f in enumerate(frame.features) if f.dtype == "double"
    ]
    slots = integer_slots if tolerance is None else integer_slots + double_slots
    exploded_df = frame.rows.select(
        posexplode(select_slots(slots)).alias("position", "value")
    )
    error = expr(_FLOAT_ERROR.format(x="value"))
    stats_df = exploded_df.groupBy("position").agg(
        F.min("value"), F.max("value"), F.max(error)
    )
    dtypes = dict.fromkeys(double_slots, "float")
    for position, min_value, max_value, max_error in stats_df.collect():
        slot = slots[position]
        if position < len(integer_slots):
            dtypes[slot] = narrowest_integer(
                min_value, max_value, frame.features[slot].dtype
            )
        elif (max_error or 0.0) > tolerance:
            dtypes[slot] = "double"
    retyped = (
        replace(f, dtype=dtypes.get(slot, f.dtype))
        for slot, f in enumerate(frame.features)
    )
    return replace(frame, features=tuple(retyped))


def cast_columns(frame: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to their new types, leaving all others unchanged."""
    return frame.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtypes.get(name, current_type)}) AS {quoted(name)}"
            for name, current_type in frame.dtypes
        )
    )


def _aggregate_columns(
    frame: DataFrame, agg_templates: Mapping[str, str]
) -> dict[str, tuple]:
    """Evaluate each column's aggregate SQL in one pass, substituting the column for ``{x}``."""
    if not agg_templates:
        return {}
    struct_exprs = (
        f"struct({sql.format(x=quoted(name))})" for name, sql in agg_templates.items()
    )
    return dict(
        zip(
            agg_templates,
            map(tuple, nans_to_null(frame).selectExpr(*struct_exprs).first()),
        )
    )
