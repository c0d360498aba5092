"""Double-precision arithmetic where undefined results are null, never NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl, try_divide, when

from riskloom.functions.names import quoted

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column. A Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    """Cast to double so that arithmetic on narrow integer types cannot overflow."""
    return as_column(value).cast("double")


def nan_to_null(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(as_double(value), lit(None))


def smoothed_ratio(
    top: ColumnOrName, bottom: ColumnOrName, offset: float = 1.0
) -> Column:
    """Return ``top / (bottom + offset)``, or null for a missing operand or a zero divisor."""
    return nan_to_null(try_divide(as_double(top), as_double(bottom) + offset))


def column_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, or null if either operand is missing."""
    return nan_to_null(as_double(left) - as_double(right))


def clipped_difference(
    left: ColumnOrName, right: ColumnOrName, lower: float = 0.0
) -> Column:
    """Return ``left - right``, clipped to a minimum of ``lower``.

    Unlike ``greatest``, this propagates nulls, so a missed payment does not appear to be on time.
    """
    difference = column_difference(left, right)
    return when(difference < lower, lower).otherwise(difference)
