"""Row-wise statistics across columns. NaN is treated as null unless noted otherwise."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, sqrt, try_divide, when

from riskloom.functions.names import quoted
from riskloom.functions.scalar import ColumnOrName, nan_to_null


def row_null_count(*names: str) -> Column:
    """Count the nulls in the named columns. Convert NaN to null first if it should count."""
    if not names:
        return lit(0)
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in names)
    return expr(f"size(array_remove(array({null_checks}), false))")


def row_sum(*values: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return _total([nan_to_null(value) for value in values])


def row_mean(*values: ColumnOrName) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    cleaned = [nan_to_null(value) for value in values]
    return try_divide(_total(cleaned), _count_non_null(cleaned))


def row_std(*values: ColumnOrName) -> Column:
    """Return the sample standard deviation of the non-null values, or null if fewer than two."""
    cleaned = [nan_to_null(value) for value in values]
    count = _count_non_null(cleaned)
    mean = try_divide(_total(cleaned), count)
    deviations = [value - mean for value in cleaned]
    sum_of_squares = _total([deviation * deviation for deviation in deviations])
    return when(count > 1, sqrt(try_divide(sum_of_squares, count - 1)))


def row_product(*values: ColumnOrName) -> Column:
    """Return the product of the values, or null if any is missing."""
    return nan_to_null(reduce(operator.mul, map(nan_to_null, values), lit(1.0)))


def _total(values: Sequence[Column]) -> Column:
    zero = lit(0.0)
    return reduce(operator.add, (coalesce(value, zero) for value in values), zero)


def _count_non_null(values: Sequence[Column]) -> Column:
    return reduce(
        operator.add, (value.isNotNull().cast("int") for value in values), lit(0)
    )
