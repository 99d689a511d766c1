"""Helpers for monetary amounts and ratios. Division by zero or null returns null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    signum,
    try_divide,
    try_mod,
    when,
)

from forecourt.functions.logic import ColumnOrName, as_column

MONEY = "decimal(20,2)"
PLAIN_DECIMAL = r"-?\d+(?:\.\d+)?"
QUARTILES = (0.25, 0.5, 0.75)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as an unrounded double."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` as an unrounded double."""
    return ratio(as_column(numerator) * 100, denominator)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percentage change from ``before`` to ``after``."""
    return percent(as_column(after) - as_column(before), before)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two decimals as a percentage, rounded half away from zero to two places.

    Rounding after decimal division would round twice, so a value just below the midpoint could be
    rounded up. Subtracting the remainder first makes the division exact.
    """
    divisor = F.abs(denominator) * 2
    dividend = F.abs(numerator) * 20000 + F.abs(denominator)
    basis_points = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return basis_points.cast("double") * signum(numerator) * signum(denominator) / 100


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def mean_amount(amount: ColumnOrName) -> Column:
    """Compute the mean of a decimal column as a double; ``avg`` would limit it to six places."""
    return ratio(F.sum(amount), count(amount))


def weighted_mean(value: ColumnOrName, weight: str) -> Column:
    """Compute the weighted mean as a double, ignoring nulls."""
    column = as_column(value)
    return ratio(
        F.sum(column * col(weight)), F.sum(when(column.isNotNull(), col(weight)))
    )


def quartile_columns(quartiles: Column) -> list[Column]:
    """Split an array of quartile values into ``p25``, ``p50`` and ``p75`` columns."""
    return [
        quartiles[i].alias(f"p{quantile * 100:.0f}")
        for i, quantile in enumerate(QUARTILES)
    ]


def bucket_number(value: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Return the 1-based bucket index, using inclusive lower ``bounds``, or 0 for null."""
    column = as_column(value)
    return coalesce(
        sum(((column >= bound).cast("int") for bound in bounds), lit(1)), lit(0)
    )
