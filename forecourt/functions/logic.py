"""Null-safe predicates and value mapping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return coalesce(condition, lit(False))


def any_row_has(flag: str) -> Column:
    """Aggregate ``flag`` with boolean OR, treating null as false and keeping the column name."""
    return bool_or(is_true(flag)).alias(flag)


def fill_unknown(label: ColumnOrName) -> Column:
    """Replace null report labels with 'unknown'."""
    return coalesce(label, lit("unknown"))


def decode(
    code: ColumnOrName, mapping: Mapping[str, object], otherwise: object = None
) -> Column:
    """Look up codes in a small mapping, returning ``otherwise`` for null or unmapped codes."""
    column = as_column(code)
    (first_code, first_value), *remaining = mapping.items()
    decoded = when(column == first_code, first_value)
    for next_code, value in remaining:
        decoded = decoded.when(column == next_code, value)
    return decoded.otherwise(otherwise)
