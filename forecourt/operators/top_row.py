"""Deduplication to one row per key, selected by sort order.

Rows are selected with an aggregate rather than a window: partial aggregation reduces a hot key to
one row per task before the shuffle, and group counts are computed in the same pass.
Null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, max_by, min_by, struct

from forecourt.functions.logic import ColumnOrName

_SELECTED_ROW = "_chosen"


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[ColumnOrName],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the largest ``by`` per key, plus the group aggregates in ``also``.

    Earlier ``by`` columns take precedence. True is preferred over false, and non-null over null.
    """
    return _select_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*by)), also
    )


def get_min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[ColumnOrName],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the smallest ``by`` per key, plus the group aggregates in ``also``.

    Earlier ``by`` columns take precedence. False is preferred over true, and non-null over null.
    """
    return _select_row_per_key(
        df, keys, min_by(_non_key_struct(df, keys), nulls_last(*by)), also
    )


def nulls_last(*columns: ColumnOrName) -> Column:
    """Build an ascending sort key over ``columns``, with nulls last in each column."""
    return struct(*(part for column in columns for part in (isnull(column), column)))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_selector: Column, also: Sequence[Column]
) -> DataFrame:
    grouped_df = df.groupBy(*keys).agg(row_selector.alias(_SELECTED_ROW), *also)
    return grouped_df.select(
        *(f"{name}.*" if name == _SELECTED_ROW else name for name in grouped_df.columns)
    )
