"""An optimizer barrier that keeps expensive expressions out of pushed-down filters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_optimizer_barrier(df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Block predicate pushdown on ``expensive_cols`` (default: all), leaving the rows unchanged.

    Use this before filtering or joining on such columns. Spark inlines a column's expression into
    each filter it pushes down, so one JSON string can end up being parsed three times. Filters are
    not pushed below a generator that produces the column, and a single-row generator is very cheap.
    """
    expensive_cols = expensive_cols or df.columns
    other_cols = (name for name in df.columns if name not in expensive_cols)
    return df.select(*other_cols, inline(array(struct(*expensive_cols)))).select(
        df.columns
    )
