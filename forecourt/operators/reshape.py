"""Helpers for exploding arrays and unpivoting columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.logic import ColumnOrName, as_column

# Maps each event name to its date column.
EventDates = Mapping[str, ColumnOrName]


def prune_struct_fields(array_col: str, *fields: str) -> Column:
    """Select only ``fields`` from an array of structs, so that the other fields are not read.

    Spark reads every field when a stored array is exploded or transformed directly.
    """
    return arrays_zip(*(col(array_col)[field].alias(field) for field in fields))


def explode_with_position(
    df: DataFrame, array_col: str, *, number: str, item: str, keep: Sequence[str]
) -> DataFrame:
    """Explode ``array_col`` into rows of ``keep``, the 1-based position ``number``, and ``item``.

    A null element produces a row whose fields are all null; null and empty arrays produce no rows.
    """
    exploded_df = df.select(*keep, posexplode(array_col).alias(number, item))
    return exploded_df.withColumn(number, col(number) + 1)


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per variant. Each variant maps column names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def unpivot_event_dates(
    df: DataFrame, event_dates: EventDates, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot date columns into one row of ``keep``, ``event`` and ``day`` per non-null date."""
    wide_df = df.select(
        *keep,
        *(as_column(date_col).alias(event) for event, date_col in event_dates.items())
    )
    return wide_df.unpivot(list(keep), list(event_dates), "event", "day").filter(
        isnotnull("day")
    )


def event_counts(events: Iterable[str]) -> list[Column]:
    """Build one count per event, named after it, for the output of ``unpivot_event_dates``."""
    return [count_if(col("event") == event).alias(event) for event in events]


def count_by_month(
    df: DataFrame, event_dates: EventDates, by: Sequence[str] = ()
) -> DataFrame:
    """Count each event by the month of its own date column, in one pass and one shuffle."""
    events_df = unpivot_event_dates(df, event_dates, keep=by)
    return events_df.groupBy(*by, truncate_to_month("day").alias("month_start")).agg(
        *event_counts(event_dates)
    )
