"""Running aggregates per key, without sending all rows of a skewed key to one task.

A plain window sorts each key in a single task, which is fine for most keys. Rows of skewed keys are
instead range-partitioned by key and sort order into consecutive, evenly sized slices. Each slice is
scanned independently, then combined with the totals carried over from the key's earlier slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from forecourt.operators.screen import flag_candidates
from forecourt.sources.scratch import materialize

# Keys with more rows than this are treated as skewed and split into slices.
SKEWED_KEY_ROWS = 10_000

_IS_SKEWED = "_large"
_SLICE = "_slice"
_GROUP = "_group"
_CARRYOVER = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a key's rows up to and including the current one.

    Attributes:
        value: The input expression; nulls are ignored.
        scan: The window function applied to the ordered values.
        summarize: The equivalent group aggregate, given the value and its sort key.
        extend: Merges the result of earlier slices, which may be null, with the current result.
    """

    value: Column
    scan: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    extend: Callable[[Column, Column], Column]


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Build a running count of the rows matching ``condition``, or the row number if omitted."""
    return RunningAggregate(
        lit(1) if condition is None else when(condition, 1).otherwise(0),
        scan=F.sum,
        summarize=lambda value, _: F.sum(value),
        extend=lambda carryover, current: coalesce(carryover + current, current),
    )


def running_first(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the first non-null value."""
    return RunningAggregate(
        value, scan=partial(first, ignorenulls=True), summarize=min_by, extend=coalesce
    )


def running_last(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the latest non-null value (forward fill)."""
    return RunningAggregate(
        value,
        scan=partial(last, ignorenulls=True),
        summarize=max_by,
        extend=lambda carryover, current: coalesce(current, carryover),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    large_key_rows: int = SKEWED_KEY_ROWS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, sorted by ``order`` (ascending, nulls first).

    ``order`` must be unique within each key. Null keys form their own group.
    """
    materialized_df = materialize(df)
    skewed_keys_df = materialize(
        materialized_df.groupBy(*keys).count().filter(col("count") > large_key_rows)
    )
    if skewed_keys_df.isEmpty():
        return _scan_unsliced(materialized_df, keys, order, aggregates)

    # Both paths are exact, so false positives (small keys flagged as skewed) are harmless.
    flagged_df = flag_candidates(
        materialized_df, skewed_keys_df, *keys, flag=_IS_SKEWED
    )
    unsliced_df = _scan_unsliced(
        flagged_df.filter(~col(_IS_SKEWED)), keys, order, aggregates
    )
    sliced_df = _scan_in_slices(flagged_df.filter(_IS_SKEWED), keys, order, aggregates)
    return unsliced_df.union(sliced_df.select(unsliced_df.columns)).drop(_IS_SKEWED)


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            name: agg.scan(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    ).withColumn(_GROUP, struct(*keys))
    # Only a slice's first key can start in an earlier slice, so this has at most one row per slice.
    carryover_df = broadcast(_compute_carryover_totals(sliced_df, order, aggregates))
    scanned_df = _scan_unsliced(sliced_df, [_SLICE, *keys], order, aggregates)
    return scanned_df.join(carryover_df, [_SLICE, _GROUP], "left").withColumns(
        {
            name: agg.extend(col(_CARRYOVER)[name], col(name))
            for name, agg in aggregates.items()
        }
    )


def _compute_carryover_totals(
    sliced_df: DataFrame, order: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the totals over a key's earlier slices, for each slice after its first."""
    sort_key = struct(*order)
    totals_df = sliced_df.groupBy(_SLICE, _GROUP).agg(
        *(
            agg.summarize(agg.value, when(agg.value.isNotNull(), sort_key)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(
            agg.scan(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    is_continuation = row_number().over(slice_window) > 1
    return totals_df.select(
        _SLICE, _GROUP, when(is_continuation, carryover).alias(_CARRYOVER)
    ).filter(isnotnull(_CARRYOVER))
