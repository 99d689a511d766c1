"""Grouped aggregations that include a total row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping, when

# Label for the rolled-up column in a total row.
ALL = "all"


def aggregate_with_total(
    df: DataFrame, group_col: str, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``group_col`` and add a total across all its values, in one pass.

    ``is_total`` distinguishes the total row from a group whose actual value is 'all'.
    """
    grouped_df = df.groupingSets(
        [[*within, group_col], list(within)], *within, group_col
    ).agg((grouping(group_col) == 1).alias("is_total"), *aggregates)
    return grouped_df.withColumn(
        group_col, when(col("is_total"), ALL).otherwise(col(group_col))
    )
