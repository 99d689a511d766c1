"""Reconciliation of values between two datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.logic import is_true


def reconcile(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    values: tuple[str, str],
    tolerance: Column | float,
    missing: int | None = None,
) -> DataFrame:
    """Full outer join both sides on ``keys`` and add ``difference`` and ``agrees`` columns.

    Args:
        values: The names of the left and right value columns.
        tolerance: The maximum absolute difference that still counts as a match.
        missing: The fill value for a side that lacks the key. If unset, such a row is a mismatch.
    """
    joined_df = left_df.join(right_df, list(keys), "full")
    if missing is not None:
        joined_df = joined_df.fillna(missing, list(values))
    difference = col(values[0]) - col(values[1])
    return joined_df.withColumns(
        {"difference": difference, "agrees": is_true(F.abs(difference) <= tolerance)}
    )
