"""Ranking within groups, without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from forecourt.operators.lookup import lookup
from forecourt.sources.scratch import materialize


def with_rank(df: DataFrame, board: Sequence[str], score: str) -> DataFrame:
    """Add the rank (``place``) and total score (``board_total``) within each ``board`` group.

    The highest score ranks first and ties share a rank. ``board`` and ``score`` must be non-null.
    Only a group's distinct scores are sorted. Scores are counts, and counts that sum to n have
    at most about sqrt(2n) distinct values, regardless of the number of rows.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*board)
    cumulative_count = F.sum("tied").over(group_window.orderBy(desc(score)))
    ranks_df = (
        df.groupBy(*board, score)
        .agg(count("*").alias("tied"))
        .select(
            *board,
            score,
            (cumulative_count - col("tied") + 1).cast("int").alias("place"),
            F.sum(col(score) * col("tied")).over(group_window).alias("board_total"),
        )
    )
    return lookup(df, ranks_df, *board, score)
