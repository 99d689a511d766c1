"""Incremental jobs that ingest new files, update a table and stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. Without ``output_dir``, it
starts from scratch in a new directory. To run a stream continuously, use ``LiveTable.start``.

The returned table is always current. Its Parquet directory is only updated on compaction, every
``fold_every`` batches.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.scratch import make_unique_path
from forecourt.sources.warehouse import Source, Warehouse
from forecourt.streaming import summaries
from forecourt.streaming.live_table import COMPACTION_INTERVAL


def stream_daily_viewers(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    fold_every: int = COMPACTION_INTERVAL,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the daily views and unique viewers per car from new page views."""
    warehouse = Warehouse.of(spark, source)
    output_path = output_dir or make_unique_path(spark)
    return summaries.DailyViewers(warehouse, output_path, fold_every).catch_up(
        files_per_batch
    )


def stream_stock_state(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    fold_every: int = COMPACTION_INTERVAL,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each stock's first publication, last location and price from new daily snapshots."""
    warehouse = Warehouse.of(spark, source)
    output_path = output_dir or make_unique_path(spark)
    return summaries.StockState(warehouse, output_path, fold_every).catch_up(
        files_per_batch
    )


def stream_client_bookings(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    fold_every: int = COMPACTION_INTERVAL,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the current reservation of each client and car from new reservations."""
    warehouse = Warehouse.of(spark, source)
    output_path = output_dir or make_unique_path(spark)
    return summaries.ClientBookings(warehouse, output_path, fold_every).catch_up(
        files_per_batch
    )


def stream_conversation_progress(
    spark: SparkSession,
    source: Source,
    *,
    files_per_batch: int | None = None,
    fold_every: int = COMPACTION_INTERVAL,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each lead's conversation progress from new assistant events."""
    warehouse = Warehouse.of(spark, source)
    output_path = output_dir or make_unique_path(spark)
    return summaries.ConversationProgress(warehouse, output_path, fold_every).catch_up(
        files_per_batch
    )
