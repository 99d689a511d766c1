"""Jobs for chat assistant analytics."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.financing import assistant
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def assistant_events(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated chat log for leads handled by the assistant."""
    src = Warehouse.of(spark, source)
    return write_result_table(
        assistant.assistant_events(src), src, output_dir, "assistant_events"
    )


def channel_messages(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write the delivery status of messages sent to clients handled by the assistant."""
    src = Warehouse.of(spark, source)
    return write_result_table(
        assistant.channel_messages(src), src, output_dir, "channel_messages"
    )


def conversation_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report chat drop-off by monthly lead cohort, from first message to credit decision."""
    return assistant.build_conversation_funnel(Warehouse.of(spark, source))
