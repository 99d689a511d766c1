"""Metrics for the chat assistant that follows up with partner leads after their credit check."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.json_fields import extract_json_text
from forecourt.operators.lookup import flag_matches, semi_join
from forecourt.plans.financing.leads import PARTNERS, was_decided
from forecourt.sources.warehouse import Warehouse

# Conversation funnel steps, in order.
FUNNEL_STEPS = (
    "message_sent",
    "conversation_started",
    "simulation_generated",
    "simulation_selected",
    "handoff_started",
    "handoff_completed",
)

MESSAGE_TRACKING_START = date(2025, 8, 1)
REACHED_STATUSES = ("sent", "delivered", "read")

# Values of an event's ``has_answered`` field that are treated as true.
TRUE_VALUES = ("true", "TRUE", "1")


def is_assisted() -> Column:
    """Check whether the assistant handles a lead, i.e. it is a credit-checked partner lead."""
    return (col("project") == PARTNERS) & isnotnull("profile")


def filter_assisted_leads(leads: DataFrame) -> DataFrame:
    """Return the leads handled by the assistant."""
    return leads.filter(is_assisted())


def get_chat_records(finance_log: DataFrame) -> DataFrame:
    """Return assistant records for all leads, including duplicates."""
    return finance_log.filter(col("record_kind") == "assistant").select(
        "record_id",
        "lead_id",
        col("status").alias("event_name"),
        "detail",
        "created_at",
    )


def assistant_events(src: Warehouse) -> DataFrame:
    """Return deduplicated assistant events for assisted leads."""
    records = get_chat_records(src["finance_log"]).distinct()
    return semi_join(records, filter_assisted_leads(src["leads"]), "lead_id").select(
        records.columns
    )


def channel_messages(src: Warehouse) -> DataFrame:
    """Return deduplicated tracked messages to users with an assisted lead."""
    records = get_message_records(src).distinct()
    return semi_join(records, filter_assisted_leads(src["leads"]), "user_id").select(
        records.columns
    )


def build_conversation_funnel(src: Warehouse) -> DataFrame:
    """Count assisted leads that reached each step by origin month, even if they skipped others."""
    event_name = col("event_name")
    later_steps = FUNNEL_STEPS[FUNNEL_STEPS.index("conversation_started") + 1 :]
    has_answered = extract_json_text("detail", "has_answered").isin(*TRUE_VALUES)
    step_flags = (
        get_chat_records(src["finance_log"])
        .groupBy("lead_id")
        .agg(
            bool_or((event_name == "conversation_started") | has_answered).alias(
                "answered"
            ),
            *(bool_or(event_name == step).alias(step) for step in later_steps),
        )
    )
    sent_messages = get_message_records(src).filter(
        col("channel_status").isin(*REACHED_STATUSES)
    )
    leads = filter_assisted_leads(src["leads"]).filter(isnotnull("origin_date"))
    return (
        flag_matches(leads, sent_messages, "user_id", flag="messaged")
        .join(step_flags, "lead_id", "left")
        .groupBy(truncate_to_month("origin_date").alias("month_start"))
        .agg(
            count("*").alias("lead_count"),
            *(
                count_if(step).alias(step)
                for step in ("messaged", "answered", *later_steps)
            ),
            count_if(was_decided()).alias("decided"),
        )
    )


def get_message_records(src: Warehouse) -> DataFrame:
    """Return tracked messages to all users, including duplicates."""
    tracked_messages = src["finance_log"].filter(
        (col("record_kind") == "channel")
        & (col("created_at") >= MESSAGE_TRACKING_START)
    )
    return tracked_messages.select(
        "record_id", "user_id", col("status").alias("channel_status"), "created_at"
    )
