"""Leads joined to related datasets, each reduced to one row per join key before the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.logic import is_true
from forecourt.operators.lookup import semi_join, lookup
from forecourt.plans.financing.agencies import get_trained_agencies
from forecourt.plans.financing.assistant import (
    filter_assisted_leads,
    get_chat_records,
    is_assisted,
    get_message_records,
)
from forecourt.plans.financing.commissions import get_commission_status
from forecourt.plans.financing.documents import get_vehicle_file_status
from forecourt.plans.financing.leads import build_funnel_leads, lead_stage
from forecourt.sources.warehouse import Warehouse


def lead_overview(src: Warehouse) -> DataFrame:
    """Enrich funnel leads with commission, document file, chat and agency training data."""
    commissions_by_vin = get_commission_status(src["commissions"]).groupBy("vin")
    message_counts = _count_distinct_records(
        get_message_records(src), "user_id", "message_count"
    )
    lookups_by_key = {
        "vin": commissions_by_vin.agg(
            count("*").alias("commission_rows"),
            max_by("status", "row_id").alias("commission_state"),
        ),
        "asset_id": get_vehicle_file_status(src["finance_log"]).select(
            "asset_id", "file_state"
        ),
        "lead_id": _count_distinct_records(
            get_chat_records(src["finance_log"]), "lead_id", "chat_count"
        ),
        "user_id": semi_join(
            message_counts, filter_assisted_leads(src["leads"]), "user_id"
        ),
        "agency_id": get_trained_agencies(src).withColumnRenamed(
            "trained_at", "agency_trained_at"
        ),
    }
    leads = build_funnel_leads(src).select(
        *lookups_by_key,
        "agency_name",
        lead_stage().alias("stage"),
        is_assisted().alias("assisted")
    )
    for join_key, lookup_table in lookups_by_key.items():
        leads = lookup(leads, lookup_table, join_key)
    assistant_count = when(col("assisted"), col("chat_count")).alias("assistant_count")
    return leads.select(
        "lead_id",
        "agency_name",
        "stage",
        "commission_rows",
        "commission_state",
        "file_state",
        assistant_count,
        "message_count",
        "agency_trained_at",
    ).fillna(0, ["commission_rows", "assistant_count", "message_count"])


def match_bookings_to_leads(bookings: DataFrame, leads: DataFrame) -> DataFrame:
    """Join each marketplace booking to the funnel lead count and first contract for its VIN.

    ``cash_with_contract`` flags bookings that were recorded as paid in cash but were financed.
    """
    is_signed = isnotnull("signed_on")
    leads_by_vin = (
        leads.filter(col("vin") != "")
        .groupBy("vin")
        .agg(
            count("*").alias("lead_count"),
            F.min(when(is_signed, struct("signed_on", "lead_id"))).alias("first"),
        )
    )
    enriched_bookings = lookup(bookings, leads_by_vin, "vin").select(
        "reservation_id",
        "vin",
        "payment",
        zeroifnull("lead_count").alias("lead_count"),
        "first.lead_id",
        "first.signed_on",
    )
    return enriched_bookings.withColumn(
        "cash_with_contract", is_true(col("payment") == "cash") & is_signed
    )


def _count_distinct_records(
    records: DataFrame, group_key: str, output_column: str
) -> DataFrame:
    """Count records per key, deduplicating by ID so that payloads are not read or shuffled."""
    return records.groupBy(group_key).agg(
        count_distinct("record_id").alias(output_column)
    )
