"""Bookings from the booking-history system, recorded separately from CRM reservations."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    inline,
    isnotnull,
    max_by,
    sha2,
    when,
)

from forecourt.functions.logic import decode, is_true
from forecourt.functions.numbers import total
from forecourt.functions.text import (
    normalize_email,
    contains_any,
    format_numeric_id,
    starts_with_any,
)
from forecourt.operators.lookup import flag_matches, lookup
from forecourt.operators.reshape import explode_with_position, prune_struct_fields
from forecourt.operators.screen import prefilter_by_keys
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.bookings import (
    get_effective_bookings,
    with_manual_returns,
)
from forecourt.plans.marketplace.classification import with_same_client
from forecourt.plans.marketplace.origin import (
    get_flag_source_rows,
    get_recent_rental_stocks,
)
from forecourt.sources.warehouse import Warehouse

HISTORY_START = date(2025, 9, 1)
PAYMENT_NAMES = {"Financing": "financed", "Cash payment": "cash"}

# Maps booking history column names to their names in the new warehouse.
NEW_WAREHOUSE_COLUMN_MAP = {
    "b2b": "is_b2b",
    "payment": "payment_method",
    "booked_on": "reserved_on",
}


def get_retail_history(src: Warehouse) -> DataFrame:
    """Return retail history entries for marketplace cars, with final delivery and cancel dates.

    A booking's closing date is often missing from the source. In that case, infer from the
    opportunity state whether it was delivered or cancelled, and fall back to the next best date.
    """
    is_sale = rules.is_sales_opportunity()
    is_won = starts_with_any("stage", rules.WON_STAGES) | starts_with_any(
        "status", ["Closed Won"]
    )
    is_lost = starts_with_any("stage", rules.LOST_STAGES) | starts_with_any(
        "status", ["Closed Lost"]
    )
    opportunities = src["opportunities"].withColumns(
        {"gained": is_sale & is_won, "lost": is_sale & is_lost}
    )
    entries = _explode_history_entries(
        opportunities, "gained", "lost", "close_date"
    ).filter(
        (col("booked_on") >= HISTORY_START)
        & ~col("b2b").eqNullSafe(1)
        & isnotnull("email")
        & ~rules.is_internal_email("email")
    )
    entries = flag_matches(
        entries, get_recent_rental_stocks(src), "stock_id", flag="rental_recent"
    )
    delivery_fallback = when(col("gained"), coalesce("declared_on", "close_date"))
    cancel_fallback = when(
        col("lost"), coalesce("sale_cancelled_on", "returned_on", "close_date")
    )
    return entries.filter(
        (col("car_type") == "THIRD_PARTY") | col("rental_recent")
    ).select(
        "opportunity_id",
        "entry_no",
        "booking_id",
        "stock_id",
        "email",
        "booked_on",
        decode("payment", PAYMENT_NAMES, otherwise=col("payment")).alias("payment"),
        coalesce("completed_on", "delivered_on", delivery_fallback).alias(
            "final_delivery"
        ),
        coalesce("cancelled_on", cancel_fallback).alias("final_cancel"),
        "returned_on",
        "gained",
    )


def booking_history_funnel(src: Warehouse) -> DataFrame:
    """Enrich the retail history with each car's purchase date and region on the booking date."""
    purchases = (
        src["vehicles"]
        .groupBy("stock_id")
        .agg(F.min("supply_date").alias("purchased_on"))
    )
    region = when(contains_any("region_name", ["CDMX"]), "CDMX").otherwise(
        col("region_name")
    )
    snapshots = src["inventory_days"].filter(col("inventory_date") >= HISTORY_START)
    snapshots = snapshots.select(
        "stock_id", col("inventory_date").alias("booked_on"), "region_name"
    )
    # Few snapshot rows match a booking, so prefilter to avoid shuffling the rest.
    bookings = src["opportunities"].select(
        inline(prune_struct_fields("history", "stock", "booked_on"))
    )
    booking_keys = bookings.withColumn("stock_id", format_numeric_id("stock"))
    regions = prefilter_by_keys(
        snapshots, booking_keys, "stock_id", "booked_on"
    ).distinct()
    entries = lookup(get_retail_history(src), regions, "stock_id", "booked_on")
    return lookup(entries, purchases, "stock_id").select(
        "opportunity_id",
        "entry_no",
        "booking_id",
        "stock_id",
        "email",
        "booked_on",
        "payment",
        "purchased_on",
        region.alias("region"),
        "final_delivery",
        "final_cancel",
        "returned_on",
    )


def get_effective_history(src: Warehouse) -> DataFrame:
    """Return the retail history's effective core bookings, with recorded and manual returns.

    See ``get_effective_bookings``. The history has no VINs, so each stock uses the latest non-empty
    VIN from its vehicle records. As with reservations, a car bought by the marketplace is core only
    for the client who previously reserved it.
    """
    vins = (
        src["vehicles"]
        .filter(col("vin") != "")
        .groupBy("stock_id")
        .agg(max_by("vin", "vehicle_id").alias("vin"))
    )
    bookings = lookup(get_retail_history(src), vins, "stock_id").select(
        format_string("%s/%09d", "opportunity_id", "entry_no").alias("reservation_id"),
        normalize_email("email").alias("email"),
        "stock_id",
        "vin",
        "booked_on",
        "returned_on",
        is_true("gained").alias("won"),
        col("final_delivery").alias("delivered_on"),
        col("final_cancel").alias("cancelled_on"),
    )
    effective = with_same_client(get_effective_bookings(bookings, "returned_on"), src)
    effective = flag_matches(
        effective, get_flag_source_rows(src, "bought"), "stock_id", flag="bought"
    )
    is_resale = col("bought") & ~col("same_client")
    return with_manual_returns(effective.filter(~is_resale), src.manual_returns)


def migrated_history(
    opportunities: DataFrame, renames: Mapping[str, str] = NEW_WAREHOUSE_COLUMN_MAP
) -> DataFrame:
    """Return all history entries in the new warehouse schema, with emails replaced by hashes."""
    entries = _explode_history_entries(opportunities).select(
        "opportunity_id",
        "entry_no",
        "booking_id",
        "stock_id",
        sha2("email", 256).alias("email_hash"),
        col("b2b").eqNullSafe(1).alias("b2b"),
        "payment",
        "booked_on",
        "delivered_on",
        "completed_on",
        "cancelled_on",
        "returned_on",
    )
    if unknown := sorted(set(renames) - set(entries.columns)):
        raise ValueError(f"cannot rename {unknown}: the history has {entries.columns}")
    return entries.toDF(*(renames.get(name, name) for name in entries.columns))


def count_history_entries(opportunities: DataFrame) -> int:
    """Count history entries by summing array sizes instead of exploding the arrays."""
    return opportunities.agg(total(array_size("history.booked_on"))).first()[0]


def _explode_history_entries(opportunities: DataFrame, *keep: str) -> DataFrame:
    entries = explode_with_position(
        opportunities,
        "history",
        number="entry_no",
        item="entry",
        keep=["opportunity_id", *keep],
    )
    stock_id = format_numeric_id("entry.stock").alias("stock_id")
    return entries.select("opportunity_id", *keep, "entry_no", stock_id, "entry.*")
