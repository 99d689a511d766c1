"""Opportunity outcomes (delivered, cancelled or returned) and their source records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    isnotnull,
    struct,
    transform,
    when,
)

from forecourt.functions.dates import to_local_date
from forecourt.functions.logic import is_true
from forecourt.functions.text import normalize_vin, contains_any
from forecourt.operators.barrier import with_optimizer_barrier
from forecourt.operators.lookup import join_matches
from forecourt.operators.reshape import prune_struct_fields
from forecourt.operators.top_row import get_min_row_per_key, nulls_last
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.origin import build_stock_flags
from forecourt.sources.warehouse import Warehouse


def get_opportunity_outcomes(
    opportunities: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return one row per opportunity with its outcome dates and any ``extra_cols``.

    The delivery date comes from the most reliable source that has one: the vehicle transfer, then
    the booking history, then the close date of a won opportunity. Transfers and history are nested
    in the opportunity, so no shuffle is needed.
    """
    enriched = opportunities.withColumns(
        {
            "won": is_true(contains_any("stage", rules.WON_STAGES)),
            "transfer": _first_complete_transfer(),
            "entry": _latest_history_entry(),
        }
    )
    delivery_dates = {
        "transfer": to_local_date("transfer.activity_at"),
        "completed": col("entry.completed_on"),
        "delivered": col("entry.delivered_on"),
        "closed": when(col("won"), col("close_date")),
    }
    sources = (
        when(date_col.isNotNull(), source)
        for source, date_col in delivery_dates.items()
    )
    return enriched.select(
        "opportunity_id",
        "won",
        coalesce(*delivery_dates.values()).alias("delivered_on"),
        coalesce(*sources).alias("delivery_source"),
        "transfer.hub",
        "entry.cancelled_on",
        "entry.returned_on",
        *extra_cols,
    )


def match_deliveries_by_vin(src: Warehouse) -> DataFrame:
    """Match each fleet dealer stock to its delivery by VIN, even if sold under another stock id.

    A car bought by the marketplace gets a new stock id, so VIN is the only join key to its sale. The
    best delivery per VIN is selected first to avoid a many-to-many join of stocks and reservations.
    """
    vehicles = (
        src["vehicles"].withColumn("vin", normalize_vin("vin")).filter(col("vin") != "")
    )
    lacks_transfer = col("delivery_source") != "transfer"
    deliveries = (
        with_optimizer_barrier(get_opportunity_outcomes(src["opportunities"]))
        .filter(isnotnull("delivered_on") & (col("won") | ~lacks_transfer))
        .select("opportunity_id", "delivered_on", "delivery_source")
    )
    reservations = (
        src["reservations"]
        .filter(rules.is_flag_unset("is_deleted"))
        .withColumnRenamed("stock_id", "sold_stock_id")
    )
    delivered_reservations = join_matches(reservations, deliveries, "opportunity_id")
    sales = join_matches(
        delivered_reservations, vehicles.select("vehicle_id", "vin"), "vehicle_id"
    ).select(
        "vin", "reservation_id", "sold_stock_id", "delivered_on", "delivery_source"
    )

    sort_keys = [lacks_transfer, "delivered_on", "reservation_id"]
    best_sale_per_vin = get_min_row_per_key(sales, ["vin"], by=sort_keys)
    candidates = join_matches(
        vehicles.select("stock_id", "vin"), best_sale_per_vin, "vin"
    ).drop("vin")
    return (
        build_stock_flags(src, "fleet_listed")
        .select("stock_id")
        .join(
            get_min_row_per_key(candidates, ["stock_id"], by=sort_keys),
            "stock_id",
            "left",
        )
        .withColumn("restocked", is_true(col("sold_stock_id") != col("stock_id")))
    )


def _first_complete_transfer() -> Column:
    def to_sortable_struct(transfer: Column, position: Column) -> Column:
        is_complete = (
            rules.is_flag_unset(transfer.is_deleted)
            & (transfer.status == "Complete")
            & (transfer.country == rules.CRM_COUNTRY)
        )
        sortable_transfer = struct(
            nulls_last(transfer.activity_at),
            position,
            transfer.activity_at.alias("activity_at"),
            transfer.hub.alias("hub"),
        )
        return when(is_complete, sortable_transfer)

    return array_min(transform("transfers", to_sortable_struct))


def _latest_history_entry() -> Column:
    date_fields = ("completed_on", "delivered_on", "cancelled_on", "returned_on")

    def to_sortable_struct(entry: Column, position: Column) -> Column:
        return struct(
            coalesce(entry.completed_on, entry.delivered_on),
            position,
            *(entry[name].alias(name) for name in date_fields),
        )

    return array_max(
        transform(prune_struct_fields("history", *date_fields), to_sortable_struct)
    )
