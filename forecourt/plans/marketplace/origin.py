"""Stock origin flags: bought by the marketplace, sourced from a fleet, or dealer-owned."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, trim, when

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.logic import any_row_has, fill_unknown
from forecourt.functions.text import contains_any, format_numeric_id
from forecourt.operators.reshape import union_by_name
from forecourt.operators.top_row import get_min_row_per_key
from forecourt.plans.marketplace import ledger, rules
from forecourt.plans.marketplace.dealers import get_third_party_listings
from forecourt.sources.warehouse import Warehouse

# Substrings that match every spelling of each fleet supplier's name in the ledger.
RENTAL_SUPPLIER = "rental fleet"
LEASE_SUPPLIER = "lease fleet"

RECENT_SUPPLY_START = date(2025, 1, 1)

PURCHASE_FLAGS = ("bought", "from_rental", "from_lease")


def stock_origin(src: Warehouse) -> DataFrame:
    """Return one row per stock with a known origin, including all origin flags."""
    stock_flags = build_stock_flags(src, *_FLAG_SOURCES).select(
        "stock_id",
        *PURCHASE_FLAGS,
        (col("from_rental") & col("supplied_recently")).alias("rental_recent"),
        "bought_by_number",
        "typed",
        "fleet_listed",
    )
    return stock_flags.filter(
        _any_of("bought", "bought_by_number", "typed", "fleet_listed")
    )


def build_stock_flags(src: Warehouse, *flags: str) -> DataFrame:
    """Return one row per stock with any of ``flags`` set, with a non-null column for each flag."""
    return (
        get_flag_source_rows(src, *flags)
        .groupBy("stock_id")
        .agg(*map(any_row_has, flags))
    )


def get_flag_source_rows(src: Warehouse, *flags: str) -> DataFrame:
    """Return the rows that set any of ``flags`` for a stock, reading only the required tables."""
    readers = dict.fromkeys(_FLAG_SOURCES[flag] for flag in flags)
    return union_by_name(*(read(src) for read in readers)).filter(
        isnotnull("stock_id") & _any_of(*flags)
    )


def get_recent_rental_stocks(src: Warehouse) -> DataFrame:
    """Return the ``stock_id`` of every recently received car bought from the rental fleet."""
    stock_flags = build_stock_flags(src, "from_rental", "supplied_recently")
    return stock_flags.filter(col("from_rental") & col("supplied_recently")).select(
        "stock_id"
    )


def fleet_group(otherwise: str) -> Column:
    """Map a row's purchase flags to 'rental' or 'lease', defaulting to ``otherwise``."""
    fleet_type = when(col("from_rental"), "rental").when(col("from_lease"), "lease")
    return fleet_type.otherwise(otherwise)


def fleet_purchases(src: Warehouse) -> DataFrame:
    """Count purchased cars by month of first receipt, supplier type and offer type."""
    supplies = (
        src["vehicles"]
        .filter(_is_recently_supplied())
        .select("stock_id", "vehicle_id", "supply_date", "supply_offer")
    )
    return (
        get_min_row_per_key(supplies, ["stock_id"], by=["supply_date", "vehicle_id"])
        .join(build_stock_flags(src, *PURCHASE_FLAGS), "stock_id")
        .groupBy(
            truncate_to_month("supply_date").alias("month_start"),
            fleet_group(otherwise="other").alias("supplier"),
            fill_unknown("supply_offer").alias("offer_type"),
        )
        .agg(count("*").alias("cars"))
    )


def _any_of(*flags: str) -> Column:
    return reduce(operator.or_, map(col, flags))


def _is_recently_supplied() -> Column:
    return (col("supply_country") == rules.COUNTRY) & (
        col("supply_date") >= RECENT_SUPPLY_START
    )


def _get_receipt_flags_by_name(src: Warehouse) -> DataFrame:
    return ledger.get_stock_postings(
        src, ledger.CAR_STOCK_ACCOUNT, ledger.RECEIPT
    ).select(
        "stock_id",
        lit(True).alias("bought"),
        contains_any("entity_name", [RENTAL_SUPPLIER]).alias("from_rental"),
        contains_any("entity_name", [LEASE_SUPPLIER]).alias("from_lease"),
    )


def _get_receipt_flags_by_number(src: Warehouse) -> DataFrame:
    return ledger.get_postings(src, ledger.CAR_STOCK_ACCOUNT, ledger.RECEIPT).select(
        format_numeric_id("stock_number").alias("stock_id"),
        lit(True).alias("bought_by_number"),
    )


def _get_vehicle_flags(src: Warehouse) -> DataFrame:
    return src["vehicles"].select(
        "stock_id",
        (rules.is_third_party("vehicle_type") & (trim("stock_id") != "")).alias(
            "typed"
        ),
        _is_recently_supplied().alias("supplied_recently"),
    )


def _get_fleet_listing_flags(src: Warehouse) -> DataFrame:
    return get_third_party_listings(src).select(
        "stock_id",
        col("dealer_name").startswith(rules.FLEET_DEALER).alias("fleet_listed"),
    )


# Maps each flag to the function that reads its source rows.
_FLAG_SOURCES = {
    "bought": _get_receipt_flags_by_name,
    "from_rental": _get_receipt_flags_by_name,
    "from_lease": _get_receipt_flags_by_name,
    "bought_by_number": _get_receipt_flags_by_number,
    "typed": _get_vehicle_flags,
    "supplied_recently": _get_vehicle_flags,
    "fleet_listed": _get_fleet_listing_flags,
}
