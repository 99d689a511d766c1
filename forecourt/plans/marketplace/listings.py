"""Snapshots of current and historical dealer listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    to_date,
    transform,
    upper,
    when,
)

from forecourt.functions.json_fields import extract_json_amount, extract_json_text
from forecourt.functions.logic import is_true, fill_unknown
from forecourt.operators.lookup import lookup
from forecourt.operators.screen import prefilter_by_keys
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.plans.marketplace import inventory, rules
from forecourt.plans.marketplace.classification import dealer_region
from forecourt.plans.marketplace.dealers import (
    RECENCY_ORDER,
    get_dealer_listings,
    is_active_dealer_listing,
    get_third_party_listings,
)
from forecourt.plans.marketplace.guide import with_guide_prices
from forecourt.sources.warehouse import Warehouse

AWAITING_APPROVAL_STATUSES = ("PENDING", "PENDING_APPROVAL")


def get_listings_on_sale(src: Warehouse) -> DataFrame:
    """Return the portal records of dealer listings currently on sale."""
    return get_third_party_listings(src).filter(is_active_dealer_listing())


def get_priced_listings(src: Warehouse) -> DataFrame:
    """Return listings on sale with ``vin``, ``km``, latest ``price`` and ``suggested_price``."""
    listings = get_listings_on_sale(src).withColumn("offer", _latest_offer_details())
    return listings.withColumns(
        {
            "vin": extract_json_text("details", "vin"),
            "km": extract_json_amount("details", "km"),
            "price": extract_json_amount("offer", "amount"),
            "suggested_price": extract_json_amount("offer", "suggestedPrice"),
        }
    )


def current_listings(src: Warehouse) -> DataFrame:
    """Return one row per listing on sale, with its prices, model, dates and last known location."""
    listings = _with_latest_location(
        with_guide_prices(get_priced_listings(src), src), src
    )
    status = col("status")
    entered_on = to_date("created_at")
    return listings.select(
        "listing_id",
        "stock_id",
        "dealer_name",
        "zone_name",
        "status",
        "sku",
        "make",
        "model",
        "model_year",
        "vin",
        "km",
        "price",
        "suggested_price",
        "market_price",
        "guide_price",
        "guide_buy_price",
        coalesce("published_on", when(status == "AVAILABLE", entered_on)).alias(
            "published_on"
        ),
        when(status == "BOOKED", to_date("updated_at")).alias("reserved_on"),
        entered_on.alias("entered_on"),
        col("hub").alias("last_hub"),
        col("region_name").alias("last_region"),
    )


def listing_regions(src: Warehouse) -> DataFrame:
    """Return each listing on sale with its dealer, channel and region."""
    dealer = fill_unknown("dealer_name")
    return _with_latest_location(get_listings_on_sale(src), src).select(
        "listing_id",
        "stock_id",
        dealer.alias("dealer"),
        rules.dealer_channel(dealer).alias("channel"),
        dealer_region(dealer, col("zone_name"), col("dealer_region")).alias("region"),
    )


def historical_stock_meta(src: Warehouse) -> DataFrame:
    """Return mileage, market price and last location of third-party stocks not currently on sale."""
    listings = get_third_party_listings(src).filter(isnotnull("stock_id"))
    metadata = listings.select(
        "stock_id",
        extract_json_amount("details", "km").alias("km"),
        "market_price",
        "published_on",
        is_true(is_active_dealer_listing()).alias("current"),
        *RECENCY_ORDER,
    )
    stocks = get_max_row_per_key(
        metadata,
        ["stock_id"],
        by=RECENCY_ORDER,
        also=[bool_or("current").alias("on_sale")],
    )
    published_snapshots = inventory.get_domestic_snapshots(src).filter(
        inventory.is_published()
    )
    locations = inventory.get_latest_locations(
        prefilter_by_keys(published_snapshots, listings, "stock_id")
    )
    return (
        stocks.filter(~col("on_sale"))
        .join(locations, "stock_id", "left")
        .select("stock_id", "km", "market_price", "published_on", "hub", "region_name")
    )


def count_listings_by_state(src: Warehouse) -> DataFrame:
    """Count listings by dealer and lifecycle state, from approval to sale."""
    status = upper("status")
    state = (
        when(status.isin(*AWAITING_APPROVAL_STATUSES), "awaiting_approval")
        .when((status == "AVAILABLE") & col("published"), "published")
        .when(status == "AVAILABLE", "awaiting_publication")
        .when(status == "BOOKED", "booked")
        .when(rules.has_sold_status(), "sold")
        .otherwise("inactive")
    )
    return (
        get_dealer_listings(src)
        .groupBy(fill_unknown("dealer_name").alias("dealer"), state.alias("state"))
        .agg(
            count("*").alias("listing_count"),
            count_if(is_active_dealer_listing()).alias("on_sale"),
        )
    )


def _with_latest_location(listings: DataFrame, src: Warehouse) -> DataFrame:
    snapshots = prefilter_by_keys(
        inventory.get_on_sale_snapshots(src), get_listings_on_sale(src), "stock_id"
    )
    return lookup(listings, inventory.get_latest_locations(snapshots), "stock_id")


def _latest_offer_details() -> Column:
    sortable_offers = transform(
        "offers",
        lambda offer, position: struct(
            offer.updated_at, offer.created_at, position, offer.details.alias("details")
        ),
    )
    return array_max(sortable_offers).details
