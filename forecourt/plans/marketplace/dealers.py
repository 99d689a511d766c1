"""Identify dealer listings, stock ids and VINs, and attribute them to dealers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
)

from forecourt.functions.json_fields import extract_json_text
from forecourt.functions.logic import is_true
from forecourt.operators.barrier import with_optimizer_barrier
from forecourt.operators.lookup import join_matches, semi_join
from forecourt.operators.screen import prefilter_by_keys
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.plans.marketplace import rules
from forecourt.sources.warehouse import Warehouse

# Sort key for listings of the same car; the highest is the most recent.
RECENCY_ORDER = ("updated_at", "listing_id")


def get_third_party_listings(src: Warehouse) -> DataFrame:
    """Return all third-party listings, including the test dealer's."""
    return src["listings"].filter(rules.is_third_party("business_unit"))


def get_dealer_listings(src: Warehouse) -> DataFrame:
    """Return third-party listings excluding the test dealer's; null dealer names are kept."""
    return get_third_party_listings(src).filter(~_is_test_dealer())


def prefilter_dealer_stock(df: DataFrame, src: Warehouse) -> DataFrame:
    """Prefilter to dealer stock without a shuffle, allowing a few false positives.

    Aggregate the result, then drop those with ``filter_dealer_stock`` or another join on listings.
    """
    return prefilter_by_keys(df, get_dealer_listings(src), "stock_id")


def filter_dealer_stock(df: DataFrame, src: Warehouse) -> DataFrame:
    """Filter to rows whose ``stock_id`` has been listed by a non-test dealer."""
    return semi_join(df, get_dealer_listings(src), "stock_id")


def is_active_dealer_listing() -> Column:
    """Check whether a third-party listing is currently on sale and not the test dealer's."""
    return col("published") & rules.has_on_sale_status() & ~_is_test_dealer()


def get_third_party_vins(src: Warehouse) -> DataFrame:
    """Return the non-empty ``vin`` of every third-party listing, including duplicates."""
    return extract_listing_vins(get_third_party_listings(src))


def extract_listing_vins(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the ``vin`` from the JSON details, dropping listings with no VIN."""
    vins = listings.select(
        *extra_cols, extract_json_text("details", "vin").alias("vin")
    )
    return with_optimizer_barrier(vins, "vin").filter(col("vin") != "")


def stock_dealers(src: Warehouse) -> DataFrame:
    """Return the latest listing per dealer stock id, preferring listings with a dealer name."""
    listings = get_dealer_listings(src).filter(isnotnull("stock_id"))
    listing_details = listings.select(
        "stock_id",
        "dealer_name",
        "zone_name",
        extract_json_text("details", "vin").alias("vin"),
        *RECENCY_ORDER
    )
    count_aggs = [
        count("*").alias("listing_count"),
        count_distinct("dealer_name").alias("dealer_count"),
    ]
    return get_max_row_per_key(
        listing_details, ["stock_id"], by=[_dealer_attribution_order()], also=count_aggs
    ).select(
        "stock_id",
        "listing_id",
        "dealer_name",
        "zone_name",
        "vin",
        "listing_count",
        "dealer_count",
    )


def get_dealer_names(src: Warehouse) -> DataFrame:
    """Return only ``stock_id`` and ``dealer_name``, as a cheaper alternative to ``stock_dealers``."""
    listings = get_dealer_listings(src).filter(isnotnull("stock_id"))
    return listings.groupBy("stock_id").agg(
        max_by("dealer_name", _dealer_attribution_order()).alias("dealer_name")
    )


def get_dealer_labels(src: Warehouse, default_label: str = "unknown") -> DataFrame:
    """Return the ``dealer`` reporting label per dealer stock id, falling back to ``default_label``."""
    label = coalesce("dealer_name", lit(default_label))
    return get_dealer_names(src).select("stock_id", label.alias("dealer"))


def get_dealer_lots(src: Warehouse) -> DataFrame:
    """Return the lot of each stock in ``stock_dealers`` and whether any listing is ``on_sale``."""
    listings = get_dealer_listings(src).filter(isnotnull("stock_id"))
    stock_lots = listings.groupBy("stock_id").agg(
        max_by(
            struct("dealer_name", "zone_name", "dealer_region"),
            _dealer_attribution_order(),
        ).alias("lot"),
        bool_or(is_true(is_active_dealer_listing())).alias("on_sale"),
    )
    return stock_lots.select("stock_id", "lot.*", "on_sale")


def with_channel(df: DataFrame, src: Warehouse) -> DataFrame:
    """Filter to dealer stock and add the dealer's ``channel``."""
    channels = get_dealer_names(src).select(
        "stock_id", rules.dealer_channel("dealer_name").alias("channel")
    )
    return join_matches(df, channels, "stock_id")


def _dealer_attribution_order() -> Column:
    """Return the attribution sort key, which is highest for the latest listing with a dealer name."""
    return struct(isnotnull("dealer_name"), *RECENCY_ORDER)


def _is_test_dealer() -> Column:
    return lower("dealer_name").eqNullSafe(rules.TEST_DEALER)
