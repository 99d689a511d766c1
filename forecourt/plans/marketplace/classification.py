"""Classify bookings by category and attribute them to a dealer, channel and region."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    substr,
    when,
)

from forecourt.functions.logic import any_row_has, is_true, fill_unknown
from forecourt.functions.text import normalize_email, normalize_vin
from forecourt.operators.lookup import flag_matches, join_matches, lookup
from forecourt.operators.reshape import union_by_name
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.dealers import (
    RECENCY_ORDER,
    extract_listing_vins,
    get_third_party_listings,
)
from forecourt.plans.marketplace.origin import get_flag_source_rows, fleet_group
from forecourt.sources.warehouse import Warehouse

# Core categories are the marketplace's own business; affiliated ones are sales it only facilitated.
CORE_CATEGORIES = ("dealer", "buyback", "buyback_b2b")
AFFILIATED_CATEGORIES = ("resale", "resale_b2b", "dealer_b2b")

# Fallback dealer for bookings whose car has no dealer name and no fleet origin.
UNCLASSIFIED_DEALER = "unclassified"

# The fleet dealer names its lots after their region; head office hubs are in the central region.
FLEET_ZONE_PREFIX = "Outlet - "
HEAD_OFFICE_HUB_PREFIX = "hq"
HEAD_OFFICE_REGION = "Centro"

_DEALER_COLUMNS = ("dealer_name", "dealer_region", "zone_name")


def is_dealer_car() -> Column:
    """Check whether a vehicle record is dealer stock with a non-empty VIN to match on."""
    return rules.is_third_party("vehicle_type") & (col("vin") != "")


def get_prior_client_pairs(src: Warehouse) -> DataFrame:
    """The distinct pairs of car and client that ever had a reservation as dealer stock."""
    vin = normalize_vin("vin").alias("vin")
    cars = src["vehicles"].filter(is_dealer_car()).select("vehicle_id", vin)
    reservations = (
        src["reservations"]
        .filter(rules.is_live_reservation() & (col("email") != ""))
        .select("vehicle_id", normalize_email("email").alias("email"))
    )
    return (
        join_matches(reservations, cars, "vehicle_id").select("vin", "email").distinct()
    )


def with_same_client(bookings: DataFrame, src: Warehouse) -> DataFrame:
    """Add ``same_client``: whether a booking's VIN and email are in ``get_prior_client_pairs``."""
    prior_pairs = get_prior_client_pairs(src).withColumnRenamed("vin", "clean_vin")
    keyed_bookings = bookings.withColumn("clean_vin", normalize_vin("vin"))
    return flag_matches(
        keyed_bookings, prior_pairs, "clean_vin", "email", flag="same_client"
    ).drop("clean_vin")


def with_origin(df: DataFrame, src: Warehouse, *flags: str) -> DataFrame:
    """Add the origin ``flags`` of a row's stock, ``vin_listed``, and the car's dealer ``listing``.

    The listing is matched by VIN, which is stable across stock id changes, falling back to stock id.
    Attributes are pre-aggregated so that only one join on stock id and one on VIN are needed.
    """
    listings = get_third_party_listings(src)
    listing_cols = (*RECENCY_ORDER, *_DEALER_COLUMNS)
    recency_key = when(isnotnull("dealer_name"), struct(*RECENCY_ORDER))
    latest_listing = max_by(struct("listing_id", *_DEALER_COLUMNS), recency_key)
    stock_lookup = (
        union_by_name(
            get_flag_source_rows(src, *flags),
            listings.select("stock_id", *listing_cols),
        )
        .groupBy("stock_id")
        .agg(*map(any_row_has, flags), latest_listing.alias("by_stock"))
    )
    vin_lookup = (
        extract_listing_vins(listings, *listing_cols)
        .groupBy("vin")
        .agg(latest_listing.alias("by_vin"))
    )
    df = lookup(df, stock_lookup, "stock_id")
    df = lookup(df, vin_lookup.withColumn("vin_listed", lit(True)), "vin")
    flag_cols = {flag: is_true(flag) for flag in (*flags, "vin_listed")}
    listing = coalesce("by_vin", "by_stock")
    return df.withColumns({**flag_cols, "listing": listing}).drop("by_vin", "by_stock")


def with_category(bookings: DataFrame) -> DataFrame:
    """Derive the classification columns from the origin flags and ``same_client``.

    Adds ``category``, ``bucket``, ``dealer_group`` and ``strict_universe``.

    A dealer's car that the marketplace purchased to sell to the same client who had reserved it
    is a buyback and remains marketplace business. If sold to another client, it is a resale.
    """
    bought, typed, vin_listed, b2b = map(col, ("bought", "typed", "vin_listed", "b2b"))
    base_category = (
        when(bought & col("same_client"), "buyback")
        .when(bought, "resale")
        .when(typed | vin_listed, "dealer")
    )
    category = concat(base_category, when(b2b, "_b2b").otherwise(""))
    bucket = when(category.isin(*CORE_CATEGORIES), "core").when(
        category.isin(*AFFILIATED_CATEGORIES), "affiliated"
    )
    has_known_origin = col("from_rental") | col("from_lease") | typed
    return bookings.withColumns(
        {
            "category": coalesce(category, lit("unclassified")),
            "bucket": bucket.otherwise("unclassified"),
            "dealer_group": fleet_group(otherwise="agencies"),
            "strict_universe": has_known_origin & (~b2b | vin_listed),
        }
    )


def with_dealer(categorized_bookings: DataFrame) -> DataFrame:
    """Replace ``listing`` with ``listing_id``, ``dealer``, ``channel``, ``hub_type`` and ``region``.

    If there is no listing, the dealer is inferred from the car's origin.
    """
    listing = col("listing")
    is_buyback = col("category").isin("buyback", "buyback_b2b")
    dealer = coalesce(
        listing.dealer_name,
        when(col("from_lease"), rules.LEASE_DEALER)
        .when(col("from_rental") | is_buyback, rules.FLEET_DEALER)
        .otherwise(UNCLASSIFIED_DEALER),
    )
    is_own_hub = lower("hub").contains("hub") | _is_at_head_office()
    return categorized_bookings.withColumns(
        {
            "listing_id": listing.listing_id,
            "dealer": dealer,
            "channel": rules.dealer_channel(dealer),
            "hub_type": when(is_own_hub, "own").otherwise("partner"),
            "region": dealer_region(dealer, listing.zone_name, listing.dealer_region),
        }
    ).drop("listing")


def dealer_region(dealer: Column, zone: Column, agency_region: Column) -> Column:
    """Return an agency's region; for the fleet dealer, use the lot's, falling back to the ``hub``'s."""
    is_fleet_dealer = dealer == rules.FLEET_DEALER
    return fill_unknown(
        when(is_fleet_dealer, _fleet_region(zone)).otherwise(agency_region)
    )


def zone_region(zone: Column) -> Column:
    """Parse the region from a fleet dealer lot name, or return null if it contains none."""
    parsed_region = substr(zone, lit(len(FLEET_ZONE_PREFIX) + 1))
    return when(
        zone.startswith(FLEET_ZONE_PREFIX) & (parsed_region != ""), parsed_region
    )


def filter_core_bookings(bookings: DataFrame) -> DataFrame:
    """Filter to core bookings: the marketplace's own business, on which its metrics are reported."""
    return bookings.filter(col("bucket") == "core")


def _is_at_head_office() -> Column:
    return lower("hub").startswith(HEAD_OFFICE_HUB_PREFIX)


def _fleet_region(zone: Column) -> Column:
    return coalesce(zone_region(zone), when(_is_at_head_office(), HEAD_OFFICE_REGION))
