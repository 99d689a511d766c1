"""List price history for each stock, across all of its listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_date,
)

from forecourt.functions.json_fields import extract_json_amount
from forecourt.functions.numbers import percent_change
from forecourt.operators.barrier import with_optimizer_barrier
from forecourt.operators.lookup import anti_join, semi_join
from forecourt.operators.reshape import explode_with_position, union_by_name
from forecourt.operators.running import (
    running_count,
    running_first,
    running_last,
    with_running_aggregates,
)
from forecourt.operators.screen import prefilter_by_keys
from forecourt.plans.marketplace.bookings import get_marketplace_reservations
from forecourt.plans.marketplace.listings import get_listings_on_sale
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse


def get_reserved_stocks(src: Warehouse) -> DataFrame:
    """Return the ``stock_id`` of every car that was booked and is no longer on sale."""
    booked_stocks = get_marketplace_reservations(src).select("stock_id").distinct()
    return anti_join(booked_stocks, get_listings_on_sale(src), "stock_id")


def build_price_log(src: Warehouse, stocks: DataFrame) -> DataFrame:
    """Return offers with a parseable price for ``stocks``, numbered chronologically per stock."""
    listings = semi_join(src["listings"], stocks, "stock_id")
    numbered_offers = with_running_aggregates(
        _get_priced_offers(listings).withColumn("undated", isnull("priced_at")),
        keys=["stock_id"],
        order=["undated", "priced_at", "listing_id", "offer_no"],
        step_no=running_count(),
    )
    return numbered_offers.select(
        "stock_id",
        "listing_id",
        "offer_no",
        col("step_no").cast("int").alias("step_no"),
        "price",
        to_date("priced_at").alias("changed_on"),
    )


def get_daily_closing_prices(src: Warehouse, stocks: DataFrame) -> DataFrame:
    """Return the last ``price`` for each ``stock_id`` in ``stocks`` on each ``day`` with offers."""
    offers = _get_priced_offers(prefilter_by_keys(src["listings"], stocks, "stock_id"))
    daily_prices = (
        offers.filter(isnotnull("priced_at"))
        .groupBy("stock_id", to_date("priced_at").alias("day"))
        .agg(
            max_by("price", struct("priced_at", "listing_id", "offer_no")).alias(
                "price"
            )
        )
    )
    return semi_join(daily_prices, stocks, "stock_id")


def get_price_at_booking(src: Warehouse) -> DataFrame:
    """Return the list price as of each marketplace reservation and its change from the first price.

    The as-of join unions offers and reservations into one timeline per stock and scans it once,
    which avoids joining each reservation to all of the stock's offers.
    """
    reservations = materialize(
        get_marketplace_reservations(src).select(
            "stock_id", "reservation_id", "created_at"
        )
    )
    # Prefilter instead of joining to avoid shuffling the offer arrays. The few false positives
    # have no reservation, so they never appear in the output.
    listings = prefilter_by_keys(src["listings"], reservations, "stock_id")
    offers = _get_priced_offers(listings).filter(isnotnull("priced_at"))
    timeline = union_by_name(offers, reservations).withColumn(
        "moment", coalesce("priced_at", "created_at")
    )
    # Offers have a null reservation_id, so they sort before reservations with the same timestamp.
    running_prices = with_running_aggregates(
        timeline.drop("created_at"),
        keys=["stock_id"],
        order=["moment", "reservation_id", "listing_id", "offer_no"],
        offer_count=running_count(isnotnull("price")),
        first_price=running_first(col("price")),
        list_price=running_last(col("price")),
        last_priced_at=running_last(col("priced_at")),
    )
    return running_prices.filter(isnotnull("reservation_id")).select(
        "reservation_id",
        "stock_id",
        "offer_count",
        "first_price",
        "list_price",
        col("last_priced_at").alias("priced_at"),
        percent_change("first_price", "list_price").alias("change_pct"),
    )


def _get_priced_offers(listings: DataFrame) -> DataFrame:
    offers = explode_with_position(
        listings.filter(isnotnull("stock_id")),
        "offers",
        number="offer_no",
        item="offer",
        keep=["stock_id", "listing_id"],
    )
    parsed_offers = offers.select(
        "stock_id",
        "listing_id",
        "offer_no",
        extract_json_amount("offer.details", "amount").alias("price"),
        col("offer.updated_at").alias("priced_at"),
    )
    return with_optimizer_barrier(parsed_offers).filter(isnotnull("price"))
