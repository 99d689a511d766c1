"""Marketplace income: service fees from dealers and cancellation fees from clients."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.json_fields import extract_json_amount
from forecourt.functions.logic import decode
from forecourt.functions.numbers import MONEY, total
from forecourt.operators.lookup import flag_matches, lookup
from forecourt.operators.reshape import union_by_name
from forecourt.operators.running import running_count, with_running_aggregates
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.operators.totals import aggregate_with_total
from forecourt.plans.marketplace.classification import filter_core_bookings
from forecourt.plans.marketplace.guide import (
    MileageNorm,
    adjust_for_mileage,
    with_guide_prices,
)
from forecourt.sources.warehouse import Warehouse

# Fleet dealer fee as a percentage of the price, keyed by each tier's minimum price index (price
# relative to the mileage-adjusted guide purchase price). MIN_FEE_PCT applies below the last tier.
FEE_TIERS = {106: 7, 103: 6, 100: 5, 96: 4, 93: 3, 90: Decimal("2.5")}
MIN_FEE_PCT = 2

CANCELLATION_FEE = 3500


def dealer_fees(
    bookings: DataFrame, leads: DataFrame, src: Warehouse, mileage_norm: MileageNorm
) -> DataFrame:
    """Compute the service fee for each core delivery and the ``basis`` for charging or waiving it.

    The fee is waived for returned cars and for cars that generate financing income instead,
    identified by their payment method or by a signed contract for their VIN in ``leads``.
    """
    listings = src["listings"].select(
        "listing_id",
        "sku",
        "dealer_fee",
        extract_json_amount("details", "km").alias("km"),
    )
    contracts = leads.filter(isnotnull("signed_on") & (col("vin") != ""))
    deliveries = lookup(
        filter_core_bookings(bookings).filter(isnotnull("delivered_on")),
        listings,
        "listing_id",
    )
    deliveries = flag_matches(
        with_guide_prices(deliveries, src), contracts, "vin", flag="signed"
    )
    basis = (
        when(isnotnull("returned_on"), "returned")
        .when(col("payment") == "financed", "financed")
        .when(col("signed"), "contract")
        .when(col("channel") == "fleet", "tiered")
        .when(isnotnull("dealer_fee"), "flat")
        .otherwise("no_agreement")
    )
    deliveries_with_rates = (
        deliveries.withColumns({"basis": basis, "km_factor": mileage_norm.km_factor()})
        .withColumn("car_value", adjust_for_mileage("guide_buy_price"))
        .withColumn("fee_pct", when(col("basis") == "tiered", _tier_pct()))
    )
    fee_by_basis = {
        "flat": col("dealer_fee"),
        "tiered": col("price") * col("fee_pct") / 100,
    }
    return deliveries_with_rates.select(
        "reservation_id",
        "dealer",
        "delivered_on",
        "basis",
        col("fee_pct").cast("double").alias("fee_pct"),
        decode("basis", fee_by_basis, otherwise=0).cast(MONEY).alias("fee"),
    )


def cancellation_fee_chains(bookings: DataFrame, *extra_cols: str) -> DataFrame:
    """Resolve the rebooking chain and the fee income for each cancelled core booking.

    The fee carries over from booking to booking, so it is marketplace income only if the chain
    ends in a core delivery or a final cancellation. A client's bookings are grouped into chains by
    the running count of earlier non-cancelled bookings (gaps and islands), which handles chains of
    any length without iteration. ``extra_cols`` are passed through to the output.
    """
    is_delivered = isnotnull("delivered_on")
    state = (
        when(is_delivered & (col("bucket") == "core"), "core_delivery")
        .when(is_delivered, "other_delivery")
        .when(isnotnull("cancelled_on"), "cancelled")
        .otherwise("open")
    )
    client_bookings = bookings.filter(col("email") != "").select(
        "email",
        "booked_on",
        "reservation_id",
        "bucket",
        state.alias("state"),
        *extra_cols,
    )
    ends_chain = col("state") != "cancelled"
    numbered = with_running_aggregates(
        client_bookings,
        keys=["email"],
        order=["booked_on", "reservation_id"],
        place=running_count(),
        chains_ended=running_count(ends_chain),
    ).withColumn("chain", col("chains_ended") - ends_chain.cast("int"))

    chain_bookings = numbered.select(
        "email",
        "chain",
        col("place").alias("last_place"),
        col("reservation_id").alias("last_reservation_id"),
        col("state").alias("ending"),
    )
    chain_ends = get_max_row_per_key(
        chain_bookings, ["email", "chain"], by=["last_place"]
    )
    is_fee_retained = col("ending").isin("cancelled", "core_delivery")
    return lookup(
        filter_core_bookings(numbered).filter(~ends_chain), chain_ends, "email", "chain"
    ).select(
        "reservation_id",
        "email",
        "last_reservation_id",
        (col("last_place") - col("place")).cast("int").alias("links"),
        "ending",
        when(is_fee_retained, CANCELLATION_FEE)
        .otherwise(0)
        .cast(MONEY)
        .alias("income"),
        *extra_cols,
    )


def monthly_income(bookings: DataFrame, service_fees: DataFrame) -> DataFrame:
    """Aggregate income by month and dealer, with a total row for each month.

    ``service_fees`` is the output of ``dealer_fees`` for ``bookings``. Service fees are
    attributed to the delivery month and retained cancellation fees to the cancellation month.
    ``unpriced`` counts deliveries excluded from the sums because a fee input is missing.
    """
    retained_fees = cancellation_fee_chains(bookings, "dealer", "cancelled_on").filter(
        col("income") > 0
    )
    earned_on = coalesce("delivered_on", "cancelled_on")
    return aggregate_with_total(
        union_by_name(service_fees, retained_fees).withColumn(
            "month_start", truncate_to_month(earned_on)
        ),
        "dealer",
        count("basis").alias("delivered"),
        count_if(col("basis").isin("flat", "tiered")).alias("billable"),
        (count("basis") - count("fee")).alias("unpriced"),
        total("fee").alias("service_fees"),
        total("income").alias("cancellation_fees"),
        (total("fee") + total("income")).alias("income"),
        within=["month_start"],
    )


def _tier_pct() -> Column:
    """Return the tier's fee percentage for ``100 * price / car_value``, avoiding inexact division."""
    scaled_price = col("price") * 100
    car_value = col("car_value")
    signed_price = when(car_value > 0, scaled_price).when(car_value < 0, -scaled_price)
    tier_expr = when(signed_price.isNull(), None)
    for min_index, fee_pct in FEE_TIERS.items():
        tier_expr = tier_expr.when(
            signed_price >= F.abs(car_value) * min_index, fee_pct
        )
    return tier_expr.otherwise(MIN_FEE_PCT).cast("decimal(4,2)")
