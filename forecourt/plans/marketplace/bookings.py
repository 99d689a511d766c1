"""Transform raw reservations into one booking per client and car."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from forecourt.functions.dates import to_local_date
from forecourt.functions.logic import ColumnOrName, any_row_has, decode, is_true
from forecourt.functions.text import normalize_email, normalize_vin
from forecourt.operators.lookup import lookup
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.period import Period
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.classification import (
    filter_core_bookings,
    is_dealer_car,
    with_category,
    with_dealer,
    with_origin,
    with_same_client,
)
from forecourt.plans.marketplace.origin import PURCHASE_FLAGS
from forecourt.plans.marketplace.outcomes import get_opportunity_outcomes
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

LAUNCH_DATE = date(2025, 7, 1)
DEALER_STOCK_PREFIX = "100"
PAYMENT_CODES = {"141": "cash", "143": "financed"}

# Sort key for deduplicating a client's booking attempts for one car; the highest is kept.
# ``won`` comes first so that a later lost booking never replaces a won one.
ATTEMPT_PRIORITY = ("won", "booked_on", "reservation_id")

_MASTER_COLUMNS = (
    "reservation_id",
    "opportunity_id",
    "stock_id",
    "email",
    "vin",
    "booked_on",
    "price",
    "b2b",
    "payment",
    "won",
    "delivered_on",
    "hub",
    "cancelled_on",
    "returned_on",
    "typed",
    "vin_listed",
    *PURCHASE_FLAGS,
)
_EVENT_DATES = (
    "first_booked_on",
    "delivered_on",
    "cancelled_on",
    "returned_on",
    "ended_on",
)
_MODEL_COLUMNS = ("make", "model", "model_year")
_DETAIL_COLUMNS = (
    "reservation_id",
    "opportunity_id",
    "stock_id",
    "vin",
    "booked_on",
    "price",
    "origin",
    *_MODEL_COLUMNS,
    "vehicle_type",
    "stage",
    "close_date",
    "payment_code",
    "delivery_source",
)
_CLIENT_CAR_KEY = ("email", "vin")


def filter_client_reservations(reservations: DataFrame) -> DataFrame:
    """Return live reservations from external clients, with ``email`` normalized."""
    client_reservations = reservations.filter(
        rules.is_live_reservation() & ~rules.is_internal_email("email")
    )
    return client_reservations.withColumn("email", normalize_email("email"))


def get_marketplace_reservations(src: Warehouse, *origin_flags: str) -> DataFrame:
    """Return client reservations since launch for current or former dealer stock.

    Keeps the reservation columns and adds ``vin``, ``booked_on``, ``typed``, ``vin_listed``, the
    car's ``listing`` and any additional ``origin_flags`` for its stock.
    """
    return _get_live_reservations(src, *origin_flags).filter("of_marketplace")


def get_reservation_outcomes(src: Warehouse, *origin_flags: str) -> DataFrame:
    """Add the opportunity's outcome, ``payment`` and ``b2b`` to ``get_marketplace_reservations``."""
    return _with_outcomes(get_marketplace_reservations(src, *origin_flags), src)


def booking_master(src: Warehouse) -> DataFrame:
    """Return one row per marketplace reservation, with its car, outcome and origin flags."""
    return get_reservation_outcomes(src, *PURCHASE_FLAGS).select(*_MASTER_COLUMNS)


def build_enriched_bookings(src: Warehouse) -> DataFrame:
    """Return ``booking_master`` enriched with the car model, booking origin and sales stage."""
    detail_cols = *_MODEL_COLUMNS, "origin", "stage"
    return get_reservation_outcomes(src, *PURCHASE_FLAGS).select(
        *_MASTER_COLUMNS, *detail_cols
    )


def build_reservation_details(src: Warehouse) -> DataFrame:
    """Return each marketplace reservation with its details, category and deduplicated booking id.

    The sources are joined once. Values that depend on other attempts are aggregated per client-car
    pair and joined back, so a skewed pair with many attempts is never sorted in a single task.
    """
    classification_cols = (
        "email",
        "won",
        "hub",
        "b2b",
        "typed",
        "vin_listed",
        *PURCHASE_FLAGS,
        "listing",
    )
    attempts = materialize(
        _get_booking_attempts(src).select(
            *_DETAIL_COLUMNS, *classification_cols, "of_marketplace", "proves_pair"
        )
    )
    # A struct key makes the join null-safe for email and VIN.
    join_key = struct(*_CLIENT_CAR_KEY).alias("pair")
    client_car_pairs = _aggregate_by_client_and_car(
        attempts, _top_attempt_value("reservation_id").alias("counted_as")
    )
    bookings = lookup(
        attempts.filter("of_marketplace").select("*", join_key),
        client_car_pairs.select(join_key, "counted_as", "same_client"),
        "pair",
    )
    is_counted = (col("counted_as") == col("reservation_id")).alias("is_counted")
    return with_dealer(with_category(bookings)).select(
        *_DETAIL_COLUMNS, "category", "dealer", "counted_as", is_counted
    )


def get_categorized_bookings(src: Warehouse) -> DataFrame:
    """Return ``booking_master`` with each booking's category and ``listing``."""
    bookings = get_reservation_outcomes(src, *PURCHASE_FLAGS).select(
        *_MASTER_COLUMNS, "listing"
    )
    return with_category(with_same_client(bookings, src))


def get_booking_categories(src: Warehouse) -> DataFrame:
    """Return the category of every marketplace reservation."""
    return get_categorized_bookings(src).select(
        "reservation_id",
        "same_client",
        "category",
        "bucket",
        "dealer_group",
        "strict_universe",
    )


def get_booking_dealers(src: Warehouse) -> DataFrame:
    """Return the dealer, channel, hub type and region of every marketplace reservation."""
    return with_dealer(get_categorized_bookings(src)).select(
        "reservation_id", "listing_id", "dealer", "channel", "hub_type", "region"
    )


def deduplicate_by_client_and_car(bookings: DataFrame) -> DataFrame:
    """Keep the top-priority booking per email and VIN, adding ``attempts`` and ``first_booked_on``.

    The CRM cancels and recreates a reservation whenever it changes. Dropping the other
    attempts keeps those system-generated cancellations out of the metrics.
    """
    attempt_aggs = [
        count("*").alias("attempts"),
        F.min("booked_on").alias("first_booked_on"),
    ]
    return get_max_row_per_key(
        bookings, ["email", "vin"], by=ATTEMPT_PRIORITY, also=attempt_aggs
    )


def with_manual_returns(bookings: DataFrame, manual_returns: DataFrame) -> DataFrame:
    """Override ``returned_on`` with manually recorded returns, joined on stock id and email.

    If a stock id and email have multiple returns, the latest date is used.
    """
    latest_returns = manual_returns.groupBy("stock_id", "email").agg(
        F.max("returned_on").alias("recorded_on")
    )
    return (
        lookup(bookings, latest_returns, "stock_id", "email")
        .withColumn("returned_on", coalesce("recorded_on", "returned_on"))
        .drop("recorded_on")
    )


def unique_bookings(src: Warehouse) -> DataFrame:
    """Return one classified booking per client and car, with its dealer and final outcome."""
    bookings = with_dealer(with_category(_get_deduplicated_bookings(src)))
    ended_on = coalesce("cancelled_on", "returned_on")
    return with_manual_returns(bookings, src.manual_returns).select(
        "reservation_id",
        "email",
        "vin",
        "stock_id",
        "attempts",
        "first_booked_on",
        "booked_on",
        "price",
        "payment",
        "category",
        "bucket",
        "dealer_group",
        "listing_id",
        "dealer",
        "channel",
        "hub_type",
        "region",
        "delivered_on",
        "cancelled_on",
        "returned_on",
        ended_on.alias("ended_on"),
        (isnull("delivered_on") & ended_on.isNull()).alias("active"),
    )


def mask_dates_outside_period(bookings: DataFrame, period: Period) -> DataFrame:
    """Set booking event dates outside ``period`` to null.

    A January booking delivered in February therefore counts as a delivery in February only.
    """
    return period.mask(
        bookings,
        *(col_name for col_name in _EVENT_DATES if col_name in bookings.columns),
    )


def get_effective_bookings(bookings: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by client and stock, flagging a client's latest booking per VIN as ``effective``.

    A car is rebooked when its stock id changes, so the cancellation under the old id is not a
    real cancellation. ``extra_cols`` are passed through to the output. This transformation is
    idempotent.
    """
    attempts = bookings.select(
        "email",
        "stock_id",
        "vin",
        "delivered_on",
        "cancelled_on",
        *ATTEMPT_PRIORITY,
        *extra_cols,
    )
    deduplicated = materialize(
        get_max_row_per_key(attempts, ["email", "stock_id"], by=ATTEMPT_PRIORITY)
    )
    date_ranges = deduplicated.groupBy("email", "vin").agg(
        F.min("booked_on").alias("first_booked_on"),
        F.max("booked_on").alias("last_booked_on"),
    )
    is_effective = is_true(col("booked_on") == col("last_booked_on"))
    return lookup(deduplicated, date_ranges, "email", "vin").select(
        "reservation_id",
        "email",
        "stock_id",
        "vin",
        "booked_on",
        "won",
        is_effective.alias("effective"),
        "first_booked_on",
        "delivered_on",
        "cancelled_on",
        (is_effective & isnotnull("cancelled_on")).alias("real_cancellation"),
        *extra_cols,
    )


def get_effective_core_bookings(src: Warehouse) -> DataFrame:
    """Return the core rows of ``get_effective_bookings`` with return dates, including manual ones."""
    deduplicated = get_effective_bookings(
        get_categorized_bookings(src), "bucket", "returned_on"
    )
    return with_manual_returns(filter_core_bookings(deduplicated), src.manual_returns)


def _get_deduplicated_bookings(src: Warehouse) -> DataFrame:
    """Deduplicate marketplace reservations like ``deduplicate_by_client_and_car``; add ``same_client``."""
    is_marketplace = col("of_marketplace")
    booking_struct = struct(
        *(col_name for col_name in _MASTER_COLUMNS if col_name not in _CLIENT_CAR_KEY)
    )
    client_car_pairs = _aggregate_by_client_and_car(
        _get_booking_attempts(src),
        _top_attempt_value(booking_struct).alias("booking"),
        # Aggregated separately so the listing columns can be pruned when no dealer is needed.
        _top_attempt_value("listing").alias("listing"),
        count_if(is_marketplace).alias("attempts"),
        F.min(when(is_marketplace, col("booked_on"))).alias("first_booked_on"),
    )
    return client_car_pairs.select(
        *_CLIENT_CAR_KEY,
        "booking.*",
        "listing",
        "attempts",
        "first_booked_on",
        "same_client",
    ).filter(col("attempts") > 0)


def _get_booking_attempts(src: Warehouse) -> DataFrame:
    """Return reservations flagged ``of_marketplace``, with their outcomes.

    Reservations that only establish a prior client-car pair are included to avoid a second scan.
    """
    reservations = _get_live_reservations(src, *PURCHASE_FLAGS)
    return _with_outcomes(
        reservations.filter(col("of_marketplace") | col("proves_pair")), src
    )


def _aggregate_by_client_and_car(attempts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate ``_get_booking_attempts`` output per client and car, and add ``same_client``.

    Each window partition contains one row per raw variant of the normalized VIN.
    """
    client_car_pairs = attempts.groupBy(*_CLIENT_CAR_KEY).agg(
        *aggregates, any_row_has("proves_pair")
    )
    client_car_window = Window.partitionBy("email", normalize_vin("vin"))
    return client_car_pairs.withColumn(
        "same_client", bool_or("proves_pair").over(client_car_window)
    )


def _top_attempt_value(value: ColumnOrName) -> Column:
    return max_by(value, struct("of_marketplace", *ATTEMPT_PRIORITY))


def _get_live_reservations(src: Warehouse, *origin_flags: str) -> DataFrame:
    """Return all live reservations with car details, ``of_marketplace`` and ``proves_pair``."""
    dealer_car_flag = is_dealer_car().alias("dealer_car")
    cars = src["vehicles"].select(
        "vehicle_id", "vin", "vehicle_type", dealer_car_flag, *_MODEL_COLUMNS
    )
    reservations = lookup(
        src["reservations"].filter(rules.is_live_reservation()), cars, "vehicle_id"
    )
    is_external_since_launch = ~rules.is_internal_email("email") & (
        col("created_at") >= LAUNCH_DATE
    )
    is_dealer_stock = (
        col("typed")
        | col("vin_listed")
        | col("stock_id").startswith(DEALER_STOCK_PREFIX)
    )
    return with_origin(reservations, src, "typed", *origin_flags).withColumns(
        {
            "of_marketplace": is_external_since_launch & is_dealer_stock,
            "proves_pair": col("dealer_car") & (col("email") != ""),
            "email": normalize_email("email"),
            "booked_on": to_local_date("created_at"),
        }
    )


def _with_outcomes(reservations: DataFrame, src: Warehouse) -> DataFrame:
    outcomes = get_opportunity_outcomes(
        src["opportunities"],
        *map(col, ("stage", "close_date", "payment_code")),
        rules.is_flag_set("b2b").alias("b2b"),
        decode("payment_code", PAYMENT_CODES).alias("payment"),
    )
    joined = lookup(reservations, outcomes, "opportunity_id")
    return joined.withColumns({"b2b": is_true("b2b"), "won": is_true("won")})
