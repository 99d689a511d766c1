"""Demand metrics for marketplace cars: sales opportunities, car interests and hub visits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from forecourt.functions.dates import days_in_month, truncate_to_month
from forecourt.functions.numbers import percent, ratio, total
from forecourt.functions.text import starts_with_any
from forecourt.operators.lookup import flag_matches, join_matches, semi_join, lookup
from forecourt.operators.reshape import (
    unpivot_event_dates,
    event_counts,
    explode_with_position,
)
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.period import ALL_DATES, DEFAULT_AS_OF, Period
from forecourt.plans.marketplace import rules
from forecourt.plans.marketplace.dealers import get_third_party_vins
from forecourt.plans.marketplace.inventory import (
    get_first_publication_dates,
    with_avg_published,
)
from forecourt.plans.marketplace.origin import build_stock_flags
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

DEMAND_HISTORY_MONTHS = 12

# CRM calendar values that identify a hub visit to view a car, and the statuses that are counted.
HUB_VISIT_RECORD_TYPE = "AppointmentInHUB"
CAR_VISIT_EVENT_PREFIX = "Cita Auto"
SCHEDULED = "Scheduled"
CONFIRMED = "ConfirmedAppointment"


def get_retail_opportunities(src: Warehouse) -> DataFrame:
    """Return sales opportunities, excluding B2B and internal ones."""
    return src["opportunities"].filter(
        rules.is_sales_opportunity()
        & rules.is_flag_unset("b2b")
        & ~rules.is_internal_email("email")
    )


def count_opportunities_per_stock_day(
    src: Warehouse, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct retail opportunities per dealer stock and creation date (12-month lookback)."""
    start_date = add_months(lit(as_of), -DEMAND_HISTORY_MONTHS)
    interests = (
        get_retail_opportunities(src)
        .filter(col("created_at") >= start_date)
        .select(
            "opportunity_id",
            to_date("created_at").alias("created_on"),
            explode("interests.vehicle_id").alias("vehicle_id"),
        )
    )
    dealer_cars = (
        src["vehicles"]
        .filter(rules.is_third_party("vehicle_type") & (col("stock_id") != ""))
        .select("vehicle_id", "stock_id")
    )
    return (
        join_matches(interests, dealer_cars, "vehicle_id")
        .groupBy("stock_id", "created_on")
        .agg(count_distinct("opportunity_id").alias("opportunity_count"))
    )


def opportunity_interests(src: Warehouse, created: Period = ALL_DATES) -> DataFrame:
    """Return one row per retail opportunity interest in a dealer or ex-rental car.

    Interests that predate the car's first publication are excluded, since they cannot have come
    from the marketplace.
    """
    return _get_opportunity_interests(
        get_retail_opportunities(src).filter(created.covers("created_at")), src
    )


def materialize_interests(src: Warehouse) -> DataFrame:
    """Materialize interest keys and creation dates for reuse across demand and visit metrics."""
    interests = opportunity_interests(src)
    return materialize(interests.select("opportunity_id", "stock_id", "created_on"))


def get_opportunity_origin_flags(src: Warehouse) -> DataFrame:
    """Return one row per opportunity and fleet or dealer car of interest, with origin flags."""
    flags = ("from_rental", "from_lease", "typed")
    cars = src["vehicles"].select("vehicle_id", "stock_id", "vin")
    cars = join_matches(cars, build_stock_flags(src, *flags), "stock_id")
    cars = flag_matches(cars, get_third_party_vins(src), "vin", flag="vin_listed")
    interests = src["opportunities"].select(
        "opportunity_id",
        rules.is_flag_set("b2b").alias("b2b"),
        explode(array_distinct("interests.vehicle_id")).alias("vehicle_id"),
    )
    return join_matches(interests, cars, "vehicle_id").select(
        "opportunity_id", "vehicle_id", "stock_id", *flags, "vin_listed", "b2b"
    )


def hub_appointments(
    src: Warehouse, created: Period = ALL_DATES, interests: DataFrame | None = None
) -> DataFrame:
    """Return the latest hub visit per opportunity and stock of interest, preferring confirmed ones.

    Visits are deduplicated over all dates before filtering by ``created``, so results are additive
    across adjacent periods. Callers that have already materialized ``opportunity_interests`` for
    all dates can pass the result as ``interests``.
    """
    opportunities = get_retail_opportunities(src).filter(
        array_size("appointments.status") > 0
    )
    if interests is None:
        interests = _get_opportunity_interests(opportunities, src)
    appointments = explode_with_position(
        opportunities,
        "appointments",
        number="appointment_no",
        item="appointment",
        keep=["opportunity_id"],
    )
    visits = (
        appointments.select("opportunity_id", "appointment_no", "appointment.*")
        .filter(
            rules.is_flag_unset("is_deleted")
            & (col("record_type") == HUB_VISIT_RECORD_TYPE)
            & starts_with_any("event_type", [CAR_VISIT_EVENT_PREFIX])
            & col("status").isin(SCHEDULED, CONFIRMED)
        )
        .drop("is_deleted", "record_type", "event_type")
    )
    keys = ["opportunity_id", "stock_id"]
    is_confirmed = col("status") == CONFIRMED
    deduplicated = get_max_row_per_key(
        visits,
        keys,
        by=[is_confirmed, "activity_at", "created_at", "event_id", "appointment_no"],
    )
    return semi_join(
        deduplicated.filter(created.covers("created_at")), interests, *keys
    ).select(
        *keys,
        "event_id",
        "status",
        "hub",
        to_date("created_at").alias("created_on"),
        to_date("activity_at").alias("activity_on"),
    )


def compute_opportunity_kpis(interests: DataFrame) -> DataFrame:
    """Compute monthly counts of car interests and opportunities, and opportunities per day."""
    # Wrap stock_id in a struct so that null counts as one distinct value instead of being skipped.
    per_opportunity = interests.groupBy(
        truncate_to_month("created_on").alias("month_start"), "opportunity_id"
    ).agg(count_distinct(struct("stock_id")).alias("cars"))
    monthly_counts = per_opportunity.groupBy("month_start").agg(
        F.sum("cars").alias("interest_count"), count("*").alias("opportunity_count")
    )
    opportunities_per_day = ratio("opportunity_count", days_in_month("month_start"))
    return monthly_counts.withColumn("opportunities_per_day", opportunities_per_day)


def appointment_kpis(appointments: DataFrame, avg_inventory: DataFrame) -> DataFrame:
    """Count monthly hub visits by creation and scheduled date, with rates per published car."""
    event_date_cols = {"created": "created_on", "scheduled": "activity_on"}
    visits = unpivot_event_dates(
        appointments, event_date_cols, keep=["stock_id", "opportunity_id"]
    )
    # Grouping sets count monthly visits per car and per opportunity in a single pass.
    visit_counts = (
        visits.withColumn("month_start", truncate_to_month("day"))
        .groupingSets(
            [["month_start", "stock_id"], ["month_start", "opportunity_id"]],
            "month_start",
            "stock_id",
            "opportunity_id",
        )
        .agg(
            (grouping("stock_id") == 0).alias("per_car"), *event_counts(event_date_cols)
        )
    )
    is_car_level = col("per_car")
    scheduled_count = col("scheduled")
    monthly_counts = visit_counts.groupBy("month_start").agg(
        *(
            total(when(is_car_level, col(event))).alias(event)
            for event in event_date_cols
        ),
        count_if(is_car_level & (scheduled_count > 0)).alias("cars"),
        count_if(~is_car_level & (scheduled_count > 1)).alias(
            "multi_visit_opportunities"
        ),
    )
    visits_per_car_day = ratio("scheduled", "avg_published") / days_in_month(
        "month_start"
    )
    return with_avg_published(monthly_counts, avg_inventory).select(
        *monthly_counts.columns,
        percent("cars", "avg_published").alias("cars_pct"),
        visits_per_car_day.alias("visits_per_car_day"),
    )


def _get_opportunity_interests(opportunities: DataFrame, src: Warehouse) -> DataFrame:
    interests = explode_with_position(
        opportunities,
        "interests",
        number="interest_no",
        item="interest",
        keep=["opportunity_id", "created_at", "stage", "email"],
    )
    interests = interests.filter(col("interest.ext_id") != "").select(
        "*", "interest.vehicle_id", to_date("interest.created_at").alias("interest_on")
    )
    first_published_on = col("first_published_on")
    return (
        join_matches(interests, _get_marketplace_cars(src), "vehicle_id")
        .filter(
            first_published_on.isNull() | (col("interest_on") >= first_published_on)
        )
        .select(
            "opportunity_id",
            "interest_no",
            "stock_id",
            to_date("created_at").alias("created_on"),
            "interest_on",
            "first_published_on",
            "stage",
            "email",
        )
    )


def _get_marketplace_cars(src: Warehouse) -> DataFrame:
    """Return dealer and ex-rental vehicles with their first publication date."""
    rentals = build_stock_flags(src, "from_rental").select(
        col("stock_id").alias("trimmed_id")
    )
    vehicles = src["vehicles"].withColumn("trimmed_id", trim("stock_id"))
    cars = (
        flag_matches(vehicles, rentals, "trimmed_id", flag="from_rental")
        .filter(rules.is_third_party("vehicle_type") | col("from_rental"))
        .select("vehicle_id", "stock_id")
    )
    return lookup(cars, get_first_publication_dates(src), "stock_id")
