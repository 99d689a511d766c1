"""Sell-through: the share of closed bookings that ended in a delivery.

The event view counts each outcome in the month it occurred and suits monthly reporting. The
cohort view counts it in the month of the first booking and shows how well bookings convert.
Unless noted otherwise, the functions take the output of ``unique_bookings``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    last_day,
    lit,
    when,
)

from forecourt.functions.dates import truncate_to_month, calendar_months_between
from forecourt.functions.logic import ColumnOrName, fill_unknown
from forecourt.functions.numbers import mean_amount, percent, ratio
from forecourt.operators.reshape import count_by_month, explode_variants
from forecourt.operators.totals import aggregate_with_total
from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.marketplace.classification import filter_core_bookings

# Maps each booking outcome to its date column.
OUTCOMES = {
    "delivered": "delivered_on",
    "returned": "returned_on",
    "cancelled": "cancelled_on",
}
BOOKINGS_AND_OUTCOMES = {"bookings": "first_booked_on", **OUTCOMES}

BREAKDOWN_DIMENSIONS = (
    "category",
    "dealer",
    "channel",
    "hub_type",
    "payment",
    "region",
)
COHORT_DIMENSIONS = ("category", "dealer", "hub_type", "payment")
DASHBOARD_SECTIONS = ("monthly", "affiliated", "by_category", "by_dealer")

# Number of days after month end until a cohort's rates stabilize.
COHORT_MATURITY_DAYS = 60


def net_delivered() -> Column:
    """Subtract the ``returned`` count from the ``delivered`` count."""
    return (col("delivered") - col("returned")).alias("net_delivered")


def gross_rate() -> Column:
    """Return deliveries as a percentage of deliveries plus cancellations, to one decimal."""
    return _percent_of_closed("delivered").alias("gross_rate")


def net_rate() -> Column:
    """Return net deliveries as a percentage of deliveries plus cancellations, to one decimal."""
    return _percent_of_closed(net_delivered()).alias("net_rate")


def compute_by_event(bookings: DataFrame) -> DataFrame:
    """Aggregate core booking outcomes by the month in which they occurred."""
    monthly_counts = count_by_month(
        filter_core_bookings(bookings), {**OUTCOMES, "ended": "ended_on"}
    )
    return monthly_counts.select(
        "month_start", *OUTCOMES, net_delivered(), "ended", gross_rate(), net_rate()
    )


def compute_by_channel(bookings: DataFrame) -> DataFrame:
    """Compute event counts and rates of core bookings per channel, plus a total row."""
    counts = (
        count(date_col).alias(event)
        for event, date_col in BOOKINGS_AND_OUTCOMES.items()
    )
    channel_counts = aggregate_with_total(
        filter_core_bookings(bookings), "channel", *counts
    )
    return channel_counts.select("*", net_delivered(), gross_rate(), net_rate())


def compute_by_effective_event(effective_bookings: DataFrame) -> DataFrame:
    """Compute the event view from ``get_effective_bookings`` rows that include ``returned_on``.

    All deliveries count, but only real cancellations do. A cancellation is ``technical`` if the
    client later rebooked the same car, and ``unidentified`` if a null email or VIN prevents that
    check.
    """
    is_real = col("real_cancellation")
    is_identified = isnotnull("email") & isnotnull("vin")
    event_dates = {
        **OUTCOMES,
        "cancelled": when(is_real, col("cancelled_on")),
        "technical": when(is_identified & ~is_real, col("cancelled_on")),
        "unidentified": when(~is_identified, col("cancelled_on")),
    }
    return count_by_month(effective_bookings, event_dates).select(
        "*", net_delivered(), gross_rate(), net_rate()
    )


def compute_by_cohort(
    bookings: DataFrame, as_of: date = DEFAULT_AS_OF, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate core booking outcomes by first booking month, regardless of when they occurred."""
    cohorts = (
        filter_core_bookings(bookings)
        .groupBy(*by, truncate_to_month("first_booked_on").alias("month_start"))
        .agg(
            count("*").alias("bookings"),
            *(count(date_col).alias(outcome) for outcome, date_col in OUTCOMES.items()),
            count("ended_on").alias("ended"),
            count_if("active").alias("still_active"),
        )
    )
    age_days = datediff(lit(as_of), last_day("month_start"))
    return cohorts.select(
        "*",
        net_delivered(),
        gross_rate(),
        net_rate(),
        ratio("ended", "bookings").alias("cancel_share"),
        ratio("returned", "bookings").alias("return_share"),
        (age_days >= COHORT_MATURITY_DAYS).alias("mature"),
    )


def build_event_breakdown(bookings: DataFrame) -> DataFrame:
    """Build the event view for every value of each breakdown dimension in a single pass."""
    exploded = _explode_dimensions(filter_core_bookings(bookings), BREAKDOWN_DIMENSIONS)
    counts = count_by_month(exploded, OUTCOMES, by=["dimension", "label"])
    return counts.select("*", net_delivered(), gross_rate(), net_rate())


def build_cohort_breakdown(
    bookings: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS,
) -> DataFrame:
    """Build the cohort view for every value of each of the ``dimensions`` in a single pass."""
    return compute_by_cohort(
        _explode_dimensions(bookings, dimensions), as_of, by=["dimension", "label"]
    )


def compute_dashboard_metrics(bookings: DataFrame) -> DataFrame:
    """Compute monthly bookings and outcomes for each dashboard section in a single pass."""
    is_core = col("bucket") == "core"
    is_affiliated = col("bucket") == "affiliated"
    sections = explode_variants(
        [
            {"section": "monthly", "label": "all", "counts": is_core},
            {"section": "affiliated", "label": "all", "counts": is_affiliated},
            {"section": "by_category", "label": col("category"), "counts": True},
            {"section": "by_dealer", "label": col("dealer"), "counts": is_core},
        ]
    )
    exploded = bookings.select(sections, *BOOKINGS_AND_OUTCOMES.values()).filter(
        "counts"
    )
    counts = count_by_month(exploded, BOOKINGS_AND_OUTCOMES, by=["section", "label"])
    return counts.select("*", net_delivered(), net_rate())


def booking_to_delivery_matrix(bookings: DataFrame) -> DataFrame:
    """Aggregate deliveries by booking and delivery month, linking the cohort and event views."""
    matrix = (
        bookings.filter(isnotnull("delivered_on"))
        .groupBy(
            "bucket",
            truncate_to_month("first_booked_on").alias("booking_month"),
            truncate_to_month("delivered_on").alias("delivery_month"),
        )
        .agg(
            count("*").alias("delivered"),
            count_if(isnull("returned_on")).alias("kept"),
            mean_amount("price").alias("avg_price"),
        )
    )
    return matrix.select(
        "bucket",
        "booking_month",
        "delivery_month",
        calendar_months_between("booking_month", "delivery_month").alias(
            "months_later"
        ),
        "delivered",
        "kept",
        "avg_price",
    )


def _explode_dimensions(bookings: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    labels = ({"dimension": name, "label": fill_unknown(name)} for name in dimensions)
    return bookings.select("*", explode_variants(labels))


def _percent_of_closed(deliveries: ColumnOrName) -> Column:
    return F.round(percent(deliveries, col("delivered") + col("cancelled")), 1)
