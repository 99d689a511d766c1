"""Jobs that report on bookings and deliveries.

``start`` and ``end`` filter bookings, deliveries, cancellations and returns by their event dates.
Cohort views instead filter by first booking date and include all outcomes, regardless of date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF, Period
from forecourt.plans.marketplace import (
    booking_kpis,
    dealer_review,
    scorecards,
    sell_through,
)
from forecourt.plans.marketplace.bookings import (
    get_categorized_bookings,
    mask_dates_outside_period,
    get_effective_core_bookings,
    unique_bookings,
)
from forecourt.plans.marketplace.history import get_effective_history
from forecourt.plans.marketplace.traffic import DEFAULT_QUARTER
from forecourt.sources.warehouse import Source, Warehouse


def sell_through_by_event(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the delivered share of bookings closed each month, for management reporting."""
    return sell_through.compute_by_event(
        _load_period_events(spark, source, Period(start, end))
    )


def sell_through_by_cohort(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute sell-through by monthly booking cohort and report whether each cohort is mature."""
    return sell_through.compute_by_cohort(
        _load_cohort_bookings(spark, source, Period(start, end)), as_of
    )


def sell_through_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Break down monthly event-based sell-through by six dimensions."""
    return sell_through.build_event_breakdown(
        _load_period_events(spark, source, Period(start, end))
    )


def cohort_sell_through_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Break down cohort sell-through by the same six dimensions as ``sell_through_breakdown``."""
    return sell_through.build_cohort_breakdown(
        _load_cohort_bookings(spark, source, Period(start, end)), as_of
    )


def cohort_breakdown(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the standard cohort breakdown, limited to category, dealer, hub type and payment."""
    cohorts = _load_cohort_bookings(spark, source, Period(start, end))
    return sell_through.build_cohort_breakdown(
        cohorts, as_of, sell_through.COHORT_DIMENSIONS
    )


def period_sell_through(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute sell-through per channel over an entire period, such as a quarter or campaign."""
    return sell_through.compute_by_channel(
        _load_period_events(spark, source, Period(start, end))
    )


def effective_sell_through(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute monthly sell-through over client-stock pairs, separating technical cancellations."""
    bookings = get_effective_core_bookings(Warehouse.of(spark, source))
    return sell_through.compute_by_effective_event(
        mask_dates_outside_period(bookings, Period(start, end))
    )


def history_sell_through(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute monthly sell-through from the booking history to cross-check reservation data."""
    bookings = get_effective_history(Warehouse.of(spark, source))
    return sell_through.compute_by_effective_event(
        mask_dates_outside_period(bookings, Period(start, end))
    )


def booking_to_delivery_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate booking and delivery months to explain why cohort and event metrics differ."""
    return sell_through.booking_to_delivery_matrix(
        unique_bookings(Warehouse.of(spark, source))
    )


def category_report(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Roll up bookings and deliveries at every level from dealer group to grand total."""
    return booking_kpis.category_report(
        _load_period_events(spark, source, Period(start, end))
    )


def dealer_ranking(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Rank dealers by delivery count to show sales concentration."""
    return booking_kpis.dealer_ranking(
        _load_period_events(spark, source, Period(start, end))
    )


def dealer_period_review(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = DEFAULT_QUARTER.start,
    end: date | None = DEFAULT_QUARTER.end,
) -> DataFrame:
    """Rank dealers by deliveries in a period, with funnel metrics that show buyer drop-off.

    Each row includes days listed, views, viewers, opportunities, visits, bookings, sell-through
    and median time to delivery. The period can start or end mid-month.
    """
    src = Warehouse.of(spark, source)
    return dealer_review.build_dealer_period_review(
        unique_bookings(src), src, Period(start, end)
    )


def booking_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly bookings with and without repeat attempts, and relative to inventory."""
    src = Warehouse.of(spark, source)
    return booking_kpis.count_monthly_bookings(get_categorized_bookings(src), src)


def booking_sla_stats(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    by: str = "dealer",
) -> DataFrame:
    """Summarize time to delivery or cancellation to identify slow dealers.

    Set ``by`` to group by another booking column, such as 'hub_type' or 'payment'.
    """
    return booking_kpis.booking_sla_stats(
        _load_period_events(spark, source, Period(start, end)), by
    )


def month_to_date_comparison(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare month-to-date metrics with the previous month, in full and through the same day."""
    return scorecards.compare_month_to_date(
        unique_bookings(Warehouse.of(spark, source)), as_of
    )


def board_figures(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute board report metrics per month and channel, including months with no activity."""
    src = Warehouse.of(spark, source)
    return scorecards.compute_board_metrics(unique_bookings(src), src, as_of)


def performance_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report weekly and monthly inventory, prices and bookings for fleet dealer and agencies."""
    src = Warehouse.of(spark, source)
    return scorecards.performance_summary(unique_bookings(src), src)


def monthly_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per month with inventory, views, demand, bookings and deliveries."""
    return scorecards.monthly_summary(
        scorecards.compute_monthly_metrics(Warehouse.of(spark, source))
    )


def funnel_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyer funnel conversion, from listing view to delivery."""
    return scorecards.compute_funnel_conversion(
        scorecards.compute_monthly_metrics(Warehouse.of(spark, source))
    )


def _load_period_events(
    spark: SparkSession, source: Source, period: Period
) -> DataFrame:
    return mask_dates_outside_period(
        unique_bookings(Warehouse.of(spark, source)), period
    )


def _load_cohort_bookings(
    spark: SparkSession, source: Source, period: Period
) -> DataFrame:
    return unique_bookings(Warehouse.of(spark, source)).filter(
        period.covers("first_booked_on")
    )
