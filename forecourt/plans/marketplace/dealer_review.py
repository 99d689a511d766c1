"""Per-dealer funnel metrics for one reporting period, from days on sale to deliveries.

The period only filters which event dates are counted. Booking deduplication, visit deduplication
and each car's first publication date are still computed over the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    median,
    when,
)

from forecourt.functions.numbers import total
from forecourt.operators.lookup import join_matches
from forecourt.operators.ranking import with_rank
from forecourt.operators.reshape import union_by_name
from forecourt.operators.totals import ALL, aggregate_with_total
from forecourt.period import Period
from forecourt.plans.marketplace.bookings import mask_dates_outside_period
from forecourt.plans.marketplace.classification import (
    UNCLASSIFIED_DEALER,
    filter_core_bookings,
)
from forecourt.plans.marketplace.dealers import (
    get_dealer_labels,
    prefilter_dealer_stock,
)
from forecourt.plans.marketplace.demand import hub_appointments, materialize_interests
from forecourt.plans.marketplace.inventory import (
    get_on_sale_snapshots,
    compress_to_spells,
)
from forecourt.plans.marketplace.sell_through import (
    BOOKINGS_AND_OUTCOMES,
    gross_rate,
    net_rate,
)
from forecourt.plans.marketplace.traffic import period_viewers, aggregate_view_totals
from forecourt.sources.warehouse import Warehouse

_COUNT_COLUMNS = (
    "stock_days",
    "total_views",
    "unique_viewers",
    "opportunity_count",
    "appointment_count",
    *BOOKINGS_AND_OUTCOMES,
)


def build_dealer_period_review(
    bookings: DataFrame, src: Warehouse, period: Period
) -> DataFrame:
    """Return one row per dealer active in ``period``, ranked by deliveries, plus a total row.

    ``bookings`` is the output of ``unique_bookings``. Each source is first aggregated per dealer with
    its own total, because a viewer or opportunity shared by two dealers counts once in the total.
    """
    # Ensure a total row exists even if the period has no activity.
    empty_total = src.spark.range(1).select(
        lit(ALL).alias("dealer"), lit(True).alias("is_total")
    )
    source_metrics = union_by_name(
        _aggregate_supply_and_demand(src, period),
        period_viewers(src, period, UNCLASSIFIED_DEALER),
        _aggregate_booking_outcomes(bookings, period),
        empty_total,
    )
    dealer_metrics = source_metrics.groupBy("dealer", "is_total").agg(
        *(total(col_name).alias(col_name) for col_name in _COUNT_COLUMNS),
        F.max("median_delivery_days").alias("median_delivery_days"),
    )
    return with_rank(dealer_metrics, board=["is_total"], score="delivered").select(
        "dealer",
        "is_total",
        when(~col("is_total"), col("place")).alias("place"),
        *_COUNT_COLUMNS,
        gross_rate(),
        net_rate(),
        "median_delivery_days",
    )


def _aggregate_supply_and_demand(src: Warehouse, period: Period) -> DataFrame:
    """Aggregate days on sale, views, opportunities and visits per dealer, using one dealer join."""
    snapshots = prefilter_dealer_stock(
        get_on_sale_snapshots(src).filter(period.covers("inventory_date")), src
    )
    interests = materialize_interests(src)
    facts = union_by_name(
        aggregate_view_totals(
            compress_to_spells(snapshots, "view_count", "flag_published"), "stock_id"
        ),
        interests.filter(period.covers("created_on")),
        hub_appointments(src, period, interests).select(
            "stock_id", lit(1).alias("visits")
        ),
    )
    return aggregate_with_total(
        join_matches(facts, get_dealer_labels(src, UNCLASSIFIED_DEALER), "stock_id"),
        "dealer",
        F.sum("published_days").alias("stock_days"),
        F.sum("total_views").alias("total_views"),
        count_distinct("opportunity_id").alias("opportunity_count"),
        F.sum("visits").alias("appointment_count"),
    )


def _aggregate_booking_outcomes(bookings: DataFrame, period: Period) -> DataFrame:
    """Aggregate core booking events and median days to delivery per dealer.

    The exact median keeps one counter per distinct duration in days, so its state stays small.
    """
    delivery_days = datediff("delivered_on", "booked_on")
    return aggregate_with_total(
        mask_dates_outside_period(filter_core_bookings(bookings), period),
        "dealer",
        *(
            count(date_col).alias(event)
            for event, date_col in BOOKINGS_AND_OUTCOMES.items()
        ),
        median(when(delivery_days >= 0, delivery_days)).alias("median_delivery_days"),
    )
