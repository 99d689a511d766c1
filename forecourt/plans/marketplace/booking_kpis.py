"""Booking KPIs by category, dealer and month, and time-to-close statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    percentile,
    when,
)

from forecourt.functions.dates import days_in_month, truncate_to_month
from forecourt.functions.numbers import QUARTILES, percent, quartile_columns
from forecourt.operators.ranking import with_rank
from forecourt.operators.reshape import explode_variants, union_by_name
from forecourt.operators.totals import ALL, aggregate_with_total
from forecourt.plans.marketplace.bookings import (
    ATTEMPT_PRIORITY,
    deduplicate_by_client_and_car,
)
from forecourt.plans.marketplace.classification import filter_core_bookings
from forecourt.plans.marketplace.inventory import (
    compute_avg_dealer_inventory,
    with_avg_published,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

# Maps each booking SLA metric to its end date column.
SLA_END_COLUMNS = {
    "delivery": "delivered_on",
    "cancellation": "cancelled_on",
    "ending": "ended_on",
}


def category_report(bookings: DataFrame) -> DataFrame:
    """Roll up bookings and deliveries by bucket, category and dealer group, with all subtotals."""
    rollup_cols = ["bucket", "category", "dealer_group"]
    return (
        bookings.filter(col("bucket").isin("core", "affiliated"))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count("first_booked_on").alias("bookings"),
            count("delivered_on").alias("delivered"),
            count_if(isnotnull("delivered_on") & isnull("returned_on")).alias("kept"),
        )
        .fillna(ALL, rollup_cols)
    )


def dealer_ranking(bookings: DataFrame) -> DataFrame:
    """Rank dealers by core deliveries, including each dealer's share and a total row."""
    dealer_counts = aggregate_with_total(
        filter_core_bookings(bookings),
        "dealer",
        count("first_booked_on").alias("bookings"),
        count("delivered_on").alias("delivered"),
        count("returned_on").alias("returned"),
    )
    return with_rank(dealer_counts, board=["is_total"], score="delivered").select(
        "dealer",
        "is_total",
        when(~col("is_total"), col("place")).alias("place"),
        "bookings",
        "delivered",
        "returned",
        percent("delivered", "board_total").alias("delivered_pct"),
    )


def count_monthly_bookings(
    categorized_bookings: DataFrame, src: Warehouse
) -> DataFrame:
    """Count gross and deduplicated core bookings per month, with rates per published car-day.

    ``categorized_bookings`` must contain every marketplace reservation with its ``bucket``.
    """
    attempts = materialize(
        categorized_bookings.select(
            "email", "vin", "bucket", "payment", *ATTEMPT_PRIORITY
        )
    )
    gross_and_unique = union_by_name(
        filter_core_bookings(attempts).select(
            col("booked_on").alias("day"), lit(False).alias("is_unique")
        ),
        filter_core_bookings(deduplicate_by_client_and_car(attempts)).select(
            col("first_booked_on").alias("day"), lit(True).alias("is_unique"), "payment"
        ),
    )
    monthly_counts = gross_and_unique.groupBy(
        truncate_to_month("day").alias("month_start")
    ).agg(
        count_if(~col("is_unique")).alias("gross_bookings"),
        count_if("is_unique").alias("unique_count"),
        count_if(col("payment") == "financed").alias("financed"),
    )
    car_days = col("avg_published") * days_in_month("month_start")
    return with_avg_published(monthly_counts, compute_avg_dealer_inventory(src)).select(
        *monthly_counts.columns,
        percent("financed", "unique_count").alias("financed_pct"),
        "avg_published",
        percent("unique_count", car_days).alias("booking_rate"),
        percent("gross_bookings", car_days).alias("gross_booking_rate"),
    )


def booking_sla_stats(bookings: DataFrame, group_col: str = "dealer") -> DataFrame:
    """Compute exact statistics of days from booking to each end date, per ``group_col`` and overall.

    Negative durations are data errors and are excluded. The exact percentile keeps one counter
    per distinct duration in days, so its aggregation state is bounded by the date range.
    """
    durations = explode_variants(
        {"metric": metric, "days": datediff(end_col, "booked_on")}
        for metric, end_col in SLA_END_COLUMNS.items()
    )
    return aggregate_with_total(
        filter_core_bookings(bookings)
        .select(group_col, durations)
        .filter(col("days") >= 0),
        group_col,
        count("*").alias("n"),
        avg("days").alias("mean_days"),
        *quartile_columns(percentile("days", QUARTILES)),
        F.max("days").alias("max_days"),
        within=["metric"],
    )
