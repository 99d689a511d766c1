"""Data quality checks: source reconciliation, drift from signed-off metrics and known issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.operators.reconcile import reconcile
from forecourt.operators.reshape import (
    unpivot_event_dates,
    explode_variants,
    union_by_name,
)
from forecourt.plans.marketplace.bookings import (
    get_categorized_bookings,
    get_reservation_outcomes,
)
from forecourt.plans.marketplace.guide import has_valid_price
from forecourt.plans.marketplace.history import HISTORY_START, get_retail_history
from forecourt.plans.marketplace.origin import build_stock_flags
from forecourt.plans.marketplace.outcomes import get_opportunity_outcomes
from forecourt.plans.marketplace.sell_through import OUTCOMES, net_delivered
from forecourt.sources.warehouse import Warehouse

# Late-arriving handover records alone make the booking sources differ by up to this many rows a month.
ALLOWED_COUNT_DIFFERENCE = 5

# Metrics that are signed off each month, and their drift tolerance in percent.
HEADLINE_METRICS = (
    "avg_published",
    "total_views",
    "opportunity_count",
    "bookings",
    "net_delivered",
    "net_rate",
)
ALLOWED_DRIFT_PCT = 2.0


def reconcile_booking_sources(
    src: Warehouse, allowed_difference: int = ALLOWED_COUNT_DIFFERENCE
) -> DataFrame:
    """Reconcile monthly retail booking counts between reservations (a) and booking history (b)."""
    reservations = get_reservation_outcomes(src).filter(
        ~col("b2b") & (col("booked_on") >= HISTORY_START)
    )
    history = get_retail_history(src).withColumnsRenamed(
        {"final_delivery": "delivered_on", "final_cancel": "cancelled_on"}
    )
    return reconcile(
        _count_monthly_events(reservations, "count_a"),
        _count_monthly_events(history, "count_b"),
        keys=["metric", "month_start"],
        values=("count_a", "count_b"),
        tolerance=allowed_difference,
        missing=0,
    )


def get_headline_metrics(monthly_metrics: DataFrame) -> DataFrame:
    """Unpivot ``compute_monthly_metrics`` to one row per month and non-null headline metric."""
    metric_cols = [
        col(metric).cast("double").alias(metric) for metric in HEADLINE_METRICS
    ]
    unpivoted = monthly_metrics.select("*", net_delivered()).unpivot(
        "month_start", metric_cols, "metric", "value"
    )
    return unpivoted.filter(isnotnull("value"))


def compare_with_signed_off(
    current_metrics: DataFrame,
    signed_off: DataFrame,
    allowed_drift_pct: float = ALLOWED_DRIFT_PCT,
) -> DataFrame:
    """Compare ``get_headline_metrics`` output with signed-off values and add a ``finding``.

    The finding is 'confirmed' within the allowed drift, 'deviates' beyond it, 'not_signed_off' for
    a new metric, and 'vanished' for a signed-off metric that the sources no longer produce. A metric
    signed off with multiple distinct values is 'conflicting', and none of those values is compared.
    """
    has_conflict = F.min("value") != F.max("value")
    baseline = (
        signed_off.filter(isnotnull("value"))
        .groupBy("month_start", "metric")
        .agg(
            when(~has_conflict, F.min("value")).alias("signed_off"),
            has_conflict.alias("conflict"),
        )
    )
    comparison = reconcile(
        current_metrics.withColumnRenamed("value", "current"),
        baseline,
        keys=["month_start", "metric"],
        values=("current", "signed_off"),
        tolerance=F.abs("signed_off") * allowed_drift_pct / 100,
    )
    finding = (
        when(col("conflict"), "conflicting")
        .when(isnull("signed_off"), "not_signed_off")
        .when(isnull("current"), "vanished")
        .when(col("agrees"), "confirmed")
        .otherwise("deviates")
    )
    return comparison.withColumn("finding", finding).drop("agrees", "conflict")


def audit_source_quality(src: Warehouse) -> DataFrame:
    """Count checked and failed records for each known data quality issue in the sources."""
    delivered_on = col("delivered_on")
    vins = (
        src["vehicles"]
        .filter(col("vin") != "")
        .groupBy("vin")
        .agg((F.min("stock_id") != F.max("stock_id")).alias("has_many_stocks"))
    )
    all_rows = lit(True)
    return union_by_name(
        _run_checks(
            get_categorized_bookings(src),
            vin_mismatch=(col("typed"), ~col("vin_listed")),
            unclassified=(all_rows, col("category") == "unclassified"),
            delivery_before_booking=(
                delivered_on.isNotNull(),
                delivered_on < col("booked_on"),
            ),
        ),
        _run_checks(
            get_opportunity_outcomes(src["opportunities"]),
            won_without_transfer=(
                col("won"),
                ~col("delivery_source").eqNullSafe("transfer"),
            ),
        ),
        _run_checks(vins, vin_with_many_stocks=(all_rows, col("has_many_stocks"))),
        _run_checks(
            build_stock_flags(src, "from_rental", "fleet_listed"),
            rental_missed_by_dealer_name=(col("from_rental"), ~col("fleet_listed")),
        ),
        _run_checks(
            src["guide_prices"],
            corrupt_guide_price=(isnotnull("guide_price"), ~has_valid_price()),
        ),
    )


def _count_monthly_events(bookings: DataFrame, count_col: str) -> DataFrame:
    return (
        unpivot_event_dates(bookings, {"booked": "booked_on", **OUTCOMES})
        .groupBy(
            col("event").alias("metric"), truncate_to_month("day").alias("month_start")
        )
        .agg(count("*").alias(count_col))
    )


def _run_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Return one row of counts per check, each given as a (row filter, failure condition) pair."""
    counts = df.agg(
        *(
            struct(
                count_if(in_scope).alias("checked"),
                count_if(in_scope & is_invalid).alias("failed"),
            ).alias(name)
            for name, (in_scope, is_invalid) in checks.items()
        )
    )
    return counts.select(
        explode_variants(
            {
                "check_name": name,
                "checked": col(name).checked,
                "failed": col(name).failed,
            }
            for name in checks
        )
    )
