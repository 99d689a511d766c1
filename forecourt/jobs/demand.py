"""Jobs for sales opportunities and hub appointments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF, Period
from forecourt.plans.marketplace import demand
from forecourt.plans.marketplace.inventory import compute_avg_dealer_inventory
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def opportunities_per_stock_day(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily counts of interested private buyers per dealer car over the trailing year."""
    src = Warehouse.of(spark, source)
    counts = demand.count_opportunities_per_stock_day(src, as_of)
    return write_result_table(counts, src, output_dir, "opportunities_per_stock_day")


def opportunity_interests(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write buyer inquiries about marketplace cars, the base table for all demand metrics.

    ``start`` and ``end`` filter by opportunity creation date.
    """
    src = Warehouse.of(spark, source)
    interests = demand.opportunity_interests(src, Period(start, end))
    return write_result_table(interests, src, output_dir, "opportunity_interests")


def hub_appointments(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one hub appointment per buyer and car, deduplicating rescheduled appointments.

    ``start`` and ``end`` filter by appointment creation date.
    """
    src = Warehouse.of(spark, source)
    appointments = demand.hub_appointments(src, Period(start, end))
    return write_result_table(appointments, src, output_dir, "hub_appointments")


def opportunity_origin_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag fleet and dealer cars in opportunities so demand can be segmented like bookings."""
    return demand.get_opportunity_origin_flags(Warehouse.of(spark, source))


def opportunity_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly demand both by buyer and by car, since a buyer can ask about several cars."""
    return demand.compute_opportunity_kpis(
        demand.opportunity_interests(Warehouse.of(spark, source))
    )


def appointment_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Count hub appointments created and due each month, and the cars they cover."""
    src = Warehouse.of(spark, source)
    return demand.appointment_kpis(
        demand.hub_appointments(src), compute_avg_dealer_inventory(src)
    )
