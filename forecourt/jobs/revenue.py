"""Fee and revenue jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.financing.leads import build_funnel_leads
from forecourt.plans.marketplace import fees, revenue
from forecourt.plans.marketplace.bookings import unique_bookings
from forecourt.plans.marketplace.guide import EXPECTED_KM_PER_YEAR, MileageNorm
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Source, Warehouse


def dealer_fees(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    km_per_year: int = EXPECTED_KM_PER_YEAR,
) -> DataFrame:
    """Compute the dealer fee for each delivered car, or the reason no fee applies."""
    warehouse = Warehouse.of(spark, source)
    mileage_norm = MileageNorm(as_of.year, km_per_year)
    return fees.dealer_fees(
        unique_bookings(warehouse),
        build_funnel_leads(warehouse),
        warehouse,
        mileage_norm,
    )


def cancellation_fee_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Determine whether each cancellation fee is retained, based on the client's later activity."""
    return fees.cancellation_fee_chains(unique_bookings(Warehouse.of(spark, source)))


def monthly_income(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    km_per_year: int = EXPECTED_KM_PER_YEAR,
) -> DataFrame:
    """Compute marketplace income from service and cancellation fees by month and dealer."""
    warehouse = Warehouse.of(spark, source)
    mileage_norm = MileageNorm(as_of.year, km_per_year)
    bookings = materialize(unique_bookings(warehouse))
    return fees.monthly_income(
        bookings,
        fees.dealer_fees(
            bookings, build_funnel_leads(warehouse), warehouse, mileage_norm
        ),
    )


def sales_types(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each sale for accounting by the car's supply deal or its time in stock."""
    return revenue.classify_sales(Warehouse.of(spark, source))


def revenue_recognition(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sale's revenue recognition date. Recognition requires a delivered car."""
    warehouse = Warehouse.of(spark, source)
    return revenue.compute_revenue_recognition(unique_bookings(warehouse), warehouse)


def net_unit_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each car's net contribution to monthly unit sales: +1, -1 or 0."""
    warehouse = Warehouse.of(spark, source)
    return revenue.compute_net_unit_movement(unique_bookings(warehouse), warehouse)
