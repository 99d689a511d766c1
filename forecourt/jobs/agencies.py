"""Jobs for partner agency onboarding and activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.financing import agencies
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def ticket_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Parse onboarding ticket timestamps and count the dates that fail to parse."""
    return agencies.parse_onboarding_tickets(Warehouse.of(spark, source))


def agency_activity(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report which agencies are active, inactive or churned."""
    return agencies.compute_agency_activity(Warehouse.of(spark, source), as_of)


def agency_onboarding(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one row per partner agency with its onboarding history and subsequent activity.

    The written table also includes the ``onboarding_durations`` columns.
    """
    src = Warehouse.of(spark, source)
    onboarding = agencies.agency_onboarding(src, as_of)
    with_durations = onboarding.withColumns(agencies.duration_columns())
    return write_result_table(
        with_durations, src, output_dir, "agency_onboarding"
    ).select(onboarding.columns)


def onboarding_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the duration of each onboarding step per agency to identify bottlenecks."""
    return agencies.compute_onboarding_durations(
        agencies.agency_onboarding(Warehouse.of(spark, source))
    )


def onboarding_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Build the onboarding funnel by monthly agency cohort, from first ticket to first lead."""
    return agencies.build_onboarding_funnel(
        agencies.agency_onboarding(Warehouse.of(spark, source))
    )


def agency_cohort_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Report subsequent contracts by agency training cohort to measure training effectiveness."""
    return agencies.build_agency_cohort_matrix(Warehouse.of(spark, source))
