"""Jobs that validate metrics before publication. Findings are returned as rows, never raised."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import Period
from forecourt.plans.financing import overview
from forecourt.plans.financing.leads import build_funnel_leads
from forecourt.plans.marketplace import audit
from forecourt.plans.marketplace.bookings import get_reservation_outcomes
from forecourt.plans.marketplace.scorecards import compute_monthly_metrics
from forecourt.sources import schemas
from forecourt.sources.outputs import output_path
from forecourt.sources.sinks import write_csv
from forecourt.sources.warehouse import Source, Warehouse, read_csv


def source_fault_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the extent of seven known data quality issues to assess metric reliability."""
    return audit.audit_source_quality(Warehouse.of(spark, source))


def booking_source_parity(
    spark: SparkSession,
    source: Source,
    *,
    allowed_difference: int = audit.ALLOWED_COUNT_DIFFERENCE,
) -> DataFrame:
    """Reconcile the CRM with the booking history to find months with discrepancies."""
    return audit.reconcile_booking_sources(
        Warehouse.of(spark, source), allowed_difference
    )


def booking_financing_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match booked cars to financing leads to detect financed sales recorded as cash sales."""
    src = Warehouse.of(spark, source)
    return overview.match_bookings_to_leads(
        get_reservation_outcomes(src), build_funnel_leads(src)
    )


def headline_figures(
    spark: SparkSession,
    source: Source,
    *,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write monthly headline metrics through the month of ``end`` to CSV for sign-off."""
    src = Warehouse.of(spark, source)
    monthly_metrics = compute_monthly_metrics(src).filter(
        Period(end=end).covers("month_start")
    )
    metrics = audit.get_headline_metrics(monthly_metrics)
    return write_csv(metrics, output_path(src, output_dir, "headline_figures"))


def signed_off_figures_check(
    spark: SparkSession,
    source: Source,
    *,
    signed_off_file: str,
    allowed_drift_pct: float = audit.ALLOWED_DRIFT_PCT,
) -> DataFrame:
    """Detect drift between signed-off metrics and values recomputed from the sources.

    ``signed_off_file`` is a CSV with ``month_start``, ``metric`` and ``value`` columns, as written
    by ``headline_figures``.
    """
    metrics = audit.get_headline_metrics(
        compute_monthly_metrics(Warehouse.of(spark, source))
    )
    signed_off = read_csv(spark, signed_off_file, schemas.SIGNED_OFF_FIGURES)
    return audit.compare_with_signed_off(metrics, signed_off, allowed_drift_pct)
