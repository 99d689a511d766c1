"""Financing funnel jobs.

``without_test_agency`` excludes test leads entered by staff and should be set for commercial
reports.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.period import DEFAULT_AS_OF, Period
from forecourt.plans.financing import (
    approvals,
    contract_model,
    funnel_kpis,
    leads,
    overview,
)
from forecourt.plans.financing.leads import build_funnel_leads
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def lead_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return eligible financing leads with their resolved agency and funnel milestones."""
    return leads.lead_milestones(build_funnel_leads(Warehouse.of(spark, source)))


def lead_funnel(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    agency_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the lead funnel report, with each lead's originator and pending step.

    ``start`` and ``end`` filter by origin date, and ``agency_name`` filters to a single agency.
    """
    warehouse = Warehouse.of(spark, source)
    funnel = leads.build_lead_funnel_report(
        build_funnel_leads(warehouse), Period(start, end), agency_name
    )
    return write_result_table(funnel, warehouse, output_dir, "lead_funnel")


def lead_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Consolidate data from four source systems into one row per lead."""
    return overview.lead_overview(Warehouse.of(spark, source))


def lead_stages_by_event(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    without_test_agency: bool = False,
) -> DataFrame:
    """Count leads at each funnel stage, from request to signed contract, by event month."""
    funnel = _load_funnel(spark, source, without_test_agency)
    return funnel_kpis.count_stages_by_event(funnel, Period(start, end))


def lead_stages_by_cohort(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
    without_test_agency: bool = False,
) -> DataFrame:
    """Count leads that reached each funnel stage by monthly cohort, to measure lead quality."""
    funnel = _load_funnel(spark, source, without_test_agency)
    return funnel_kpis.count_stages_by_cohort(funnel, Period(start, end))


def commercial_financing_review(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = funnel_kpis.DEFAULT_REVIEW_PERIOD.start,
    end: date | None = funnel_kpis.DEFAULT_REVIEW_PERIOD.end,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Summarize the funnel by project, account manager, agency and tier, excluding test leads.

    Cohort rows cover leads created in the period, and event rows cover activity during it.
    ``as_of`` determines which approvals have expired; it does not affect the period.
    """
    funnel = _load_funnel(spark, source, without_test_agency=True)
    return funnel_kpis.build_period_review(funnel, Period(start, end), as_of)


def formalization_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the backlog of approved loans by formalization step, with the age of the oldest."""
    return funnel_kpis.compute_formalization_backlog(
        build_funnel_leads(Warehouse.of(spark, source))
    )


def tier_conversion(
    spark: SparkSession, source: Source, *, without_test_agency: bool = False
) -> DataFrame:
    """Compute conversion rates by credit tier for priority and non-priority agencies."""
    return funnel_kpis.compute_tier_conversion(
        _load_funnel(spark, source, without_test_agency)
    )


def manager_leaderboards(spark: SparkSession, source: Source) -> DataFrame:
    """Rank account managers and finance managers by month, excluding test leads."""
    return funnel_kpis.build_manager_leaderboards(
        build_funnel_leads(Warehouse.of(spark, source))
    )


def open_approvals(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return credit approvals that have no signed contract, with their expiry status."""
    return approvals.open_approvals(
        build_funnel_leads(Warehouse.of(spark, source)), as_of
    )


def contract_ratio(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    without_test_agency: bool = False,
) -> DataFrame:
    """Compute the share of each agency's approvals that convert to contracts before expiry."""
    return approvals.compute_contract_ratio(
        _load_funnel(spark, source, without_test_agency), as_of
    )


def monthly_contract_ratio(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    without_test_agency: bool = False,
) -> DataFrame:
    """Compare contracts with expired approvals by the month of the credit decision."""
    return approvals.compute_monthly_contract_ratio(
        _load_funnel(spark, source, without_test_agency), as_of
    )


def restarted_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return leads that reuse an earlier month's approval and so are not new approvals."""
    return approvals.get_restarted_leads(
        build_funnel_leads(Warehouse.of(spark, source))
    )


def approval_contract_score(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    training_cutoff: date = contract_model.DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Score each approval's probability of being signed, so managers can prioritize follow-ups."""
    funnel = build_funnel_leads(Warehouse.of(spark, source))
    return contract_model.score_approvals(funnel, as_of, training_cutoff)


def _load_funnel(
    spark: SparkSession, source: Source, without_test_agency: bool
) -> DataFrame:
    funnel = build_funnel_leads(Warehouse.of(spark, source))
    return funnel_kpis.exclude_test_agency(funnel) if without_test_agency else funnel
