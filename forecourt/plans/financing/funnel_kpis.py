"""Financing funnel KPIs. All functions operate on the output of ``build_funnel_leads``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    to_date,
    when,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.logic import fill_unknown
from forecourt.functions.numbers import ratio
from forecourt.operators.ranking import with_rank
from forecourt.operators.reshape import count_by_month, explode_variants
from forecourt.operators.totals import ALL
from forecourt.period import ALL_DATES, DEFAULT_AS_OF, Period
from forecourt.plans.financing.approvals import approval_state, is_restarted
from forecourt.plans.financing.leads import credit_tier, formalization_stage

TEST_AGENCY = "TEST AGENCY"

REVIEW_DIMENSIONS = ("project", "account_manager", "agency_id", "tier")
DEFAULT_REVIEW_PERIOD = Period.days_until(DEFAULT_AS_OF, 90)

# Maps each stage without a date column to its flag column.
_UNDATED_STAGES = {
    "consulted": "consulted",
    "preapproved": "preapproved",
    "handoffs": "handed_off",
}


def exclude_test_agency(leads: DataFrame) -> DataFrame:
    """Filter out the test agency's leads, keeping leads with a null agency name."""
    return leads.filter(~col("agency_name").eqNullSafe(TEST_AGENCY))


def count_stages_by_event(leads: DataFrame, period: Period = ALL_DATES) -> DataFrame:
    """Count leads per stage by month and project, using each stage's date within ``period``."""
    leads = period.mask(leads, "origin_date", "decided_at", "signed_on")
    stage_dates = _stage_dates()
    monthly_counts = count_by_month(
        _fill_missing_project(leads), stage_dates, by=["project"]
    )
    return monthly_counts.select("month_start", "project", *stage_dates)


def count_stages_by_cohort(leads: DataFrame, period: Period = ALL_DATES) -> DataFrame:
    """Count new leads in ``period`` that ever reached each stage, by origin month and project."""
    return (
        _fill_missing_project(leads)
        .filter(isnotnull("origin_date") & period.covers("origin_date"))
        .groupBy(truncate_to_month("origin_date").alias("month_start"), "project")
        .agg(
            *(
                count_if(flag).alias(name)
                for name, flag in _stage_reached_flags().items()
            )
        )
    )


def build_period_review(
    leads: DataFrame, period: Period, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the funnel over ``period``, in total and by each of the ``REVIEW_DIMENSIONS``.

    The 'cohort' basis attributes every outcome to the lead's origin date; the 'event' basis uses
    each outcome's own date. Leads are pre-aggregated once per combination of dimension values,
    and those counts are then rolled up to each dimension.
    """
    state_flags = {
        state: approval_state(as_of) == state for state in ("expired", "in_flight")
    }
    metric_flags = {
        **_stage_reached_flags(),
        **state_flags,
        "restarted": is_restarted(),
    }
    cohort_dates = {
        name: when(flag, col("origin_date")) for name, flag in metric_flags.items()
    }
    decision_dates = {
        state: when(flag, to_date("decided_at")) for state, flag in state_flags.items()
    }
    event_dates = cohort_dates | _stage_dates() | decision_dates
    basis_variants = explode_variants(
        [{"basis": "cohort", **cohort_dates}, {"basis": "event", **event_dates}]
    )
    leads_by_basis = (
        leads.filter(period.covers_any("origin_date", "decided_at", "signed_on"))
        .withColumn("tier", credit_tier())
        .select(*REVIEW_DIMENSIONS, basis_variants)
    )
    grouped_counts = (
        period.mask(leads_by_basis, *metric_flags)
        .groupBy("basis", *REVIEW_DIMENSIONS)
        .agg(*(count(name).alias(name) for name in metric_flags))
        .filter(greatest(*metric_flags) > 0)
    )
    labels = [
        {"dimension": name, "label": fill_unknown(name)} for name in REVIEW_DIMENSIONS
    ]
    return (
        grouped_counts.select(
            "*", explode_variants([*labels, {"dimension": "total", "label": ALL}])
        )
        .groupBy("basis", "dimension", "label")
        .agg(*(F.sum(name).alias(name) for name in metric_flags))
        .withColumn("ratio", ratio("contracts", col("contracts") + col("expired")))
    )


def compute_formalization_backlog(leads: DataFrame) -> DataFrame:
    """Compute the lead count and oldest origin date per project and formalization stage."""
    return (
        _fill_missing_project(leads)
        .groupBy("project", formalization_stage().alias("stage"))
        .agg(
            count("*").alias("lead_count"), F.min("origin_date").alias("oldest_origin")
        )
        .filter(isnotnull("stage"))
    )


def compute_tier_conversion(leads: DataFrame) -> DataFrame:
    """Count approvals and contracts of credit-checked leads by credit tier and agency priority."""
    return (
        leads.filter("consulted")
        .groupBy(credit_tier().alias("tier"), "priority")
        .agg(
            count("*").alias("lead_count"),
            count_if("approved").alias("approved"),
            count("signed_on").alias("contracts"),
        )
        .withColumn("contract_share", ratio("contracts", "lead_count"))
    )


def build_manager_leaderboards(leads: DataFrame) -> DataFrame:
    """Rank account managers by contracts and finance managers by handoffs for each month."""
    handed_off_on = when(col("handed_off"), col("origin_date"))
    manager_events = explode_variants(
        [
            {
                "board": "account",
                "manager": col("account_manager"),
                "day": col("signed_on"),
            },
            {
                "board": "finance",
                "manager": col("finance_manager"),
                "day": handed_off_on,
            },
        ]
    )
    scores = (
        exclude_test_agency(leads)
        .select(manager_events)
        .dropna()
        .groupBy("board", truncate_to_month("day").alias("month_start"), "manager")
        .agg(count("*").alias("score"))
    )
    ranked = with_rank(scores, board=["board", "month_start"], score="score")
    return ranked.select(*scores.columns, "place")


def _stage_dates() -> dict[str, Column]:
    """Return the date a lead reached each of the six stages, or null if it did not."""
    origin_date = col("origin_date")
    return {
        "received": origin_date,
        **{
            name: when(col(flag), origin_date) for name, flag in _UNDATED_STAGES.items()
        },
        "approved": when(col("approved"), to_date("decided_at")),
        "contracts": col("signed_on"),
    }


def _stage_reached_flags() -> dict[str, Column]:
    """Return flags indicating whether a lead reached each of the six stages.

    An approval before the lead's origin date belongs to an earlier application and is not counted.
    """
    return {
        "received": lit(True),
        **{name: col(flag) for name, flag in _UNDATED_STAGES.items()},
        "approved": col("approved") & (to_date("decided_at") >= col("origin_date")),
        "contracts": isnotnull("signed_on"),
    }


def _fill_missing_project(leads: DataFrame) -> DataFrame:
    return leads.withColumn("project", fill_unknown("project"))
