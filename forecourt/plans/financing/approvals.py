"""Credit approval outcomes. All functions operate on the output of ``build_funnel_leads``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from forecourt.functions.dates import truncate_to_month
from forecourt.functions.logic import fill_unknown
from forecourt.functions.numbers import ratio
from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.financing.leads import CANCELLED, REJECTED

APPROVAL_VALID_DAYS = 14


def approval_state(as_of: date) -> Column:
    """Classify an approval without a contract as 'expired' or 'in_flight'; otherwise null.

    Approvals expire regardless of lead status, but only active leads can be in flight.
    """
    age_days = _age_days(as_of)
    is_active = ~col("lead_status").isin(CANCELLED, REJECTED)
    state = when(age_days > APPROVAL_VALID_DAYS, "expired").when(
        age_days.isNotNull() & is_active, "in_flight"
    )
    return when(col("approved") & isnull("signed_on"), state)


def is_restarted() -> Column:
    """Check whether a lead re-entered the funnel with an approval from an earlier month."""
    return col("approved") & (to_date("decided_at") < truncate_to_month("origin_date"))


def open_approvals(leads: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Return approvals without a contract that are 'in_flight' or 'expired'."""
    approvals = leads.select(
        "lead_id",
        "agency_id",
        _age_days(as_of).alias("age_days"),
        approval_state(as_of).alias("state"),
    )
    return approvals.filter(isnotnull("state"))


def compute_contract_ratio(leads: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the contract ratio per agency: contracts / (contracts + expired approvals)."""
    agency_key = fill_unknown("agency_id").alias("agency_id")
    return _compute_contract_ratio_by(leads, agency_key, as_of)


def compute_monthly_contract_ratio(
    leads: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the contract ratio by decision month.

    A month's ratio is final once none of its approvals are in flight.
    """
    decided_leads = leads.filter(isnotnull("decided_at"))
    return _compute_contract_ratio_by(
        decided_leads, truncate_to_month("decided_at").alias("month_start"), as_of
    )


def get_restarted_leads(leads: DataFrame) -> DataFrame:
    """Return leads that re-entered the funnel with an approval from an earlier month."""
    decided_on = to_date("decided_at")
    return leads.filter(is_restarted()).select(
        "lead_id",
        "agency_id",
        "origin_date",
        decided_on.alias("decided_on"),
        datediff("origin_date", decided_on).alias("gap_days"),
        isnotnull("signed_on").alias("has_contract"),
    )


def _compute_contract_ratio_by(
    leads: DataFrame, group_key: Column, as_of: date
) -> DataFrame:
    state = col("state")
    return (
        leads.withColumn("state", approval_state(as_of))
        .filter(isnotnull("signed_on") | state.isNotNull())
        .groupBy(group_key)
        .agg(
            count("signed_on").alias("contracts"),
            count_if(state == "expired").alias("expired"),
            count_if(state == "in_flight").alias("in_flight"),
        )
        .withColumn("ratio", ratio("contracts", col("contracts") + col("expired")))
    )


def _age_days(as_of: date) -> Column:
    return datediff(lit(as_of), to_date("decided_at"))
