"""Partner agency onboarding and activity metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.functions.cells import (
    NULL_MARKER,
    count_parse_failures,
    parse_slash_timestamp,
)
from forecourt.functions.dates import (
    descending_time_key,
    fractional_days,
    truncate_to_month,
    calendar_months_between,
)
from forecourt.functions.logic import is_true
from forecourt.operators.lookup import anti_join, lookup
from forecourt.operators.reshape import explode_with_position, union_by_name
from forecourt.operators.top_row import get_min_row_per_key
from forecourt.period import DEFAULT_AS_OF
from forecourt.plans.financing.leads import (
    PARTNERS,
    corrected_agency_id,
    build_funnel_leads,
)
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse

# Placeholder ID that the ticket export uses for all tickets without an agency.
NO_AGENCY = NULL_MARKER

# Ticket dates stored as strings. The ticket tool writes some month-first and the rest day-first.
TICKET_DATES = (
    "opened",
    "data_start",
    "data_end",
    "compliance_end",
    "vendor_start",
    "vendor_end",
    "legal_start",
    "contract_generated",
    "contract_signed",
    "legal_end",
    "training_start",
    "training_end",
)
MONTH_FIRST_DATES = (
    "opened",
    "compliance_end",
    "contract_generated",
    "contract_signed",
)

TRAINING_COMPLETED = "TRAINING COMPLETED"

# For agencies that predate ticket tracking, these steps are backfilled with WAIVER_DATE.
WAIVED_STEPS = (
    "opened",
    "data_end",
    "compliance_end",
    "vendor_end",
    "legal_end",
    "training_end",
)
WAIVER_DATE = date(2025, 3, 3)

# Days without a lead before an agency is considered inactive or churned.
INACTIVE_AFTER_DAYS = 30
CHURNED_AFTER_DAYS = 90

# Maps each onboarding milestone to its date column.
MILESTONE_DATE_COLUMNS = {
    "started": "opened",
    "data_approved": "data_end",
    "compliance_approved": "compliance_end",
    "contracts_generated": "contract_generated",
    "contracts_signed": "contract_signed",
    "trained": "trained_at",
    "with_lead": "first_lead_on",
}

_TICKET_KEY = ("filed_under", "ticket_no", "agency_id")
_TICKET_TEXT_COLUMNS = ("issue_key", "status", "training_status")


def parse_onboarding_tickets(src: Warehouse) -> DataFrame:
    """Return one row per onboarding ticket with its corrected agency ID and parsed dates."""
    agencies = src["agencies"].select(
        col("agency_id").alias("filed_under"),
        corrected_agency_id().alias("agency_id"),
        "tickets",
    )
    tickets = explode_with_position(
        agencies,
        "tickets",
        number="ticket_no",
        item="ticket",
        keep=["filed_under", "agency_id"],
    )
    raw_to_parsed = {f"ticket.{name}": name for name in TICKET_DATES}
    parsed_tickets = tickets.withColumns(
        {
            name: parse_slash_timestamp(
                raw_column, month_first=name in MONTH_FIRST_DATES
            )
            for raw_column, name in raw_to_parsed.items()
        }
    )
    return parsed_tickets.select(
        *_TICKET_KEY,
        *(f"ticket.{name}" for name in _TICKET_TEXT_COLUMNS),
        *TICKET_DATES,
        count_parse_failures(raw_to_parsed).alias("bad_fields"),
    )


def get_agency_admissions(src: Warehouse) -> DataFrame:
    """Return the latest ticket or waiver for each admitted agency, with ``trained_at``.

    Tickets without an agency ID belong to different agencies, so they are not deduplicated.
    """
    unassigned_ticket_key = when(
        col("agency_id") == NO_AGENCY, struct("filed_under", "ticket_no")
    )
    tickets = (
        parse_onboarding_tickets(src)
        .drop("bad_fields")
        .withColumn("anonymous_ticket", unassigned_ticket_key)
    )
    latest_tickets = get_min_row_per_key(
        tickets,
        ["agency_id", "anonymous_ticket"],
        by=[descending_time_key("opened"), "issue_key", "filed_under", "ticket_no"],
    )
    trained_at = when(_is_trained(), coalesce("training_end", "training_start"))
    admissions = union_by_name(
        latest_tickets.drop("anonymous_ticket"), _build_waiver_tickets(src["agencies"])
    )
    return admissions.withColumn("trained_at", trained_at)


def compute_agency_activity(src: Warehouse, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Summarize first, last and recent partner leads and contracts per canonical agency ID."""
    recent_start = as_of - timedelta(days=INACTIVE_AFTER_DAYS)
    churn_start = as_of - timedelta(days=CHURNED_AFTER_DAYS)
    activity = (
        build_funnel_leads(src)
        .filter(col("project") == PARTNERS)
        .groupBy("agency_id")
        .agg(
            F.min("origin_date").alias("first_lead_on"),
            F.max("origin_date").alias("last_lead_on"),
            F.min("lead_id").alias("first_lead_id"),
            F.max("lead_id").alias("last_lead_id"),
            F.min("signed_on").alias("first_contract_on"),
            F.max("signed_on").alias("last_contract_on"),
            count_if(col("origin_date") >= recent_start).alias("leads_30d"),
            count_if(col("signed_on") >= recent_start).alias("contracts_30d"),
        )
    )
    agencies = src["agencies"].filter(
        isnull("correct_id") & (col("agency_id") != NO_AGENCY)
    )
    has_no_leads = isnull("first_lead_id")
    return (
        agencies.select("agency_id")
        .join(activity, "agency_id", "left")
        .fillna(0, ["leads_30d", "contracts_30d"])
        .withColumns(
            {
                "inactive": has_no_leads | is_true(col("last_lead_on") < recent_start),
                "churned": has_no_leads | is_true(col("last_lead_on") < churn_start),
                "over_5_leads": col("leads_30d") > 5,
                "over_12_leads": col("leads_30d") > 12,
                "has_contracts": col("contracts_30d") > 0,
            }
        )
    )


def agency_onboarding(src: Warehouse, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Enrich ``get_agency_admissions`` rows with the agency name and recent activity."""
    activity_defaults = {
        "leads_30d": 0,
        "contracts_30d": 0,
        "inactive": True,
        "churned": True,
    }
    agency_names = src["agencies"].select("agency_id", "agency_name")
    profiles = agency_names.join(
        compute_agency_activity(src, as_of), "agency_id", "left"
    )
    return (
        lookup(get_agency_admissions(src), profiles, "agency_id")
        .select(
            *_TICKET_KEY,
            "agency_name",
            *_TICKET_TEXT_COLUMNS,
            *TICKET_DATES,
            "trained_at",
            "first_lead_on",
            "last_lead_on",
            *activity_defaults,
        )
        .fillna(activity_defaults)
    )


def duration_columns() -> dict[str, Column]:
    """Return expressions for the duration in days of each step in an ``agency_onboarding`` row."""
    # A training with only a start date took place that day, so measure the wait for it instead.
    training_days = when(
        isnull("training_end"), fractional_days("legal_end", "training_start")
    ).otherwise(fractional_days("training_start", "training_end"))
    first_lead_at = col("first_lead_on").cast("timestamp_ntz")
    return {
        "data_days": fractional_days("data_start", "data_end"),
        "compliance_days": fractional_days("data_end", "compliance_end"),
        "vendor_days": fractional_days("vendor_start", "vendor_end"),
        "legal_days": fractional_days("legal_start", "legal_end"),
        "generated_days": fractional_days("legal_start", "contract_generated"),
        "signed_days": fractional_days("legal_start", "contract_signed"),
        "training_days": when(_is_trained(), training_days),
        "total_days": _total_days(),
        "first_lead_days": fractional_days("opened", first_lead_at),
        "trained_to_lead_days": fractional_days("trained_at", first_lead_at),
    }


def compute_onboarding_durations(onboarding: DataFrame) -> DataFrame:
    """Compute ``duration_columns`` for each ``agency_onboarding`` row."""
    durations = duration_columns()
    return onboarding.withColumns(durations).select(*_TICKET_KEY, *durations)


def build_onboarding_funnel(onboarding: DataFrame) -> DataFrame:
    """Count the agencies that reached each milestone, by onboarding start month."""
    return (
        onboarding.filter(isnotnull("opened"))
        .groupBy(truncate_to_month("opened").alias("month_start"))
        .agg(
            *(
                count(column).alias(milestone)
                for milestone, column in MILESTONE_DATE_COLUMNS.items()
            ),
            avg(_total_days()).alias("avg_total_days"),
        )
    )


def get_trained_agencies(src: Warehouse) -> DataFrame:
    """Return ``trained_at`` for each known agency that has completed training."""
    known_agencies = get_agency_admissions(src).filter(col("agency_id") != NO_AGENCY)
    return known_agencies.filter(isnotnull("trained_at")).select(
        "agency_id", "trained_at"
    )


def build_agency_cohort_matrix(src: Warehouse) -> DataFrame:
    """Count contracts and active agencies by agency training month and contract signing month."""
    cohorts = materialize(
        get_trained_agencies(src).select(
            "agency_id", truncate_to_month("trained_at").alias("training_month")
        )
    )
    cohort_sizes = cohorts.groupBy("training_month").agg(
        count("*").alias("cohort_size")
    )
    cohort_activity = (
        build_funnel_leads(src)
        .filter(isnotnull("signed_on"))
        .groupBy("agency_id", truncate_to_month("signed_on").alias("contract_month"))
        .count()
        .join(cohorts, "agency_id")
        .groupBy("training_month", "contract_month")
        .agg(count("*").alias("active_agencies"), F.sum("count").alias("contracts"))
    )
    return cohort_activity.join(cohort_sizes, "training_month").select(
        "training_month",
        "contract_month",
        calendar_months_between("training_month", "contract_month").alias(
            "months_later"
        ),
        "cohort_size",
        "active_agencies",
        "contracts",
    )


def _is_trained() -> Column:
    return col("training_status") == TRAINING_COMPLETED


def _total_days() -> Column:
    return fractional_days("opened", "trained_at")


def _build_waiver_tickets(agencies: DataFrame) -> DataFrame:
    """Build a placeholder ticket for each agency that was admitted without one."""
    agencies_with_tickets = agencies.filter(array_size("tickets.status") > 0).select(
        corrected_agency_id().alias("agency_id")
    )
    return anti_join(
        agencies.filter("ticket_waived"), agencies_with_tickets, "agency_id"
    ).select(
        "agency_id",
        col("agency_id").alias("filed_under"),
        lit(0).alias("ticket_no"),
        lit("no_ticket").alias("issue_key"),
        lit("completed_without_ticket").alias("status"),
        *(lit(WAIVER_DATE).cast("timestamp_ntz").alias(step) for step in WAIVED_STEPS),
    )
