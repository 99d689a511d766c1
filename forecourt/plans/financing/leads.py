"""Financing funnel leads and their current stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    substring,
    when,
)

from forecourt.functions.logic import is_true
from forecourt.operators.lookup import lookup
from forecourt.period import ALL_DATES, Period
from forecourt.sources.warehouse import Warehouse

PARTNERS = "PARTNERS"
MARKETPLACE = "MARKETPLACE"
BROKER = "BROKER"
FUNNEL_PROJECTS = (PARTNERS, "FLEET", MARKETPLACE)

# Assets whose leads were assigned to the wrong project but still belong in the funnel.
INCLUDED_ASSETS = ("700000001", "700000002")

APPROVED = "APPROVED"
REJECTED = "REJECTED"
CANCELLED = "CANCELLED"

# Credit grade prefixes that map to their own tier.
TIER_LETTERS = ("A", "B", "C", "D", "E", "F")

_AGENCY_COLUMNS = ("agency_name", "account_manager", "priority", "always_included")
_CONTRACT_STEPS = (
    "down_payment_on",
    "last_signed_on",
    "inspected_on",
    "disbursed_on",
    "second_key_on",
    "gps_on",
    "signoff_on",
)


def build_funnel_leads(src: Warehouse) -> DataFrame:
    """Build one row per funnel lead with all the columns that downstream plans need.

    ``agency_id`` is the corrected ID, and the agency attributes are those of the corrected agency.
    Contract fields are flattened into top-level columns and are null for cancelled leads.
    """
    # Flatten before the joins so that unused contract fields are not read or shuffled.
    leads = src["leads"].withColumns(
        {
            "client_name": concat("first_name", lit(" "), "last_name"),
            "consulted": isnotnull("profile"),
            "preapproved": is_true(~col("profile").endswith("R")),
            "approved": is_true(has_decision(APPROVED)),
            "rejected": has_decision(REJECTED),
            "handed_off": was_decided(),
            **_contract_fields(),
        }
    )
    project = col("project")
    return (
        lookup(leads, _build_agency_lookup(src["agencies"]), "agency_id")
        .withColumn("agency_id", corrected_agency_id())
        .filter(
            project.isin(*FUNNEL_PROJECTS)
            | col("asset_id").isin(*INCLUDED_ASSETS)
            | (col("always_included") & (project != BROKER))
        )
        .withColumn("priority", coalesce("priority", lit("none")))
        .drop("contract", "first_name", "last_name", "correct_id", "always_included")
    )


def corrected_agency_id() -> Column:
    """Return the corrected agency ID. Corrections are applied once, not transitively."""
    return coalesce("correct_id", "agency_id")


def has_decision(decision: str) -> Column:
    """Check whether the lead's first or current decision is ``decision``; null if unknown."""
    return (col("first_decision") == decision) | (col("lead_status") == decision)


def was_decided() -> Column:
    """Check whether the lead was handed off to the credit desk and approved or rejected."""
    return is_true(has_decision(APPROVED) | has_decision(REJECTED))


def lead_milestones(leads: DataFrame) -> DataFrame:
    """Select the milestone flags and dates for each ``build_funnel_leads`` row."""
    return leads.select(
        "lead_id",
        "origin_date",
        "agency_id",
        "project",
        "profile",
        "lead_status",
        "decided_at",
        "client_name",
        "consulted",
        "preapproved",
        "approved",
        "rejected",
        "vin",
        "car",
        "down_payment_on",
        "signed_on",
        "last_signed_on",
        "disbursed_on",
    )


def build_lead_funnel_report(
    leads: DataFrame, origin_period: Period = ALL_DATES, agency_name: str | None = None
) -> DataFrame:
    """Return funnel leads with stages and tier, optionally filtered by origin period or agency."""
    leads = leads.filter(origin_period.covers("origin_date"))
    if agency_name is not None:
        leads = leads.filter(col("agency_name") == agency_name)
    return leads.select(
        "lead_id",
        "origin_date",
        "project",
        "agency_id",
        "agency_name",
        "account_manager",
        "priority",
        "client_name",
        "consulted",
        "preapproved",
        "approved",
        "rejected",
        "vin",
        "car",
        "signed_on",
        lead_stage().alias("stage"),
        formalization_stage().alias("formalization_stage"),
        credit_tier().alias("tier"),
    )


def lead_stage() -> Column:
    """Return the lead's current funnel stage, from credit check to disbursement."""
    return (
        when(col("lead_status") == CANCELLED, "closed")
        .when(isnotnull("disbursed_on"), "disbursed")
        .when(isnotnull("last_signed_on"), "awaiting_disbursement")
        .when(isnotnull("down_payment_on"), "awaiting_contract")
        .when(col("approved"), "awaiting_down_payment")
        .when(col("rejected"), "rejected")
        .when(col("preapproved"), "awaiting_documents")
        .when(col("consulted"), "failed_check")
        .otherwise("awaiting_check")
    )


def formalization_stage() -> Column:
    """Return the lead's contract formalization stage, or null if formalization has not started."""
    status = col("lead_status")
    is_approved = col("approved")
    missing_second_key = isnull("second_key_on")
    missing_gps = isnull("gps_on")
    post_disbursement_stage = (
        when(~missing_second_key & ~missing_gps & isnotnull("signoff_on"), "complete")
        .when(isnull("inspected_on") & isnull("id_checked_on"), "awaiting_inspection")
        .when(missing_second_key, "awaiting_second_key")
        .when(missing_gps, "awaiting_gps")
        .otherwise("awaiting_signoff")
    )
    decided_after_down_payment = col("decided_at") > col("down_payment_on").cast(
        "timestamp_ntz"
    )
    return (
        when(is_approved & (status == CANCELLED), "closed")
        .when(isnotnull("disbursed_on"), post_disbursement_stage)
        .when(isnotnull("last_signed_on"), "awaiting_disbursement")
        .when(is_approved & (status == "INCOMPLETE_DOCUMENT"), "conditioned")
        .when((is_approved & status.isNull()) | decided_after_down_payment, "restarted")
        .when(isnotnull("down_payment_on"), "awaiting_signature")
        .when(is_approved, "awaiting_down_payment")
    )


def credit_tier() -> Column:
    """Map the lead's credit grade to a tier. Unmatched grades are returned unchanged."""
    grade = col("profile")
    prefix = substring(grade, 1, 1)
    has_suffix = length(grade) > 1
    return (
        when(has_suffix & grade.endswith("R"), "rejected")
        .when((prefix == "A") & grade.endswith("X"), "tier_x")
        .when(prefix.isin(*TIER_LETTERS), concat(lit("tier_"), lower(prefix)))
        .when(has_suffix & grade.endswith("A"), "tier_a")
        .otherwise(grade)
    )


def _build_agency_lookup(agencies: DataFrame) -> DataFrame:
    """Map every raw agency ID to its ``correct_id`` and that agency's attributes.

    Resolving corrections on the small agencies table avoids a second shuffle of the leads.
    """
    id_mapping = agencies.select("agency_id", corrected_agency_id().alias("correct_id"))
    # IDs are already unique. Grouping tells the optimizer so, keeping its join size estimate accurate.
    attributes = agencies.groupBy(col("agency_id").alias("correct_id")).agg(
        *(any_value(name).alias(name) for name in _AGENCY_COLUMNS)
    )
    return lookup(id_mapping, attributes, "correct_id")


def _contract_fields() -> dict[str, Column]:
    contract = col("contract")
    separator = lit("-")
    fields = {
        "vin": contract.vin,
        "car": concat(
            contract.make, separator, contract.model, separator, contract.model_year
        ),
        "signed_on": contract.first_signed_on,
        **{step: contract[step] for step in _CONTRACT_STEPS},
    }
    has_active_contract = isnotnull("contract_id") & ~col("lead_status").eqNullSafe(
        CANCELLED
    )
    return {name: when(has_active_contract, value) for name, value in fields.items()}
