"""Commissions owed to agencies, sourced from three manually maintained spreadsheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from forecourt.functions.cells import (
    count_parse_failures,
    parse_leading_date,
    parse_amount,
    replace_null_marker,
)
from forecourt.functions.logic import fill_unknown
from forecourt.functions.numbers import total
from forecourt.operators.lookup import lookup
from forecourt.operators.top_row import get_max_row_per_key
from forecourt.plans.financing.leads import MARKETPLACE, PARTNERS

COMMISSION_PROJECTS = (PARTNERS, MARKETPLACE)

# Spreadsheet values that mark a step as complete.
PAID_VALUES = ("Pagada", "Si")
INVOICE_RECEIVED_VALUES = ("Recibida", "Si")
INVOICE_REQUESTED_VALUES = ("Solicitada", "Si")
FILE_RELEASED = "EXPEDIENTE LIBERADO"

# Maps each SLA duration to its start and end date columns.
SLA_INTERVALS = {
    "disbursement_days": ("contract_on", "disbursed_on"),
    "load_days": ("disbursed_on", "loaded_on"),
    "release_days": ("loaded_on", "released_on"),
    "request_days": ("released_on", "requested_on"),
    "invoice_days": ("requested_on", "received_on"),
    "payment_days": ("requested_on", "paid_on"),
}

_STEPS = (
    "contract",
    "disbursed",
    "loaded",
    "released",
    "requested",
    "received",
    "paid",
)
_DATE_COLUMN_MAP = {f"{step}_date": f"{step}_on" for step in _STEPS}
_AMOUNT_COLUMNS = ("financed_amount", "commission_amount")
_FILE_STATUS_COLUMNS = ("file_status", "file_substatus")
_TYPED_COLUMNS = (*_AMOUNT_COLUMNS, *_DATE_COLUMN_MAP.values(), *_FILE_STATUS_COLUMNS)


def parse_commission_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Parse spreadsheet rows into typed columns and count the parse failures per row."""
    raw_to_parsed = {
        **_DATE_COLUMN_MAP,
        **{f"{name}_text": name for name in _AMOUNT_COLUMNS},
    }
    return _with_parsed_columns(sheet_rows).select(
        "row_id",
        "sheet",
        "vin",
        *_TYPED_COLUMNS,
        count_parse_failures(raw_to_parsed).alias("bad_fields"),
    )


def get_commission_status(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per commission with its vehicle file status and payment status.

    Released commissions are copied from the active sheet to the history sheet, so history rows
    supersede active rows for the same VIN.
    """
    parsed_rows = _with_parsed_columns(sheet_rows)
    sheet = col("sheet")
    is_eligible = col("project").isin(*COMMISSION_PROJECTS)
    in_history = sheet == "history"
    in_files = sheet == "files"
    file_columns = ("released_on", *_FILE_STATUS_COLUMNS)
    file_sort_key = when(in_files, struct("released_on", "row_id"))
    vehicles = (
        parsed_rows.filter(in_files | (in_history & is_eligible))
        .groupBy("vin")
        .agg(
            max_by(struct(*file_columns), file_sort_key).alias("file"),
            bool_or(in_history).alias("has_history"),
        )
    )
    commissions = lookup(
        parsed_rows.filter(sheet.isin("active", "history") & is_eligible),
        vehicles,
        "vin",
    ).filter(in_history | ~col("has_history").eqNullSafe(True))
    is_released = (col("file_status") == FILE_RELEASED) | isnotnull("file.released_on")
    status = (
        when(in_history & col("paid").isin(*PAID_VALUES), "paid")
        .when(
            col("invoice_received").isin(*INVOICE_RECEIVED_VALUES), "awaiting_payment"
        )
        .when(
            col("invoice_requested").isin(*INVOICE_REQUESTED_VALUES), "awaiting_invoice"
        )
        .when(in_history | is_released, "awaiting_request")
        .otherwise("not_released")
    )
    return commissions.withColumns(
        {
            "status": status,
            "paid_on": when(in_history, col("paid_on")),
            **{name: col("file")[name] for name in file_columns},
        }
    ).select("row_id", "sheet", "vin", "asset_id", "project", *_TYPED_COLUMNS, "status")


def sla_duration_columns() -> dict[str, Column]:
    """Return expressions for the days between the steps of a ``get_commission_status`` row."""
    return {name: datediff(end, start) for name, (start, end) in SLA_INTERVALS.items()}


def compute_commission_slas(commissions: DataFrame) -> DataFrame:
    """Compute ``sla_duration_columns`` for each ``get_commission_status`` row."""
    return commissions.withColumns(sla_duration_columns()).select(
        "row_id", "status", *SLA_INTERVALS
    )


def compute_agency_balances(commissions: DataFrame, leads: DataFrame) -> DataFrame:
    """Aggregate ``get_commission_status`` rows by agency and payment status.

    The sheets have no agency column, so each commission is attributed to the agency of the
    ``build_funnel_leads`` row with the latest contract for its VIN. Leads are deduplicated by VIN
    before the join to avoid double-counting amounts.
    """
    leads_with_vin = leads.filter(isnotnull("vin")).select(
        "vin", "agency_id", "signed_on", "lead_id"
    )
    latest_leads = get_max_row_per_key(
        leads_with_vin, ["vin"], by=["signed_on", "lead_id"]
    )
    return (
        lookup(commissions, latest_leads.select("vin", "agency_id"), "vin")
        .groupBy(fill_unknown("agency_id").alias("agency_id"), "status")
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("commission_amount")).alias("unpriced"),
            total("commission_amount").alias("commission_total"),
            total("financed_amount").alias("financed_total"),
            F.min("disbursed_on").alias("oldest_disbursed_on"),
        )
    )


def _with_parsed_columns(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.withColumns(
        {
            **{f"{name}_text": col(name) for name in _AMOUNT_COLUMNS},
            **{name: parse_amount(name) for name in _AMOUNT_COLUMNS},
            **{
                name: parse_leading_date(raw_column)
                for raw_column, name in _DATE_COLUMN_MAP.items()
            },
            **{name: replace_null_marker(name) for name in _FILE_STATUS_COLUMNS},
        }
    )
