"""Post-contract jobs for vehicle document files and agency commissions."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.financing import commissions, documents
from forecourt.plans.financing.leads import build_funnel_leads
from forecourt.sources.outputs import write_result_table
from forecourt.sources.warehouse import Source, Warehouse


def commission_sheet_load(spark: SparkSession, source: Source) -> DataFrame:
    """Parse dates and amounts in the commission spreadsheets and count invalid cells."""
    return commissions.parse_commission_sheets(
        Warehouse.of(spark, source)["commissions"]
    )


def commission_status(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write each commission's status, showing the step pending before the agency can be paid.

    The output table also includes the columns of ``commission_slas``.
    """
    warehouse = Warehouse.of(spark, source)
    status = commissions.get_commission_status(warehouse["commissions"])
    status_with_slas = status.withColumns(commissions.sla_duration_columns())
    return write_result_table(
        status_with_slas, warehouse, output_dir, "commission_status"
    ).select(status.columns)


def commission_slas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each commission's SLA durations for the steps from contract to payment."""
    status = commissions.get_commission_status(
        Warehouse.of(spark, source)["commissions"]
    )
    return commissions.compute_commission_slas(status)


def agency_commission_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute paid and outstanding commissions by agency and payment status.

    Commissions with no matching lead are assigned to the agency 'unknown' to keep totals complete.
    """
    warehouse = Warehouse.of(spark, source)
    status = commissions.get_commission_status(warehouse["commissions"])
    return commissions.compute_agency_balances(status, build_funnel_leads(warehouse))


def document_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each document's review history in one row, with its initiator and latest status."""
    return documents.get_document_reviews(Warehouse.of(spark, source)["finance_log"])


def vehicle_file_status(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documentation status of each financed car, based on its latest file."""
    warehouse = Warehouse.of(spark, source)
    status = documents.get_vehicle_file_status(warehouse["finance_log"])
    return write_result_table(status, warehouse, output_dir, "vehicle_file_status")
