"""Review status of the document files for financed vehicles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, min_by, struct, when

from forecourt.functions.dates import to_local_time
from forecourt.functions.json_fields import extract_json_text
from forecourt.functions.logic import is_true
from forecourt.operators.top_row import get_max_row_per_key


def get_document_reviews(finance_log: DataFrame) -> DataFrame:
    """Return each document's first reviewer, latest review and latest event, in local time."""
    documents = _aggregate_document_records(finance_log)
    timestamp_columns = ("created_at", "status_at", "last_reviewed_at")
    return documents.withColumns(
        {name: to_local_time(name) for name in timestamp_columns}
    )


def get_vehicle_file_status(finance_log: DataFrame) -> DataFrame:
    """Return one row per vehicle with the status of its latest document."""
    documents = (
        _aggregate_document_records(finance_log)
        .filter(isnotnull("asset_id"))
        .select(
            "asset_id",
            "document_id",
            "status",
            "created_at",
            "status_at",
            "last_review",
            "last_event",
        )
    )
    status = col("status")
    review = col("last_review")
    event = col("last_event")
    has_approval = (review == "APPROVED") | (
        (review == "PENDING") & (event == "APPROVE")
    )
    flags = {
        "approved": (status == "CLOSED") & has_approval,
        "rejected": (status == "CLOSED") & review.isin("REJECT", "REJECTED"),
        "restarted": (status == "CANCELLED") & (event == "RESET"),
        "is_open": status.isin("IN_REVIEW", "OPEN"),
        "conditioned": review == "CONDITIONED",
    }
    file_state = (
        when(
            flags["is_open"],
            when(flags["conditioned"], "conditioned").otherwise("in_review"),
        )
        .when(flags["approved"], "approved")
        .when(flags["restarted"], "restarted")
        .when(flags["rejected"], "rejected")
        .otherwise("cancelled")
    )
    return get_max_row_per_key(
        documents, ["asset_id"], by=["created_at", "document_id"]
    ).select(
        "asset_id",
        "document_id",
        file_state.alias("file_state"),
        to_local_time("status_at").alias("status_at"),
        *(is_true(condition).alias(flag) for flag, condition in flags.items()),
    )


def _aggregate_document_records(finance_log: DataFrame) -> DataFrame:
    """Aggregate document, review and event records into one row per document, in UTC.

    All three record kinds are grouped by document ID and selected with conditional aggregates.
    This takes one scan and one shuffle, and implicitly deduplicates the records.
    """
    kind = col("record_kind")
    sort_columns = ("event_at", "created_at", "record_id")

    def latest_record(record_kind: str, *fields: str) -> Column:
        return max_by(struct(*fields), when(kind == record_kind, struct(*sort_columns)))

    is_document = kind == "document"
    document_id = when(is_document, col("record_id")).otherwise(col("document_id"))
    review_sort_key = when(kind == "review", struct(isnull("event_at"), *sort_columns))
    documents = (
        finance_log.filter(kind.isin("document", "review", "document_event"))
        .groupBy(document_id.alias("document_id"))
        .agg(
            latest_record(
                "document", "asset_id", "status", "detail", *sort_columns
            ).alias("own"),
            latest_record("review", "status", "detail", "event_at").alias("review"),
            latest_record("document_event", "status").alias("event"),
            min_by("actor", review_sort_key).alias("first_reviewer"),
        )
    )
    return documents.filter(isnotnull("own")).select(
        "document_id",
        "own.asset_id",
        "own.status",
        extract_json_text("own.detail", "condition").alias("car_condition"),
        "own.created_at",
        col("own.event_at").alias("status_at"),
        col("review.status").alias("last_review"),
        col("review.detail").alias("last_comment"),
        col("review.event_at").alias("last_reviewed_at"),
        "first_reviewer",
        col("event.status").alias("last_event"),
    )
