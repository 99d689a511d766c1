"""Tests for agency onboarding, commissions and document files."""

from datetime import date, datetime

from forecourt.jobs import agencies, paperwork
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import lead, log_record


def test_onboarding_uses_latest_ticket_or_waiver(spark, warehouse, output_dir):
    training_fields = {
        "training_status": "TRAINING COMPLETED",
        "training_start": "3/2/2026 12:00:59",
    }
    source = warehouse(
        agencies=[
            {
                "agency_id": "A",
                "ticket_waived": True,
                "tickets": [{"issue_key": "undated"}],
            },
            {
                "agency_id": "typo",
                "correct_id": "A",
                "tickets": [
                    {"issue_key": "january", "opened": "1/2/2026"},
                    {"issue_key": "february", "opened": "2/1/2026", **training_fields},
                ],
            },
            {"agency_id": "nan", "tickets": [{"issue_key": "x"}, {"issue_key": "y"}]},
            {"agency_id": "B", "ticket_waived": True, "tickets": []},
        ]
    )
    onboarding_df = agencies.agency_onboarding(spark, source, output_dir=output_dir)
    assert collect_by_key(onboarding_df, "issue_key", "agency_id") == {
        "february": "A",
        "x": "nan",
        "y": "nan",
        "no_ticket": "B",
    }
    written_df = spark.read.parquet(f"{output_dir}/agency_onboarding")
    assert collect_by_key(written_df, "issue_key", "total_days")["february"] == 2.5


def test_agency_is_inactive_after_30_days_and_churned_after_90(spark, warehouse):
    last_lead_dates = {
        "30": "2026-03-02",
        "31": "2026-03-01",
        "91": "2025-12-31",
        "undated": None,
    }
    source = warehouse(
        agencies=[{"agency_id": agency} for agency in [*last_lead_dates, "no leads"]],
        leads=[
            lead(n, agency_id=agency, origin_date=day)
            for n, (agency, day) in enumerate(last_lead_dates.items())
        ],
    )
    activity_df = agencies.agency_activity(spark, source, as_of=date(2026, 4, 1))
    assert collect_by_key(
        activity_df, "agency_id", "leads_30d", "inactive", "churned"
    ) == {
        "30": (1, False, False),
        "31": (0, True, False),
        "91": (0, True, True),
        "undated": (0, False, False),
        "no leads": (0, True, True),
    }


def test_bad_field_count_ignores_empty_cells(spark, warehouse):
    # The malformed values are synthetic.
    cells = {"financed_amount": "$1", "contract_date": "31/2/2026", "paid_date": "nan"}
    source = warehouse(
        commissions=[{"row_id": 1, "sheet": "active", "loaded_date": " ", **cells}]
    )
    assert collect_rows(
        paperwork.commission_sheet_load(spark, source), "bad_fields"
    ) == [(2,)]


def test_history_sheet_takes_precedence_over_active_sheet(spark, warehouse, output_dir):
    sheet_rows = [
        ("active", "moved", {}),
        (
            "history",
            "moved",
            {"paid": "Si", "requested_date": "1/2/2026", "paid_date": "4/2/2026"},
        ),
        ("active", None, {"paid": "Si"}),
        ("history", None, {"invoice_received": "Recibida"}),
        ("active", "released", {}),
        ("files", "released", {"released_date": "2026-01-01"}),
        ("files", "released", {}),
        ("active", "other project", {"invoice_requested": "Si"}),
        ("history", "other project", {"project": "FLEET"}),
    ]
    source = warehouse(
        commissions=[
            {"row_id": n, "sheet": sheet, "vin": vin, "project": "PARTNERS", **cells}
            for n, (sheet, vin, cells) in enumerate(sheet_rows)
        ]
    )
    status_df = paperwork.commission_status(spark, source, output_dir=output_dir)
    assert collect_by_key(status_df, "row_id", "status") == {
        1: "paid",
        2: "not_released",
        3: "awaiting_payment",
        4: "awaiting_request",
        7: "awaiting_invoice",
    }
    written_df = spark.read.parquet(f"{output_dir}/commission_status")
    assert collect_by_key(written_df, "row_id", "payment_days")[1] == 3


def test_review_with_null_timestamp_is_neither_first_nor_latest(spark, warehouse):
    def make_review(record_id: int, name: str, event_at: str | None) -> dict:
        return log_record(
            record_id, "review", name, actor=name, document_id=1, event_at=event_at
        )

    records = [
        log_record(1, "document", "OPEN", event_at="2026-01-01 05:00"),
        make_review(2, "undated", None),
        make_review(3, "late", "2026-01-03"),
        make_review(4, "early", "2026-01-02"),
        log_record(5, "review", "orphan", document_id=99),
    ]
    reviews_df = paperwork.document_reviews(spark, warehouse(finance_log=records * 2))
    assert collect_rows(reviews_df, "status_at", "first_reviewer", "last_review") == [
        (datetime(2025, 12, 31, 23), "early", "late")
    ]


def test_classifies_all_file_states(spark, warehouse, output_dir):
    states = {
        "conditioned": ("OPEN", "CONDITIONED", None),
        "in_review": ("IN_REVIEW", "APPROVED", None),
        "approved": ("CLOSED", "PENDING", "APPROVE"),
        "restarted": ("CANCELLED", "REJECT", "RESET"),
        "rejected": ("CLOSED", "REJECT", "RESET"),
        "cancelled": (None, None, None),
    }
    records = []
    for n, (state, (status, review, event)) in enumerate(states.items(), start=1):
        records += [
            log_record(n, "document", status, asset_id=state),
            log_record(10 + n, "review", review, document_id=n),
            log_record(20 + n, "document_event", event, document_id=n),
            log_record(
                30 + n, "document", "OPEN", asset_id=state, created_at="2025-01-01"
            ),
        ]
    source = warehouse(finance_log=records)
    status_df = paperwork.vehicle_file_status(spark, source, output_dir=output_dir)
    assert collect_by_key(status_df, "asset_id", "file_state") == {
        state: state for state in states
    }
