"""Tests for lead funnel inclusion and classification rules."""

from datetime import date

import pytest

from forecourt.jobs import assistant, leads
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import lead, log_record

APPROVED = {"lead_status": "APPROVED"}


def contract(*steps: str) -> dict:
    return {"contract": {f"{step}_on": "2026-01-15" for step in steps}}


@pytest.fixture
def check_ladder(spark, warehouse, output_dir):
    def assert_classification(column: str, cases: list[tuple[object, dict]]) -> None:
        source = warehouse(
            leads=[lead(n, **columns) for n, (_, columns) in enumerate(cases)]
        )
        actual = collect_by_key(
            leads.lead_funnel(spark, source, output_dir=output_dir), "lead_id", column
        )
        assert [actual[n] for n in range(len(cases))] == [
            expected for expected, _ in cases
        ]

    return assert_classification


def test_classifies_all_stages(check_ladder):
    check_ladder(
        "stage",
        [
            ("closed", {"lead_status": "CANCELLED", **contract("disbursed")}),
            ("disbursed", contract("disbursed", "last_signed")),
            ("awaiting_disbursement", contract("last_signed", "down_payment")),
            ("awaiting_contract", {**APPROVED, **contract("down_payment")}),
            ("awaiting_down_payment", {**APPROVED, "first_decision": "REJECTED"}),
            ("rejected", {"first_decision": "REJECTED"}),
            ("awaiting_documents", {"contract_id": None, **contract("disbursed")}),
            ("awaiting_check", {"profile": None}),
            ("failed_check", {"profile": "R"}),
        ],
    )


def test_classifies_all_formalization_stages(check_ladder):
    check_ladder(
        "formalization_stage",
        [
            ("closed", {"lead_status": "CANCELLED", "first_decision": "APPROVED"}),
            ("complete", contract("disbursed", "gps", "second_key", "signoff")),
            ("awaiting_inspection", contract("disbursed", "gps", "second_key")),
            (
                "awaiting_second_key",
                {"id_checked_on": "2026-01-11", **contract("disbursed")},
            ),
            ("awaiting_gps", contract("disbursed", "inspected", "second_key")),
            (
                "awaiting_signoff",
                contract("disbursed", "inspected", "second_key", "gps"),
            ),
            ("awaiting_disbursement", contract("last_signed")),
            (
                "conditioned",
                {"lead_status": "INCOMPLETE_DOCUMENT", "first_decision": "APPROVED"},
            ),
            ("restarted", {"lead_status": None, "first_decision": "APPROVED"}),
            (
                "restarted",
                {"decided_at": "2026-01-15 00:01", **contract("down_payment")},
            ),
            (
                "awaiting_signature",
                {"decided_at": "2026-01-15 00:00", **contract("down_payment")},
            ),
            ("awaiting_down_payment", APPROVED),
            (None, {}),
        ],
    )


def test_classifies_all_credit_tiers(check_ladder):
    tiers = {
        "AR": "rejected",
        "A1X": "tier_x",
        "A": "tier_a",
        "F2": "tier_f",
        "BA": "tier_b",
        "G_A": "tier_a",
        "R": "R",
        "b1": "b1",
        "": "",
        None: None,
    }
    check_ladder("tier", [(tier, {"profile": grade}) for grade, tier in tiers.items()])


def test_rejected_flag_is_null_without_decision(check_ladder):
    check_ladder(
        "rejected",
        [
            (True, {"lead_status": "REJECTED"}),
            (None, {}),
            (False, {"first_decision": "APPROVED"}),
        ],
    )


def test_agency_id_is_corrected_once_and_determines_funnel_inclusion(spark, warehouse):
    source = warehouse(
        agencies=[
            {"agency_id": "wrong", "correct_id": "right"},
            {"agency_id": "right", "correct_id": "further", "always_included": True},
        ],
        leads=[
            lead(1, agency_id="wrong", project="DIRECT"),
            lead(2, agency_id="wrong", project="BROKER"),
            lead(3, agency_id="wrong", project=None),
            lead(4, agency_id=None, project="BROKER", asset_id="700000001"),
        ],
    )
    milestones_df = leads.lead_milestones(spark, source)
    assert collect_by_key(milestones_df, "lead_id", "agency_id") == {
        1: "right",
        4: None,
    }


def test_funnel_filters_by_date_range_and_agency(spark, warehouse, output_dir):
    source = warehouse(
        agencies=[{"agency_id": "A", "agency_name": "North"}],
        leads=[lead(1), lead(2, agency_id="B"), lead(3, origin_date="2026-01-11")],
    )
    funnel_df = leads.lead_funnel(
        spark, source, end=date(2026, 1, 10), agency_name="North", output_dir=output_dir
    )
    assert collect_rows(funnel_df, "lead_id") == [(1,)]


def test_approval_expires_after_14_days(spark, warehouse):
    previously_approved = {"first_decision": "APPROVED", "lead_status": None}
    source = warehouse(
        leads=[
            lead(1, **APPROVED, decided_at="2026-01-02 00:00"),
            lead(2, **previously_approved, decided_at="2026-01-01 23:59"),
            lead(3, **previously_approved, decided_at="2026-01-02"),
            lead(4, **APPROVED, decided_at="2026-01-01", **contract("first_signed")),
        ]
    )
    as_of = date(2026, 1, 16)
    assert collect_by_key(
        leads.open_approvals(spark, source, as_of=as_of), "lead_id", "state"
    ) == {
        1: "in_flight",
        2: "expired",
    }
    assert collect_rows(leads.contract_ratio(spark, source, as_of=as_of)) == [
        ("A", 1, 1, 1, 0.5)
    ]


def test_cohort_excludes_approval_from_earlier_application(spark, warehouse):
    source = warehouse(leads=[lead(1, **APPROVED, decided_at="2025-12-31")])
    assert collect_rows(
        leads.lead_stages_by_cohort(spark, source), "handoffs", "approved"
    ) == [(1, 0)]
    assert collect_rows(leads.restarted_leads(spark, source), "gap_days") == [(10,)]


def test_conversation_step_counts_once_even_if_earlier_steps_are_skipped(
    spark, warehouse
):
    # The chat records are synthetic.
    source = warehouse(
        leads=[lead(1, user_id="U"), lead(2, user_id="U"), lead(3, profile=None)],
        finance_log=[
            log_record(1, "channel", "read", user_id="U"),
            log_record(2, "assistant", "handoff_completed", lead_id=1),
            log_record(
                3, "assistant", "handoff_completed", lead_id=1, detail='{"has_answered"'
            ),
            log_record(4, "assistant", None, lead_id=2, detail='{"has_answered": 1}'),
            log_record(5, "assistant", "conversation_started", lead_id=3),
        ],
    )
    assert collect_rows(assistant.conversation_funnel(spark, source)) == [
        (date(2026, 1, 1), 2, 2, 1, 0, 0, 0, 1, 0)
    ]
