"""Tests for lead joins against manually calculated results. The chat records are synthetic."""

from datetime import date, datetime

from forecourt.jobs import assistant, audits, leads
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import lead, log_record, opportunity, reservation, vehicle


def test_assistant_events_are_deduplicated_and_limited_to_credit_checked_partner_leads(
    spark, warehouse
):
    source = warehouse(
        leads=[
            lead(1),
            lead(2, profile=""),
            lead(3, profile=None),
            lead(4, project="FLEET"),
        ],
        finance_log=[
            *[log_record(1, "assistant", "message_sent", lead_id=1, detail="{")] * 2,
            log_record(2, "assistant", None, lead_id=2, created_at="2020-01-01"),
            *(log_record(10 + n, "assistant", "sent", lead_id=n) for n in (3, 4, 5)),
            log_record(4, "assistant", "sent", lead_id=None),
            log_record(3, "channel", "sent", lead_id=1),
        ],
    )
    assert collect_rows(assistant.assistant_events(spark, source)) == [
        (1, 1, "message_sent", "{", datetime(2026, 1, 10, 18)),
        (2, 2, None, None, datetime(2020, 1, 1)),
    ]


def test_channel_messages_are_deduplicated_and_filtered_by_tracking_start(
    spark, warehouse
):
    source = warehouse(
        leads=[
            lead(1, user_id="twice"),
            lead(2, user_id="twice"),
            lead(3, user_id="unchecked", profile=None),
            lead(4, user_id="fleet", project="FLEET"),
            lead(5, user_id=None),
        ],
        finance_log=[
            *[
                log_record(
                    1, "channel", "read", user_id="twice", created_at="2025-08-01"
                )
            ]
            * 2,
            log_record(
                2, "channel", "read", user_id="twice", created_at="2025-07-31 23:59"
            ),
            log_record(3, "assistant", "read", user_id="twice"),
            log_record(4, "channel", "read", user_id="unchecked"),
            log_record(5, "channel", "read", user_id="fleet"),
            log_record(6, "channel", "read", user_id=None),
        ],
    )
    messages_df = assistant.channel_messages(spark, source)
    assert collect_rows(messages_df) == [(1, "twice", "read", datetime(2025, 8, 1))]


def test_overview_has_one_row_per_lead_regardless_of_join_matches(spark, warehouse):
    training_tickets = [
        {"training_status": "TRAINING COMPLETED", "training_end": "5/1/2026"}
    ]
    commission = {"sheet": "history", "vin": "VIN", "project": "PARTNERS"}
    source = warehouse(
        agencies=[
            {"agency_id": "wrong", "correct_id": "A"},
            {"agency_id": "A", "agency_name": "Alpha", "tickets": training_tickets},
            {"agency_id": "nan", "tickets": training_tickets * 2},
        ],
        leads=[
            lead(
                1, agency_id="wrong", user_id="U", asset_id="7", contract={"vin": "VIN"}
            ),
            lead(2, agency_id="nan", user_id="U", project="FLEET"),
            lead(3, agency_id=None, profile=None),
        ],
        commissions=[
            {"row_id": 2, **commission},
            {"row_id": 1, "paid": "Si", **commission},
        ],
        finance_log=[
            log_record(1, "document", "OPEN", asset_id="7"),
            *(log_record(n, "assistant", "message_sent", lead_id=1) for n in (2, 3, 3)),
            log_record(4, "assistant", "message_sent", lead_id=2),
            *(log_record(n, "channel", "sent", user_id="U") for n in (5, 6, 7)),
        ],
    )
    trained_at = datetime(2026, 1, 5)
    assert collect_rows(leads.lead_overview(spark, source)) == [
        (
            1,
            "Alpha",
            "awaiting_documents",
            2,
            "awaiting_request",
            "in_review",
            2,
            3,
            trained_at,
        ),
        (2, None, "awaiting_documents", 0, None, None, 0, 3, None),
        (3, None, "awaiting_check", 0, None, None, 0, 0, None),
    ]


def test_booking_matches_earliest_contract_by_vin(spark, warehouse):
    contracts = [
        ("VIN-cash", None),
        ("VIN-cash", "2026-02-02"),
        ("VIN-cash", "2026-02-01"),
        ("VIN-cash", "2026-02-01"),
        ("VIN-financed", "2026-02-01"),
        ("VIN-unsigned", None),
        ("vin-unsigned", "2026-02-01"),
        ("", "2026-02-01"),
    ]
    payment_codes = {
        "cash": "141",
        "financed": "143",
        "unsigned": "141",
        "no vin": "141",
    }
    source = warehouse(
        reservations=[reservation(name) for name in payment_codes],
        opportunities=[
            opportunity(name, payment_code=code) for name, code in payment_codes.items()
        ],
        vehicles=[
            *map(vehicle, ("cash", "financed", "unsigned")),
            vehicle("no vin", vin=""),
        ],
        leads=[
            lead(n, contract={"vin": vin, "first_signed_on": day})
            for n, (vin, day) in enumerate(contracts)
        ],
    )
    matched_df = audits.booking_financing_match(spark, source)
    assert collect_by_key(matched_df, "reservation_id", *matched_df.columns[3:]) == {
        "cash": (4, 2, date(2026, 2, 1), True),
        "financed": (1, 4, date(2026, 2, 1), False),
        "unsigned": (1, None, None, False),
        "no vin": (0, None, None, False),
    }
