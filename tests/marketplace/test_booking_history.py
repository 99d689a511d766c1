"""Tests for bookings from the history system, with manually calculated expected results."""

from datetime import date
from functools import partial

from forecourt.jobs import booking_figures, bookings
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import opportunity, posting, reservation, stock_day, vehicle

january = partial(date, 2026, 1)


def history_entry(booking_id: str, **fields) -> dict:
    return {
        "booking_id": booking_id,
        "stock": 1001.0,
        "email": "client@example.com",
        "car_type": "THIRD_PARTY",
        "booked_on": "2026-01-01",
        **fields,
    }


def test_funnel_filters_and_enriches_history_entries(spark, warehouse):
    history = [
        history_entry("too early", booked_on="2025-08-31"),
        history_entry(
            "first day", booked_on="2025-09-01", b2b=0, payment="Cash payment"
        ),
        history_entry("business", b2b=1),
        history_entry("no email", email=None),
        history_entry("staff", email="Ann@Staff.example"),
        history_entry("dealer car", stock=1001.9, payment="Financing"),
        history_entry("rental car", stock=7.0, car_type="OWNED", payment="Barter"),
        history_entry("old rental car", stock=8.0, car_type="OWNED"),
        history_entry("no stock", stock=float("nan")),
    ]
    source = warehouse(
        opportunities=[opportunity("O", history=history)],
        ledger_entries=[
            posting(1, n, "Item Receipt", entity_name="Rental Fleet") for n in "78"
        ],
        vehicles=[
            vehicle("7 again", stock_id="7", supply_date="2025-03-01"),
            vehicle("7", stock_id="7", supply_country="MX", supply_date="2025-01-01"),
            vehicle("8", stock_id="8", supply_country="MX", supply_date="2024-12-31"),
        ],
        inventory_days=[
            *[stock_day("1001", "2026-01-01", region_name="Sur cdmx")] * 2,
            stock_day("1001", "2025-09-02", region_name="Other day"),
            stock_day("7", "2026-01-01", region_name="Monterrey"),
        ],
    )
    funnel_df = bookings.booking_history_funnel(spark, source)
    assert collect_rows(
        funnel_df, "entry_no", "stock_id", "payment", "purchased_on", "region"
    ) == [
        (2, "1001", "cash", None, None),
        (6, "1001", "financed", None, "CDMX"),
        (7, "7", "Barter", date(2025, 1, 1), "Monterrey"),
        (9, None, None, None, None),
    ]


def test_final_dates_fall_back_only_for_won_or_lost_sales(spark, warehouse):
    won = {"stage": "cerrada ganada (web)"}
    lost = {"status": "CLOSED LOST"}
    declared = {"declared_on": "2026-01-04"}
    returned = {"returned_on": "2026-01-07"}
    cases = {
        "completed": (
            won,
            {"completed_on": "2026-01-02", "delivered_on": "2026-01-03"},
        ),
        "delivered": (won, {"delivered_on": "2026-01-03", **declared}),
        "declared": ({"status": "Closed Won"}, declared),
        "won": (won, returned),
        "cancelled": (
            lost,
            {"cancelled_on": "2026-01-05", "sale_cancelled_on": "2026-01-06"},
        ),
        "sale cancelled": (lost, {"sale_cancelled_on": "2026-01-06", **returned}),
        "returned": ({"stage": "Cerrada Perdida"}, returned),
        "lost": (lost, declared),
        "no sale": ({**won, **lost, "record_type": "Compra"}, declared | returned),
        "won in passing": ({"stage": "Nearly Closed Won"}, declared),
    }
    opportunities = [
        opportunity(
            name,
            close_date="2026-01-09",
            history=[history_entry(name, **dates)],
            **state
        )
        for name, (state, dates) in cases.items()
    ]
    funnel_df = bookings.booking_history_funnel(
        spark, warehouse(opportunities=opportunities)
    )
    assert collect_by_key(
        funnel_df, "booking_id", "final_delivery", "final_cancel"
    ) == {
        "completed": (january(2), None),
        "delivered": (january(3), None),
        "declared": (january(4), None),
        "won": (january(9), None),
        "cancelled": (None, january(5)),
        "sale cancelled": (None, january(6)),
        "returned": (None, january(7)),
        "lost": (None, january(9)),
        "no sale": (None, None),
        "won in passing": (None, None),
    }


def test_sell_through_excludes_resales_and_classifies_cancellations(spark, warehouse):
    delivered = {"delivered_on": "2026-01-20"}
    cancelled = {"cancelled_on": "2026-01-20"}
    history = [
        history_entry("superseded", **cancelled),
        history_entry("buyback", stock=4001.0, booked_on="2026-01-02", **delivered),
        history_entry(
            "resale", stock=4001.0, email="stranger@example.com", **delivered
        ),
        history_entry("real", email="other@example.com", **cancelled),
        history_entry("without a VIN", stock=1002.0, **cancelled),
    ]
    source = warehouse(
        opportunities=[opportunity("O", history=history)],
        vehicles=[
            vehicle("dealer", vin="VIN"),
            vehicle("own", stock_id="4001", vin="VIN"),
        ],
        reservations=[reservation("dealer")],
        ledger_entries=[posting(1, "4001", "Item Receipt")],
    )
    metrics_df = booking_figures.history_sell_through(spark, source)
    columns = "delivered", "cancelled", "technical", "unidentified", "gross_rate"
    assert collect_rows(metrics_df, *columns) == [(1, 1, 1, 1, 50.0)]
    assert booking_figures.history_sell_through(
        spark, source, end=january(19)
    ).isEmpty()
