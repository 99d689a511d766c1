"""Tests for the rules that transform reservations into classified bookings."""

from datetime import date
from hashlib import sha256
from itertools import product
from unittest.mock import patch

import pytest

from forecourt import Warehouse
from forecourt.jobs import booking_figures
from forecourt.jobs import bookings as jobs
from forecourt.plans.marketplace import bookings, history
from forecourt.plans.marketplace.classification import with_category, with_same_client
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import collect_by_key, collect_result, collect_rows
from tests.support.rows import (
    booking_tables,
    listing,
    opportunity,
    posting,
    reservation,
    vehicle,
)


def transfer(activity_at: str | None, **fields) -> dict:
    return {
        "status": "Complete",
        "country": "484",
        "activity_at": activity_at,
        **fields,
    }


@pytest.fixture
def bought_in_car(warehouse) -> str:
    """Build a buyback: a booked dealer car is purchased, rebooked as owned stock and delivered."""
    return warehouse(
        vehicles=[
            vehicle("as dealer stock", stock_id="1001", vin="VIN"),
            vehicle("as own stock", stock_id="4001", vin="VIN", vehicle_type="OWNED"),
        ],
        listings=[
            listing(
                "L", vin="VIN", dealer_name="Fleet Outlet", zone_name="Outlet - Sur"
            )
        ],
        ledger_entries=[
            posting(1, "4001", "Item Receipt", entity_name="A RENTAL Fleet")
        ]
        * 2,
        reservations=[
            reservation("as dealer stock", email=" Client@Example.com "),
            reservation("as own stock", stock_id="4001", created_at="2026-01-20 18:00"),
        ],
        opportunities=[
            opportunity("as dealer stock", history=[{"cancelled_on": "2026-01-20"}]),
            opportunity(
                "as own stock", stage="Cerrada Ganada", close_date="2026-02-02"
            ),
        ],
    )


def test_buyback_deduplicates_to_one_booking_without_cancellation(spark, bought_in_car):
    (booking,) = collect_result(
        bookings.unique_bookings(Warehouse(spark, bought_in_car))
    ).dicts()
    assert booking == booking | {
        "reservation_id": "as own stock",
        "attempts": 2,
        "first_booked_on": date(2026, 1, 10),
        "category": "buyback",
        "dealer_group": "rental",
        "channel": "fleet",
        "region": "Sur",
        "delivered_on": date(2026, 2, 2),
        "cancelled_on": None,
    }


def test_cancellation_under_old_stock_id_is_technical(spark, bought_in_car):
    metrics_df = booking_figures.effective_sell_through(spark, bought_in_car)
    assert collect_by_key(
        metrics_df, "month_start", "delivered", "cancelled", "technical"
    ) == {
        date(2026, 1, 1): (0, 0, 1),
        date(2026, 2, 1): (1, 0, 0),
    }


def test_cancellation_missing_email_or_vin_is_unidentified(spark, warehouse):
    cancelled = {"cancelled_on": "2026-01-20"}
    tables = booking_tables(
        real=cancelled,
        no_email={**cancelled, "email": None},
        no_vin={**cancelled, "stock_id": "1002", "vehicle_id": None},
    )
    metrics_df = booking_figures.effective_sell_through(spark, warehouse(**tables))
    assert collect_rows(metrics_df, "cancelled", "technical", "unidentified") == [
        (1, 0, 2)
    ]


def test_buyback_detection_uses_reservations_excluded_from_bookings(spark, warehouse):
    source = warehouse(
        vehicles=[
            vehicle("before launch", vin=" vin "),
            vehicle("own", stock_id="4001", vin="VIN", vehicle_type="OWNED"),
        ],
        listings=[listing("L", vin="VIN")],
        ledger_entries=[posting(1, "4001", "Item Receipt")],
        reservations=[
            reservation("before launch", created_at="2025-06-01"),
            reservation(
                "also early", vehicle_id="own", stock_id="4001", created_at="2025-06-02"
            ),
            reservation("own", stock_id="4001"),
            reservation(
                "stranger", vehicle_id="own", stock_id="4001", email="b@example.com"
            ),
        ],
        opportunities=[opportunity("also early", stage="Closed Won")],
    )
    unique_df = bookings.unique_bookings(Warehouse(spark, source))
    assert collect_by_key(
        unique_df, "reservation_id", "category", "attempts", "first_booked_on"
    ) == {
        "own": ("buyback", 1, date(2026, 1, 10)),
        "stranger": ("resale", 1, date(2026, 1, 10)),
    }


def test_delivery_under_new_stock_id_is_matched_by_vin(spark, bought_in_car):
    deliveries_df = jobs.deliveries_by_vin(spark, bought_in_car)
    assert collect_by_key(deliveries_df, "stock_id", "sold_stock_id", "restocked") == {
        "1001": ("4001", True)
    }


def test_booking_master_keeps_only_valid_client_reservations_since_launch(
    spark, warehouse
):
    source = warehouse(
        reservations=[
            reservation("at launch", created_at="2025-07-01 00:00"),
            reservation("no email", email=None),
            reservation("before launch", created_at="2025-06-30 23:59"),
            reservation("staff", email="Someone@STAFF.example"),
            reservation("deleted", is_deleted="true"),
            reservation("abroad", country="76"),
            reservation("own stock", stock_id="4001"),
        ]
    )
    master_df = bookings.booking_master(Warehouse(spark, source))
    assert collect_by_key(master_df, "reservation_id", "booked_on", "won", "typed") == {
        "at launch": (date(2025, 6, 30), False, False),
        "no email": (date(2026, 1, 10), False, False),
    }


def test_deduplication_prefers_won_attempt_over_later_lost_attempt(spark, warehouse):
    source = warehouse(
        reservations=[reservation("won"), reservation("lost", created_at="2026-03-01")],
        opportunities=[opportunity("won", stage="Closed Won")],
    )
    unique_df = bookings.unique_bookings(Warehouse(spark, source))
    assert collect_rows(unique_df, "reservation_id", "vin", "attempts") == [
        ("won", None, 2)
    ]


def test_delivery_date_uses_highest_priority_source(spark, warehouse):
    won = {"stage": "closed won", "close_date": "2026-01-04"}
    delivered = {"delivered_on": "2026-01-03"}
    completed = {**delivered, "completed_on": "2026-01-02"}
    open_transfer = transfer("2025-01-01", status="Open")
    transfers = [transfer(None), transfer("2026-01-02 05:30"), open_transfer]
    source = warehouse(
        opportunities=[
            opportunity("1", **won, history=[completed], transfers=transfers),
            opportunity(
                "2", **won, history=[completed, None], transfers=[transfer(None)]
            ),
            opportunity("3", **won, history=[delivered, completed]),
            opportunity("4", **won, history=[]),
            opportunity("5", close_date="2026-01-04"),
        ]
    )
    assert collect_by_key(
        jobs.opportunity_outcomes(spark, source), "delivery_source", "delivered_on"
    ) == {
        "transfer": date(2026, 1, 1),
        "completed": date(2026, 1, 2),
        "delivered": date(2026, 1, 3),
        "closed": date(2026, 1, 4),
        None: None,
    }


def test_classification_covers_all_flag_combinations(spark, warehouse):
    src = Warehouse(
        spark, warehouse(vehicles=[vehicle("R")], reservations=[reservation("R")])
    )
    flags = ["bought", "typed", "vin_listed", "b2b"]
    cases_df = spark.createDataFrame(
        list(
            product(["client@example.com", "other@example.com"], *[[True, False]] * 4)
        ),
        ["email", *flags],
    ).selectExpr("*", "' vin-r' AS vin", "false AS from_rental", "false AS from_lease")

    categorized_rows = with_category(with_same_client(cases_df, src)).collect()

    assert len(categorized_rows) == 32
    for row in categorized_rows:
        same_client = row.email == "client@example.com"
        expected = ("unclassified", "unclassified")
        if row.bought and same_client:
            expected = ("buyback_b2b" if row.b2b else "buyback", "core")
        elif row.bought:
            expected = ("resale_b2b" if row.b2b else "resale", "affiliated")
        elif row.typed or row.vin_listed:
            expected = ("dealer_b2b", "affiliated") if row.b2b else ("dealer", "core")
        assert (row.category, row.bucket) == expected


def test_dealer_is_resolved_by_vin_then_stock_id_then_origin(spark, warehouse):
    source = warehouse(
        **booking_tables(a={}, b={}, c={"stock_id": "1003"}, d={"stock_id": "1004"}),
        listings=[
            listing("1", vin="VIN-a", stock_id="9", dealer_name="By VIN"),
            listing("2", dealer_name="By stock", updated_at="2026-01-01"),
            listing("3", dealer_name="Undated"),
            listing("4", dealer_name=None, updated_at="2026-02-01"),
        ],
        ledger_entries=[
            posting(1, "1003", "Item Receipt", entity_name="Lease Fleet SA")
        ],
    )
    assert collect_by_key(
        jobs.booking_dealers(spark, source), "reservation_id", "dealer"
    ) == {
        "a": "By VIN",
        "b": "By stock",
        "c": "Lease Fleet",
        "d": "unclassified",
    }


def test_returns_file_sets_end_date_of_matching_booking(spark, warehouse, tmp_path):
    returns_path = tmp_path / "returns.csv"
    returns_path.write_text(
        "stock_id,email,returned_on\n"
        "1001,client@example.com,2026-03-01\n"
        "1001,client@example.com,2026-03-02\n"
    )
    source = warehouse(
        **booking_tables(
            match={"returned_on": "2026-04-01"}, resold={"email": "next@example.com"}
        )
    )
    unique_df = bookings.unique_bookings(
        Warehouse(spark, source, returns_file=str(returns_path))
    )
    assert collect_by_key(unique_df, "reservation_id", "ended_on", "active") == {
        "match": (date(2026, 3, 2), False),
        "resold": (None, True),
    }


def test_effective_bookings_is_idempotent(spark, warehouse):
    effective_df = jobs.effective_bookings(
        spark, warehouse(**generate_edge_case_tables(seed=4))
    )
    assert collect_result(
        bookings.get_effective_bookings(effective_df)
    ) == collect_result(effective_df)


class TestHistoryMigration:
    @pytest.fixture
    def source(self, warehouse):
        entry = {
            "stock": 10_000_000_001.0,
            "email": " Ñ@example.com",
            "payment": "Financing",
        }
        return warehouse(
            opportunities=[opportunity("O", history=[entry, None]), opportunity("P")]
        )

    def test_hashes_emails_and_renames_columns(self, spark, source, output_dir):
        migrated_df = jobs.booking_history_migration(
            spark, source, renames={"payment": "how_paid"}, output_dir=output_dir
        )
        assert collect_by_key(
            migrated_df, "entry_no", "stock_id", "email_hash", "how_paid"
        ) == {
            1: (
                "10000000001",
                sha256(" Ñ@example.com".encode()).hexdigest(),
                "Financing",
            ),
            2: (None, None, None),
        }

    def test_rejects_rename_of_unknown_column(self, spark, source, output_dir):
        with pytest.raises(ValueError, match="cannot rename"):
            jobs.booking_history_migration(
                spark, source, renames={"x": "y"}, output_dir=output_dir
            )

    def test_raises_on_row_count_mismatch(self, spark, source, output_dir):
        with (
            patch.object(history, "migrated_history", return_value=spark.range(1)),
            pytest.raises(RuntimeError, match="2 entries, but 1"),
        ):
            jobs.booking_history_migration(spark, source, output_dir=output_dir)
