"""Hand-computed test cases for vehicle origin, sales types and source data quality."""

from datetime import date, timedelta

from forecourt.jobs import audits, bookings, demand, revenue, stock
from tests.support.results import collect_by_key, collect_result, collect_rows
from tests.support.rows import (
    booking_tables,
    listing,
    opportunity,
    posting,
    reservation,
    vehicle,
)


def receipt(stock_id: str, supplier: str = "A person", **columns) -> dict:
    return posting(1, stock_id, "Item Receipt", entity_name=supplier, **columns)


def supplied_vehicle(
    vehicle_id: str, stock_id: str, supply_date: str, **columns
) -> dict:
    columns = {"vehicle_type": "OWNED", "supply_country": "MX", **columns}
    return vehicle(vehicle_id, stock_id=stock_id, supply_date=supply_date, **columns)


def test_stock_origin_derives_each_flag_from_its_source(spark, warehouse):
    source = warehouse(
        ledger_entries=[
            *[receipt("1", "The RENTAL Fleet Ltd", stock_number=1.0)] * 2,
            receipt("2", "rental fleet"),
            receipt("3", "Lease Fleet", item_name="AUTO 3"),
            receipt("", stock_number=4.7, item_name="auto 4"),
            receipt("", item_name="AUTO  two spaces"),
            receipt("abroad", subsidiary="BR"),
            receipt("other account", account_number="401-001"),
            posting(1, "sold", "Invoice", account_number="116-001"),
        ],
        vehicles=[
            supplied_vehicle("1", "1", "2025-01-01"),
            supplied_vehicle("2", "2", "2024-12-31"),
            supplied_vehicle("2 abroad", "2", "2025-05-01", supply_country="BR"),
            supplied_vehicle("only supplied", "9", "2025-05-01"),
            vehicle("5", stock_id=" 5", vehicle_type="Third_Party"),
            vehicle("blank", stock_id="  "),
        ],
        listings=[
            listing("6", stock_id="6", dealer_name="Fleet Outlet Sur"),
            listing("7", stock_id="7", dealer_name="fleet outlet"),
            listing(
                "8", stock_id="8", dealer_name="Fleet Outlet", business_unit="retail"
            ),
        ],
    )
    rows = collect_result(stock.stock_origin(spark, source)).dicts()
    assert {
        row.pop("stock_id"): {flag for flag in row if row[flag]} for row in rows
    } == {
        "1": {"bought", "from_rental", "rental_recent", "bought_by_number"},
        "2": {"bought", "from_rental"},
        "3": {"bought", "from_lease"},
        "4": {"bought_by_number"},
        " 5": {"typed"},
        "6": {"fleet_listed"},
    }
    assert not any(None in row.values() for row in rows)


def test_fleet_purchase_is_counted_once_using_first_supply_record(spark, warehouse):
    source = warehouse(
        ledger_entries=[
            receipt("1", "Rental Fleet"),
            receipt("1", "Lease Fleet"),
            receipt("2", "Lease Fleet"),
            *[receipt("3")] * 2,
            receipt("4"),
            receipt("abroad"),
        ],
        vehicles=[
            supplied_vehicle("b", "1", "2025-02-10", supply_offer="later id"),
            supplied_vehicle("a", "1", "2025-02-10", supply_offer="instant"),
            supplied_vehicle("too old", "2", "2024-12-31", supply_offer="instant"),
            supplied_vehicle("d", "2", "2025-01-01"),
            supplied_vehicle("c", "2", "2025-03-01"),
            *(
                supplied_vehicle(key, key, "2025-02-28")
                for key in ("3", "4", "not bought")
            ),
            supplied_vehicle("abroad", "abroad", "2025-02-01", supply_country="BR"),
        ],
    )
    assert collect_rows(stock.fleet_purchases(spark, source)) == [
        (date(2025, 1, 1), "lease", "unknown", 1),
        (date(2025, 2, 1), "other", "unknown", 2),
        (date(2025, 2, 1), "rental", "instant", 1),
    ]


def test_prior_client_pairs_are_normalized_without_date_or_staff_filters(
    spark, warehouse
):
    def make_reservation(reservation_id: str, email: str | None, **columns) -> dict:
        return reservation(
            reservation_id, **{"vehicle_id": "car", "email": email, **columns}
        )

    source = warehouse(
        vehicles=[
            vehicle("car", vin=" abc ", vehicle_type="THIRD_PARTY"),
            vehicle("own", vehicle_type="OWNED"),
            vehicle("no vin", vin=""),
        ],
        reservations=[
            make_reservation("1", " ÑU@example.com "),
            make_reservation("2", "ñu@example.com", is_deleted="false"),
            make_reservation("3", "ann@staff.example", created_at="2020-01-01"),
            make_reservation("4", " "),
            make_reservation("5", None),
            make_reservation("6", "deleted@example.com", is_deleted="true"),
            make_reservation("7", "abroad@example.com", country="76"),
            reservation("own"),
            reservation("no vin"),
        ],
    )
    pairs = collect_rows(bookings.prior_client_pairs(spark, source))
    assert pairs == [
        ("ABC", ""),
        ("ABC", "ann@staff.example"),
        ("ABC", "ñu@example.com"),
    ]


def test_sales_type_uses_first_matching_rule(spark, warehouse):
    def backdate_supply(held_days: int) -> dict:
        return {"supply_date": date(2026, 1, 10) - timedelta(held_days)}

    cases = [
        (
            {"supply_offer": "seven_days", "supply_deal": "Deals Rental"},
            False,
            "seven_days",
        ),
        ({"supply_deal": "Bulk DEALS RENTAL"}, False, "rental_deal"),
        ({"supply_deal": "Rental bulk"}, False, "rental_bulk"),
        ({"supply_deal": "BULK", "supply_type": "B2B"}, False, "bulk"),
        ({"supply_type": "B2B", **backdate_supply(1)}, False, "trade"),
        (
            {"supply_type": "B2B", "supply_deal": "Oportunidad", **backdate_supply(-3)},
            False,
            "fast",
        ),
        (backdate_supply(30), False, "fast"),
        (backdate_supply(30), True, "other"),
        (backdate_supply(31), False, "aging"),
        (backdate_supply(170), True, "aging"),
        (backdate_supply(171), True, "overaged"),
        ({}, False, "retail"),
    ]
    closed_won = {"stage": "Closed Won", "close_date": "2026-02-01"}
    source = warehouse(
        vehicles=[vehicle(str(n), **supply) for n, (supply, *_) in enumerate(cases)],
        reservations=[
            reservation(str(n)) for n in [*range(len(cases)), "not delivered"]
        ],
        opportunities=[
            opportunity(str(n), b2b=str(b2b), **closed_won)
            for n, (_, b2b, _) in enumerate(cases)
        ],
    )
    sales_types = collect_by_key(
        revenue.sales_types(spark, source), "reservation_id", "sales_type", "held_days"
    )
    assert [sales_types.pop(str(n))[0] for n in range(5)] == [
        case[2] for case in cases[:5]
    ]
    assert sales_types == {
        str(n): (cases[n][2], days)
        for n, days in enumerate([-3, 30, 30, 31, 170, 171, None], 5)
    }


def test_opportunity_origin_flags_per_vehicle_of_interest(spark, warehouse):
    interests = [
        {"vehicle_id": key} for key in "dealer dealer lease padded own gone".split()
    ]
    owned = {"vehicle_type": "OWNED"}
    source = warehouse(
        opportunities=[
            opportunity("abroad", country="76", b2b="TRUE", interests=interests),
            opportunity("plain", interests=[{"vehicle_id": "rental"}]),
        ],
        vehicles=[
            vehicle("dealer"),
            vehicle("lease", stock_id="2", vin="", **owned),
            vehicle("padded", stock_id="2 ", **owned),
            vehicle("own", stock_id="3", **owned),
            vehicle("rental", stock_id="4", **owned),
        ],
        ledger_entries=[
            receipt("2", "Lease Fleet"),
            receipt("3"),
            receipt("4", "Rental Fleet"),
        ],
        listings=[listing(vin, vin=vin) for vin in ("VIN-dealer", "", "vin-rental")],
    )
    assert collect_rows(demand.opportunity_origin_flags(spark, source)) == [
        ("abroad", "dealer", "1001", False, False, True, True, True),
        ("abroad", "lease", "2", False, True, False, False, True),
        ("plain", "rental", "4", True, False, False, False, False),
    ]


def test_booking_details_include_vehicle_origin_and_stage(spark, warehouse):
    source = warehouse(
        reservations=[reservation("known", origin="web"), reservation("orphan")],
        vehicles=[vehicle("known", make="Ava", model="Tour", model_year=2021)],
        opportunities=[opportunity("known", stage="Negotiation")],
    )
    details_df = bookings.booking_details(spark, source)
    assert collect_by_key(
        details_df, "reservation_id", "make", "model", "model_year", "origin", "stage"
    ) == {
        "known": ("Ava", "Tour", 2021, "web", "Negotiation"),
        "orphan": (None,) * 5,
    }


def test_source_audit_counts_applicable_and_failed_records_per_check(spark, warehouse):
    tables = booking_tables(
        listed={"delivered_on": "2026-01-10"},
        early={"delivered_on": "2026-01-09"},
        open={},
    )
    completed_transfers = [
        {"status": "Complete", "country": "484", "activity_at": "2026-01-20"}
    ]
    tables["reservations"] += [reservation("only by its stock id", stock_id="1009")]
    tables["opportunities"] += [
        opportunity("handed over", stage="Closed Won", transfers=completed_transfers),
        opportunity("closed", stage="Closed Won", close_date="2026-01-20"),
        opportunity("undated", stage="Closed Won"),
    ]
    tables["vehicles"] += [
        vehicle("restocked", vin="VIN-listed", stock_id="4001"),
        vehicle("no stock", vin="VIN-early", stock_id=None),
        vehicle("no vin", vin=""),
    ]
    source = warehouse(
        **tables,
        listings=[
            listing("L", vin="VIN-listed", stock_id="1", dealer_name="Fleet Outlet")
        ],
        ledger_entries=[
            receipt("1", "Rental Fleet"),
            receipt("2", "Rental Fleet"),
            receipt("3"),
        ],
        guide_prices=[
            {"guide_price": price} for price in (10_000, 10_000, "10000.01", None)
        ],
    )
    assert collect_by_key(
        audits.source_fault_audit(spark, source), "check_name", "checked", "failed"
    ) == {
        "vin_mismatch": (3, 2),
        "unclassified": (4, 1),
        "delivery_before_booking": (2, 1),
        "won_without_transfer": (3, 2),
        "vin_with_many_stocks": (3, 1),
        "rental_missed_by_dealer_name": (2, 1),
        "corrupt_guide_price": (3, 2),
    }
