"""Tests for booking, price and vehicle drill-downs, with manually calculated expected results."""

from datetime import date

from forecourt.jobs import booking_figures, bookings, prices, reports
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import (
    booking_tables,
    listing,
    offer,
    opportunity,
    posting,
    reservation,
    stock_day,
    vehicle,
)


def january(day: int) -> date:
    return date(2026, 1, day)


def test_booking_detail_maps_each_attempt_to_its_deduplicated_booking(
    spark, warehouse, output_dir
):
    source = warehouse(
        listings=[listing("L")],
        vehicles=[
            vehicle("listed", vin="V", vehicle_type="THIRD_PARTY", make=" ava"),
            vehicle("bought", vin="V", vehicle_type="OWNED", stock_id="1009"),
        ],
        ledger_entries=[posting(1, "1009", "Item Receipt")],
        reservations=[
            reservation("won", vehicle_id="listed"),
            reservation(
                "later",
                vehicle_id="bought",
                stock_id="1009",
                created_at="2026-02-01",
                email=" Client@example.com",
            ),
            reservation(
                "other", vehicle_id="bought", stock_id="1009", email="other@example.com"
            ),
            reservation("blank1", email=None),
            reservation("blank2", email=None),
            reservation(
                "before_the_launch", vehicle_id="listed", created_at="2025-06-01"
            ),
        ],
        opportunities=[
            opportunity(
                "won",
                stage="Closed Won",
                close_date="2026-01-12",
                payment_code="150",
                country="76",
            )
        ],
    )
    detail_df = bookings.booking_detail(spark, source, output_dir=output_dir)

    assert collect_by_key(
        detail_df, "reservation_id", "counted_as", "is_counted", "category", "dealer"
    ) == {
        "won": ("won", True, "dealer", "North Cars"),
        "later": ("won", False, "buyback", "Fleet Outlet"),
        "other": ("other", True, "resale", "unclassified"),
        "blank1": ("blank2", False, "dealer", "North Cars"),
        "blank2": ("blank2", True, "dealer", "North Cars"),
    }
    columns = "make", "vehicle_type", "close_date", "payment_code", "delivery_source"
    stored = collect_by_key(
        spark.read.parquet(f"{output_dir}/booking_detail"), "reservation_id", *columns
    )
    assert stored["won"] == (" ava", "THIRD_PARTY", january(12), "150", "closed")
    assert stored["blank1"] == (None,) * 5


def test_cohort_breakdown_covers_four_dimensions_and_includes_later_outcomes(
    spark, warehouse
):
    tables = booking_tables(
        sold={"delivered_on": "2026-03-01"},
        lost={"cancelled_on": "2026-02-01"},
        waiting={},
    )
    tables["opportunities"][0]["payment_code"] = "141"
    cohorts_df = booking_figures.cohort_breakdown(spark, warehouse(**tables))
    columns = "month_start", "bookings", "still_active", "gross_rate", "mature"
    assert collect_rows(cohorts_df, "dimension", "label", *columns) == [
        ("category", "dealer", january(1), 3, 1, 50.0, True),
        ("dealer", "unclassified", january(1), 3, 1, 50.0, True),
        ("hub_type", "partner", january(1), 3, 1, 50.0, True),
        ("payment", "cash", january(1), 1, 0, 100.0, True),
        ("payment", "unknown", january(1), 2, 1, 0.0, True),
    ]


def test_price_spell_ends_when_daily_closing_price_changes(spark, warehouse):
    offers = [
        offer(200, "2026-01-05"),
        offer(999, "2026-01-07 09:00"),
        offer(200, "2026-01-07 10:00"),
        offer(150, "2026-01-10"),
        offer("n/d", "2026-01-11"),
        offer(1, "2026-01-12"),
        offer(50, "2026-01-20"),
        offer(7, None),
    ]
    source = warehouse(
        listings=[
            listing("1", offers=offers),
            listing("2", business_unit="retail", offers=[offer(0, "2026-01-12")]),
            listing("3", stock_id="1003", status="SOLD", offers=[offer(30)]),
            listing("never_booked", stock_id="1004", status="SOLD", offers=[offer(40)]),
        ],
        reservations=[reservation("R", stock_id="1003")],
    )
    spells_df = prices.price_spell_demand(spark, source)
    assert collect_by_key(
        spells_df, "from_on", "stock_id", "to_on", "price", "change_pct"
    ) == {
        january(5): ("1001", january(9), 200, None),
        january(10): ("1001", january(11), 150, -25.0),
        january(12): ("1001", january(19), 0, -100.0),
        january(20): ("1001", None, 50, None),
        january(1): ("1003", None, 30, None),
    }


def test_demand_is_attributed_to_effective_price_and_ignored_before_first_price(
    spark, warehouse
):
    offers = [
        offer(200, "2026-01-05"),
        offer(150, "2026-01-10 23:00"),
        offer(90, "2026-03-01"),
    ]
    source = warehouse(
        listings=[listing("1", offers=offers)],
        vehicles=[vehicle("V")],
        inventory_days=[
            stock_day("1001", "2026-01-04", view_count=100),
            *[stock_day("1001", "2026-01-05", view_count=2)] * 2,
            stock_day("1001", "2026-01-08", view_count=100, country="BR"),
            stock_day("1001", "2026-01-09", view_count=3, flag_published=0),
            stock_day("1001", "2026-01-10", view_count=7),
            stock_day("1001", "2026-02-28"),
        ],
        opportunities=[
            opportunity(
                day, created_at=f"2026-01-{day}", interests=[{"vehicle_id": "V"}] * 2
            )
            for day in ("04", "09", "10", "11")
        ],
        reservations=[
            reservation("on_the_local_ninth", created_at="2026-01-10 05:59"),
            *(reservation(name, created_at="2026-01-10 06:00") for name in "ab"),
        ],
    )
    columns = (
        "total_views",
        "published_days",
        "views_per_published_day",
        "opportunity_count",
        "gross_bookings",
    )
    assert collect_by_key(
        prices.price_spell_demand(spark, source), "price", *columns
    ) == {
        200: (5, 1, 5.0, 1, 1),
        150: (7, 2, 3.5, 2, 2),
        90: (0, 0, None, 0, 0),
    }


def test_stock_export_has_one_row_per_dealer_stock(spark, warehouse, output_dir):
    fleet = {"dealer_name": "Fleet Outlet", "dealer_region": "Norte"}
    source = warehouse(
        listings=[
            listing("old", dealer_region="Norte", updated_at="2026-01-01"),
            listing("new", dealer_region="Sur", updated_at="2026-01-02", status="SOLD"),
            listing("2", stock_id="1002", zone_name="Outlet - Este", **fleet),
            listing(
                "3", stock_id="1003", zone_name="Outlet - ", published=None, **fleet
            ),
            listing(
                "4", stock_id="1004", dealer_name=None, dealer_region="", status="SOLD"
            ),
            listing("5", stock_id="1005", dealer_name="Test Dealer"),
        ],
        inventory_days=[
            *[stock_day("1001", "2026-01-05", view_count=4)] * 2,
            stock_day("1001", "2026-01-06", view_count=2, status="SOLD"),
            stock_day(
                "1003", "2026-01-06", view_count=3, flag_published=0, hub="HQ Sur"
            ),
            stock_day("1005", "2026-01-06", view_count=100),
        ],
    )
    assert collect_rows(
        reports.dashboard_stock_export(spark, source, output_dir=output_dir)
    ) == [
        ("1001", "North Cars", "Sur", True, 6, 2, 3.0),
        ("1002", "Fleet Outlet", "Este", True, 0, 0, None),
        ("1003", "Fleet Outlet", "unknown", False, 3, 0, None),
        ("1004", None, "unknown", False, 0, 0, None),
    ]
    export_dir = f"{output_dir}/dashboard_stock_export"
    on_sale_df = spark.read.json(f"{export_dir}/stocks_on_sale")
    assert collect_by_key(on_sale_df, "stock_id", "dealer_name", "region") == {
        "1001": ("North Cars", "Sur"),
        "1002": ("Fleet Outlet", "Este"),
    }
    monthly_df = spark.read.json(f"{export_dir}/monthly_summary")
    columns = "avg_published", "total_views", "views_per_published_day"
    assert collect_by_key(monthly_df, "month_start", *columns) == {
        "2026-01-01": (1.0, 4, 4.5)
    }

    reports.dashboard_stock_export(spark, warehouse(), output_dir=output_dir)
    assert spark.read.text(export_dir, recursiveFileLookup=True).isEmpty()
