"""Tests for listings, inventory, car identity resolution and pricing."""

from datetime import date

from forecourt import Warehouse
from forecourt.jobs import prices, stock
from forecourt.plans.marketplace.listings import current_listings
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import listing, offer, reservation, stock_day, vehicle


def test_current_listings_use_latest_offer_even_if_unparseable(spark, warehouse):
    source = warehouse(
        listings=[
            listing(
                "tie", offers=[offer(1), offer(2), offer(3, updated_at=None), None]
            ),
            listing(
                "created later", offers=[offer(1, created_at="2025-01-01"), offer(2)]
            ),
            listing("unreadable", offers=[offer(1), offer("n/d", "2026-01-02")]),
            listing("no offers", offers=[], stock_id=None, dealer_name=None),
            listing("test", dealer_name="TEST Dealer"),
            listing("unpublished", published=False),
        ]
    )
    assert collect_by_key(
        current_listings(Warehouse(spark, source)), "listing_id", "price"
    ) == {
        "tie": 2,
        "created later": 1,
        "unreadable": None,
        "no offers": None,
    }


def test_latest_guide_prices_prefer_valid_over_newer_corrupt_price(spark, warehouse):
    source = warehouse(
        guide_prices=[
            {
                "sku": "a",
                "created_on": "2026-01-01",
                "guide_price": "10000.01",
                "make": "old",
            },
            {
                "sku": "a",
                "created_on": "2026-02-01",
                "guide_price": 10_000,
                "make": "new",
            },
            {"sku": "b", "created_on": "2026-02-01", "guide_price": 1, "make": "only"},
        ]
    )
    assert collect_by_key(
        prices.latest_guide_prices(spark, source), "sku", "make", "priced_on"
    ) == {
        "a": ("old", date(2026, 1, 1)),
        "b": ("only", None),
    }


def test_traffic_light_rating_uses_rounded_price_index(spark, warehouse):
    list_prices = {"a": 103_004.99, "b": 103_005, "c": 108_004, "d": 108_005, "e": None}
    source = warehouse(
        listings=[
            listing(key, market_price=100_000, offers=[offer(p)])
            for key, p in list_prices.items()
        ]
    )
    assert collect_by_key(
        prices.price_index_snapshot(spark, source), "market_index", "light"
    ) == {
        103.0: "green",
        103.01: "amber",
        108.0: "amber",
        108.01: "red",
        None: None,
    }


def test_mileage_discount_is_clamped_between_zero_and_twelve_percent(spark, warehouse):
    source = warehouse(
        listings=[
            listing(str(km), sku="S", km=km) for km in (0, 40_000, 900_000, None)
        ],
        guide_prices=[{"sku": "S", "model_year": 2024, "guide_price": 100_000}],
    )
    snapshot_df = prices.price_index_snapshot(spark, source, km_per_year=10_000)
    assert collect_by_key(snapshot_df, "listing_id", "km_factor") == {
        "0": 0.0,
        "40000": 0.05,
        "900000": 0.12,
        "None": None,
    }


def test_price_at_booking_includes_offer_with_same_timestamp(cluster_like, warehouse):
    source = warehouse(
        listings=[
            listing(
                "1",
                offers=[offer(80, "2026-01-05"), offer(100), offer(1, "2026-01-06")],
            ),
            listing("2", offers=[offer(90, "2026-01-05"), offer(2, None), offer("x")]),
            listing("3", stock_id=None, offers=[offer(3)]),
        ],
        reservations=[
            reservation("early", created_at="2025-12-01"),
            reservation("tied", created_at="2026-01-05"),
        ],
    )
    booking_prices_df = prices.price_at_booking(cluster_like, source)
    assert collect_by_key(
        booking_prices_df, "reservation_id", "offer_count", "list_price", "change_pct"
    ) == {
        "early": (0, None, None),
        "tied": (3, 90, -10.0),
    }


def test_listing_aging_ends_at_sale_last_snapshot_or_previous_day(spark, warehouse):
    source = warehouse(
        listings=[
            listing("on sale", stock_id="1"),
            listing("taken down", stock_id="2", published=False),
            listing("sold", stock_id="1", status="sold", updated_at="2026-01-12"),
            listing("never seen", stock_id="3", created_at="2026-01-03"),
        ],
        inventory_days=[
            stock_day("1", "2026-01-02"),
            stock_day("1", "2026-05-03"),
            stock_day("2", "2026-01-02"),
            stock_day("2", "2026-05-02", status="SOLD"),
        ],
    )
    aging_df = stock.listing_aging(spark, source, as_of=date(2026, 5, 4))
    assert collect_by_key(aging_df, "listing_id", "aging_days", "alert") == {
        "on sale": (121, True),
        "taken down": (120, False),
        "sold": (10, False),
        "never seen": (120, False),
    }


def test_average_inventory_excludes_days_without_snapshot(spark, warehouse):
    snapshots = [
        stock_day("1", "2026-01-01"),
        *(stock_day(stock_id, "2026-01-31") for stock_id in "12"),
    ]
    averages_df = stock.average_daily_inventory(
        spark, warehouse(inventory_days=snapshots * 2)
    )
    assert collect_rows(averages_df) == [(date(2026, 1, 1), "retail", 3, 2, 2, 1.5)]


def test_transitively_linked_vins_resolve_to_one_car(spark, warehouse):
    stock_numbers = range(100, 140)
    source = warehouse(
        vehicles=[
            *(
                vehicle(f"V{n}", stock_id=f" {n}", vin=f"vin{n} ")
                for n in stock_numbers
            ),
            vehicle("named like a VIN", stock_id="VIN100", vin="100"),
            vehicle("blank", stock_id="7", vin=" "),
        ],
        listings=[
            listing(f"L{n}", stock_id=str(n), vin=f"VIN{n + 1}") for n in stock_numbers
        ],
    )
    identities_df = stock.car_identity_groups(spark, source)
    assert collect_by_key(
        identities_df, "stock_id", "car_id", "stock_count", "vin_count"
    ) == {
        **{str(n): ("100", 40, 41) for n in stock_numbers},
        "VIN100": ("VIN100", 1, 1),
    }
