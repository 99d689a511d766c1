"""Tests for inventory, pricing and traffic metrics, with manually calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from forecourt import Warehouse
from forecourt.jobs import prices, stock, traffic
from forecourt.operators.screen import BITMAP_WORDS_CONF_KEY
from forecourt.plans.marketplace import dealers, inventory
from tests.support.results import (
    assert_results_equal,
    collect_by_key,
    run_sql_definition,
    collect_result,
    collect_rows,
)
from tests.support.rows import listing, offer, reservation, stock_day

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def days(stock_id: str, *days_of_january: int, **columns) -> list[dict]:
    return [
        stock_day(stock_id, f"2026-01-{day:02}", **columns) for day in days_of_january
    ]


def test_snapshot_deduplication_drops_only_exact_duplicates(spark, warehouse):
    rows = [
        *days("1001", 1, 2, 30, 31, hub="North", view_count=0),
        *days("1001", 2, 3, hub="North"),
        *days("1001", 4, hub="", view_count=0),
        *days(None, 1, 2),
        *(
            stock_day("1001", day)
            for day in ("2024-02-29", "2025-01-01", "2026-02-01", None)
        ),
    ]
    snapshot_df = Warehouse(spark, warehouse(inventory_days=rows * 3))["inventory_days"]
    deduped_df = inventory.deduplicate_daily_snapshots(snapshot_df, "hub", "view_count")
    assert deduped_df.columns == ["inventory_date", "stock_id", "hub", "view_count"]
    assert collect_rows(deduped_df) == collect_rows(
        snapshot_df.distinct(), *deduped_df.columns
    )
    assert deduped_df.count() == len(rows)
    assert inventory.deduplicate_daily_snapshots(snapshot_df.limit(0), "hub").isEmpty()


@pytest.mark.parametrize("words", [1, 8])
@pytest.mark.parametrize(
    "build", [inventory.daily_inventory, inventory.daily_inventory_by_date]
)
def test_dealer_prefilter_false_positives_remain_retail(spark, warehouse, build, words):
    stock_ids = [
        *map(str, range(600)),
        "test",
        "nameless",
        "Case",
        "case",
        "",
        " 1",
        None,
    ]
    rows = [
        *(row for stock_id in stock_ids for row in days(stock_id, 1, 1, 31)),
        *(
            stock_day(stock_id, "2026-01-01", hub="Other")
            for stock_id in stock_ids[::7]
        ),
        *(stock_day(stock_id, None) for stock_id in stock_ids[::5]),
    ]
    source = warehouse(
        listings=[
            *(listing(str(n), stock_id=str(n % 200)) for n in range(250)),
            listing("test", stock_id="test", dealer_name="Test Dealer"),
            listing("nameless", stock_id="nameless", dealer_name=None),
            listing("case", stock_id="Case"),
            listing("no stock", stock_id=None),
        ],
        inventory_days=rows,
    )
    src = Warehouse(spark.newSession(), source)
    src.spark.conf.set(BITMAP_WORDS_CONF_KEY, str(words))
    candidates_df = dealers.prefilter_dealer_stock(
        inventory.get_on_sale_snapshots(src), src
    )
    assert (
        candidates_df.count() > dealers.filter_dealer_stock(candidates_df, src).count()
    )
    assert_results_equal(
        collect_result(build(src)), run_sql_definition(source, "daily_inventory")
    )


def test_average_inventory_uses_observed_days_per_channel(spark, warehouse):
    source = warehouse(
        listings=[
            listing("1", stock_id="fleet", dealer_name="Fleet Outlet"),
            listing("2", stock_id="agency"),
            listing("3", stock_id="nameless", dealer_name=None),
            listing("4", stock_id="test", dealer_name="Test Dealer"),
        ],
        inventory_days=[
            *days("fleet", 1, 2, 3, 3),
            *days("agency", 1, 2),
            *days("agency", 4, status="SOLD"),
            *days("nameless", 2),
            *days("test", 1),
            *days("own", 1),
        ],
    )
    averages_df = stock.average_channel_inventory(spark, source)
    assert collect_by_key(
        averages_df, "channel", "stock_days", "days_seen", "cars", "avg_published"
    ) == {
        "fleet": (3, 3, 1, 1.0),
        "agencies": (3, 2, 2, 1.5),
    }


def test_counts_listings_by_state(spark, warehouse):
    statuses = [
        "PENDING",
        "available",
        "BOOKED",
        "SOLD",
        "Sold_By_Dealer",
        "DISABLED",
        None,
    ]
    listings = [listing(str(status), status=status) for status in statuses] + [
        listing("hidden", published=False),
        listing("booked and hidden", status="BOOKED", published=None),
        listing("test", dealer_name="TEST DEALER"),
        listing("own", business_unit="retail"),
    ]
    assert collect_rows(stock.listing_states(spark, warehouse(listings=listings))) == [
        ("North Cars", "awaiting_approval", 1, 0),
        ("North Cars", "awaiting_publication", 1, 0),
        ("North Cars", "booked", 2, 1),
        ("North Cars", "inactive", 2, 0),
        ("North Cars", "published", 1, 1),
        ("North Cars", "sold", 2, 0),
    ]


def test_inventory_flow_counts_loaded_and_sold_by_listing_and_published_by_stock(
    spark, warehouse
):
    source = warehouse(
        listings=[
            listing("sold", status="SOLD", updated_at="2026-02-04"),
            listing("same stock", status="DISABLED"),
            listing("slow", stock_id="2", dealer_name=None, created_at="2025-12-11"),
            listing(
                "nearly slow", stock_id="3", dealer_name=None, created_at="2025-12-12"
            ),
        ],
        inventory_days=[
            *days("1001", 5, 6),
            stock_day("1001", "2026-02-14", status="SOLD"),
        ],
    )
    assert collect_rows(stock.inventory_flow(spark, source)) == [
        (date(2025, 12, 1), "unknown", 2, 0, 0, 0, (121 + 120) / 2, 1),
        (JANUARY, "North Cars", 2, 1, 0, 0, (30 + 40) / 2, 0),
        (FEBRUARY, "North Cars", 0, 0, 1, 1, None, 0),
    ]


def test_historical_stock_metadata_uses_latest_listing_and_last_published_day(
    spark, warehouse
):
    sold = {"status": "SOLD", "updated_at": "2026-02-01"}
    source = warehouse(
        listings=[
            listing("a", km=1, **sold),
            listing("b", km="2.5", market_price=300, published_on="2026-01-01", **sold),
            listing("c", km=3, status="SOLD"),
            listing("d", stock_id="test", km="n/d", dealer_name="Test Dealer"),
            listing("e", stock_id="on sale again", **sold),
            listing("f", stock_id="on sale again"),
            listing("g", stock_id="own", business_unit="retail", **sold),
            listing("h", stock_id=None, **sold),
        ],
        inventory_days=[
            *days("1001", 1, hub="First", region_name="Norte"),
            *days("1001", 2, 2, hub="Last", status="SOLD"),
            *days("1001", 3, hub="Hidden", flag_published=0),
            *days("1001", 4, hub="Abroad", country="BR"),
        ],
    )
    assert collect_rows(stock.historical_stock_meta(spark, source)) == [
        ("1001", Decimal("2.50"), Decimal(300), JANUARY, "Last", None),
        ("test", None, None, None, None, None),
    ]


def test_malformed_details_json_yields_null_vin_and_mileage(spark, warehouse):
    suffixes = ["", "]", "] junk", ',{"vin":"B"}']
    listings = [
        listing(suffix, details='{"vin":"A","km":5}' + suffix) for suffix in suffixes
    ]
    current_df = stock.current_listings(spark, warehouse(listings=listings))
    expected = dict.fromkeys(suffixes, (None, None)) | {"": ("A", Decimal(5))}
    assert collect_by_key(current_df, "listing_id", "vin", "km") == expected


def test_listing_region_is_resolved_from_agency_zone_or_hub(spark, warehouse):
    fleet = {"dealer_name": "Fleet Outlet", "dealer_region": "Unused"}
    source = warehouse(
        listings=[
            listing("agency", dealer_region="Norte", zone_name="Outlet - Unused"),
            listing("lot", zone_name="Outlet - Sur", **fleet),
            listing("head office", **fleet),
            listing("elsewhere", stock_id="2", **fleet),
            listing("sold", status="SOLD"),
        ],
        inventory_days=days("1001", 1, hub="HQ Garage"),
    )
    assert collect_by_key(
        stock.listing_regions(spark, source), "listing_id", "channel", "region"
    ) == {
        "agency": ("agencies", "Norte"),
        "lot": ("fleet", "Sur"),
        "head office": ("fleet", "Centro"),
        "elsewhere": ("fleet", "unknown"),
    }


def test_monthly_pricing_weights_each_day_on_sale_equally(spark, warehouse):
    source = warehouse(
        listings=[listing(n, stock_id=n) for n in "abc"],
        guide_prices=[{"sku": "S", "guide_price": 100_000, "model_year": 2024}],
        inventory_days=[
            *days(
                "a",
                1,
                2,
                2,
                published_price=95_000,
                market_price=100_000,
                sku="S",
                km=50_000,
            ),
            *days("b", 1, published_price=130_000, market_price=0, sku="S", km=0),
            *days("c", 1, published_price=0, market_price=40_000),
            *days("c", 2),
            *days("own", 1, published_price=1, market_price=1),
        ],
    )
    ((month, car_count, *means),) = collect_rows(prices.monthly_pricing(spark, source))
    assert (month, car_count) == (JANUARY, 3)
    assert means == pytest.approx(
        [80_000, 60_000, (95 + 95 + 0) / 3, (100 + 100 + 130) / 3]
    )


def test_price_on_boundary_is_assigned_to_upper_bucket(spark, warehouse):
    price_pairs = [
        (199_999.99, 222_222),
        (200_000, 222_250),
        (1_000_000, 900_000),
        ("n/d", 5),
    ]
    listings = [
        listing(str(p), offers=[offer(p)], market_price=market)
        for p, market in price_pairs
    ]
    assert collect_rows(prices.price_buckets(spark, warehouse(listings=listings))) == [
        *(("market_index", bucket, 1, 25.0) for bucket in (0, 1, 2, 6)),
        *(("ticket", bucket, 1, 25.0) for bucket in (0, 1, 2, 6)),
    ]


def test_price_log_includes_only_reserved_delisted_stock(spark, warehouse):
    offers = [offer(9, None), offer("n/d"), offer(0, "2026-01-03"), offer(7), offer(7)]
    source = warehouse(
        reservations=[
            reservation("1"),
            reservation("2"),
            reservation("3", stock_id="1002"),
        ],
        listings=[
            listing("b", status="SOLD", offers=offers),
            listing("a", business_unit="retail", offers=[offer(8)]),
            listing("still on sale", stock_id="1002", offers=[offer(1)]),
            listing("never booked", stock_id="1003", status="SOLD", offers=[offer(1)]),
        ],
    )
    price_log_df = prices.price_log_reserved(spark, source)
    assert collect_rows(
        price_log_df, "step_no", "listing_id", "offer_no", "price", "changed_on"
    ) == [
        (1, "a", 1, 8, JANUARY),
        (2, "b", 4, 7, JANUARY),
        (3, "b", 5, 7, JANUARY),
        (4, "b", 3, 0, date(2026, 1, 3)),
        (5, "b", 1, 9, None),
    ]


@pytest.fixture
def viewed_cars(warehouse) -> str:
    return warehouse(
        listings=[listing("1"), listing("2", stock_id="special", dealer_name=None)],
        inventory_days=[
            *days("1001", 1, 2, 2, view_count=10, flag_special=0),
            *days("1001", 3, view_count=4, flag_special=0, flag_published=0),
            *days("special", 1, view_count=6, flag_special=1),
            *days("own", 1, view_count=96, flag_special=0),
            *days("own", 2, flag_special=0),
            *days("own", 3, view_count=1_000),
            *days("1001", 4, view_count=1_000, flag_special=0, country="BR"),
            stock_day("own", "2026-02-01", view_count=1_000, flag_special=1),
        ],
    )


def test_special_cars_count_toward_dealer_traffic_but_not_site_traffic(
    spark, viewed_cars
):
    assert collect_rows(traffic.traffic_share(spark, viewed_cars)) == [
        (JANUARY, 30, 120, 25.0, 30 / 3, 120 / 4),
        (FEBRUARY, 0, 0, None, None, None),
    ]


def test_stock_view_totals_include_unpublished_days(spark, viewed_cars):
    assert collect_rows(traffic.stock_view_totals(spark, viewed_cars)) == [
        ("1001", "North Cars", 24, 2, 12.0),
        ("special", "unknown", 6, 1, 6.0),
    ]
    filtered_df = traffic.stock_view_totals(spark, viewed_cars, start=date(2026, 1, 3))
    assert collect_rows(filtered_df) == [("1001", "North Cars", 4, 0, None)]
