"""Tests for booking and revenue metrics, with manually calculated expected results."""

from datetime import date
from decimal import Decimal

from forecourt.jobs import booking_figures as figures
from forecourt.jobs import revenue
from forecourt.plans.marketplace.sell_through import gross_rate, net_rate
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import booking_tables, lead, listing, posting, stock_day

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def test_gross_and_net_rates_share_denominator_and_round_half_away_from_zero(spark):
    expected_rates = {
        (48, 0, 71): (40.3, 40.3),
        (36, 1, 54): (40.0, 38.9),
        (26, 1, 49): (34.7, 33.3),
        (1, 2, 15): (6.3, -6.3),
        (0, 1, 0): (None, None),
    }
    counts_df = spark.createDataFrame(
        list(expected_rates), "delivered long, returned long, cancelled long"
    )
    rows = collect_rows(counts_df.select("*", gross_rate(), net_rate()))
    assert {row[:3]: row[3:] for row in rows} == expected_rates


def test_return_is_attributed_to_its_event_month_and_original_booking_cohort(
    spark, warehouse
):
    source = warehouse(
        **booking_tables(
            a={"delivered_on": "2026-01-20", "returned_on": "2026-02-02"},
            b={"delivered_on": "2026-01-21"},
            c={"cancelled_on": "2026-01-22"},
            d={},
        )
    )
    by_event_df = figures.sell_through_by_event(spark, source)
    assert collect_by_key(by_event_df, "month_start", "net_delivered", "net_rate") == {
        JANUARY: (2, 66.7),
        FEBRUARY: (-1, None),
    }
    for as_of, is_mature in [(date(2026, 3, 31), False), (date(2026, 4, 1), True)]:
        by_cohort_df = figures.sell_through_by_cohort(spark, source, as_of=as_of)
        assert collect_rows(by_cohort_df, "net_rate", "still_active", "mature") == [
            (33.3, 1, is_mature)
        ]


def test_sla_quartiles_interpolate_and_exclude_negative_durations(spark, warehouse):
    deliveries = {
        f"b{day}": {"delivered_on": f"2026-01-{day:02}"} for day in (9, 10, 11, 20)
    }
    stats_df = figures.booking_sla_stats(
        spark, warehouse(**booking_tables(**deliveries))
    )
    assert collect_rows(
        stats_df.filter("is_total"), "n", "p25", "p50", "p75", "max_days"
    ) == [(3, 0.5, 1.0, 5.5, 10)]


def test_month_to_date_cutoff_is_clamped_to_end_of_shorter_month(spark, warehouse):
    source = warehouse(
        **booking_tables(
            a={"delivered_on": "2026-02-28"}, b={"delivered_on": "2026-03-31"}
        )
    )
    comparison_df = figures.month_to_date_comparison(
        spark, source, as_of=date(2026, 3, 30)
    )
    deliveries_df = comparison_df.filter("metric = 'delivered'")
    assert collect_by_key(
        deliveries_df, "channel", "this_month", "last_month_to_date", "vs_last_month"
    ) == {
        "all": (0, 1, -100.0),
        "agencies": (0, 1, -100.0),
        "fleet": (0, 0, None),
    }


def test_booking_is_open_at_each_month_end_until_first_outcome(spark, warehouse):
    source = warehouse(
        **booking_tables(
            slow={"delivered_on": "2026-03-01", "returned_on": "2026-04-01"},
            closed_before_booked={"cancelled_on": "2025-12-01"},
        )
    )
    board_df = figures.board_figures(spark, source, as_of=date(2026, 3, 5))
    open_at_close = collect_by_key(
        board_df.filter("channel = 'agencies'"), "month_start", "open_at_close"
    )
    assert len(open_at_close) == 9
    assert {month: n for month, n in open_at_close.items() if n} == {
        JANUARY: 1,
        FEBRUARY: 1,
    }


def test_summary_averages_combined_channels_over_union_of_dates(spark, warehouse):
    agency_snapshot = stock_day(
        "1001", "2026-01-05", published_price=90, market_price=100
    )
    fleet_snapshots = [
        stock_day("1002", f"2026-01-0{day}", published_price=300) for day in (5, 6)
    ]
    source = warehouse(
        **booking_tables(a={"delivered_on": "2026-01-12"}),
        listings=[
            listing("1"),
            listing("2", stock_id="1002", dealer_name="Fleet Outlet"),
        ],
        inventory_days=[agency_snapshot, agency_snapshot, *fleet_snapshots],
    )
    weekly_df = figures.performance_summary(spark, source).filter(
        "grain = 'week' AND channel = 'all'"
    )
    columns = [
        "avg_published",
        "avg_price",
        "market_index",
        "open_at_close",
        "net_rate",
    ]
    assert collect_by_key(weekly_df, "period_start", *columns) == {
        date(2026, 1, 5): (1.5, 230.0, 90.0, 1, None),
        date(2026, 1, 12): (None, None, None, 0, 100.0),
    }


def test_fee_tier_boundaries_are_exact_and_exemptions_take_precedence(spark, warehouse):
    delivered = {"delivered_on": "2026-01-20"}
    source = warehouse(
        **booking_tables(
            on_limit={**delivered, "price": "100700.00"},
            cent_below={**delivered, "price": "100699.99"},
            no_price=delivered,
            returned={**delivered, "returned_on": "2026-01-25"},
            signed=delivered,
            agency={**delivered, "stock_id": "1002"},
            unlisted={**delivered, "stock_id": "1003"},
        ),
        # 20,000 km of excess mileage lowers the valuation to 95,000, so the 106% boundary is 100,700.
        listings=[
            listing("1", dealer_name="Fleet Outlet", sku="S", km=35_000),
            listing("2", stock_id="1002", dealer_fee=12_000),
        ],
        guide_prices=[
            {
                "sku": "S",
                "model_year": 2025,
                "guide_price": 120_000,
                "guide_buy_price": 100_000,
            }
        ],
        leads=[
            lead(1, contract={"vin": "VIN-signed", "first_signed_on": "2026-01-15"})
        ],
    )
    assert collect_by_key(
        revenue.dealer_fees(spark, source), "reservation_id", "basis", "fee"
    ) == {
        "on_limit": ("tiered", Decimal("7049.00")),
        "cent_below": ("tiered", Decimal("6042.00")),
        "no_price": ("tiered", None),
        "returned": ("returned", 0),
        "signed": ("contract", 0),
        "agency": ("flat", 12_000),
        "unlisted": ("no_agreement", 0),
    }


def test_fee_chain_ends_at_first_non_cancelled_booking(cluster_like, warehouse):
    cancelled = {"cancelled_on": "2026-01-11"}
    delivered = {"delivered_on": "2026-01-12"}
    source = warehouse(
        **booking_tables(
            a=cancelled,
            b=cancelled,
            c=delivered,
            d=cancelled,
            e={},
            f=cancelled,
            g=cancelled,
        )
    )
    chains_df = revenue.cancellation_fee_chains(cluster_like, source)
    assert collect_by_key(
        chains_df, "reservation_id", "last_reservation_id", "links", "ending", "income"
    ) == {
        "a": ("c", 2, "core_delivery", 3500),
        "b": ("c", 1, "core_delivery", 3500),
        "d": ("e", 1, "open", 0),
        "f": ("g", 1, "cancelled", 3500),
        "g": ("g", 0, "cancelled", 3500),
    }


def test_income_includes_retained_cancellation_fees_and_counts_unpriced_fees(
    spark, warehouse
):
    source = warehouse(
        **booking_tables(
            a={"cancelled_on": "2026-01-11"},
            b={"delivered_on": "2026-02-01"},
            c={"delivered_on": "2026-02-02", "stock_id": "1002"},
            d={"cancelled_on": "2026-03-01"},
            e={},
        ),
        listings=[
            listing("1", dealer_fee=12_000),
            listing("2", stock_id="1002", dealer_name="Fleet Outlet"),
        ],
    )
    totals_df = revenue.monthly_income(spark, source).filter("is_total")
    assert collect_by_key(
        totals_df, "month_start", "billable", "unpriced", "income"
    ) == {
        JANUARY: (0, 0, 3500),
        FEBRUARY: (2, 1, 12_000),
    }


def test_revenue_recognition_requires_delivery_and_invoice(spark, warehouse):
    invoice = posting(2, "1001", "Invoice", transaction_date="2026-03-05", amount=100)
    source = warehouse(
        **booking_tables(sold={"delivered_on": "2026-02-20"}),
        ledger_entries=[
            posting(1, "1001", "Invoice", transaction_date="2026-01-09", amount=None),
            invoice,
            invoice,
            posting(
                3, "1001", "Credit Memo", transaction_date="2026-03-06", amount=-90
            ),
            posting(4, "1002", "Invoice", transaction_date="2026-03-05", amount=100),
        ],
    )
    assert collect_rows(
        revenue.revenue_recognition(spark, source), "recognized_on"
    ) == [(date(2026, 3, 5),)]
    movement_df = revenue.net_unit_movement(spark, source)
    assert collect_by_key(movement_df, "month_start", "net_units", "net_amount") == {
        FEBRUARY: (1, 0),
        MARCH: (0, 10),
    }
