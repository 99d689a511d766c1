"""Tests for KPIs filtered to a reporting period (15 January to 14 February)."""

from datetime import date

import pytest

from forecourt.jobs import booking_figures as figures
from forecourt.jobs import traffic
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import booking_tables, listing, page_view, stock_day
from tests.support.tables import write_warehouse

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
PERIOD = {"start": date(2026, 1, 15), "end": date(2026, 2, 14)}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    booked_in_period = {"created_at": "2026-01-20 18:00", "stock_id": "1002"}
    tables = booking_tables(
        before={"delivered_on": "2026-01-14", "email": "a@example.com"},
        on_the_first_day={"delivered_on": "2026-01-15", "returned_on": "2026-02-15"},
        on_the_last_day={
            "cancelled_on": "2026-02-14",
            "email": "b@example.com",
            **booked_in_period,
        },
        after={"delivered_on": "2026-02-15", **booked_in_period},
    )
    boundary_times = ["01-14 23:59", "01-15 00:00", "02-14 23:59", "02-15 00:00"]
    tables |= {
        "listings": [
            listing("1"),
            listing("2", stock_id="1002", dealer_name="Fleet Outlet"),
        ],
        "inventory_days": [
            stock_day("1001", f"2026-{ts[:5]}", view_count=5) for ts in boundary_times
        ],
        "page_views": [
            *(
                page_view(n, "1001", f"2026-{ts}", n)
                for n, ts in enumerate(boundary_times)
            ),
            *(page_view(9, stock_id, "2026-02-01", 1) for stock_id in ("1001", "1002")),
            page_view(10, "own", "2026-02-01", 10),
        ],
    }
    return write_warehouse(tmp_path_factory.mktemp("source"), tables)


@pytest.mark.parametrize(
    "job", [figures.sell_through_by_event, figures.effective_sell_through]
)
def test_sell_through_counts_outcomes_by_event_date(spark, source, job):
    monthly_df = job(spark, source, **PERIOD)
    assert collect_by_key(
        monthly_df, "month_start", "delivered", "returned", "cancelled"
    ) == {
        JANUARY: (1, 0, 0),
        FEBRUARY: (0, 0, 1),
    }


def test_sell_through_breakdown_uses_events_in_period(spark, source):
    dealers_df = figures.sell_through_breakdown(spark, source, **PERIOD).filter(
        "dimension = 'dealer'"
    )
    assert collect_by_key(dealers_df, "label", "gross_rate") == {
        "North Cars": 100.0,
        "Fleet Outlet": 0.0,
    }


def test_period_sell_through_aggregates_by_channel(spark, source):
    totals_df = figures.period_sell_through(spark, source, **PERIOD)
    assert collect_by_key(
        totals_df, "channel", "bookings", "delivered", "cancelled", "net_rate"
    ) == {
        "agencies": (0, 1, 0, 100.0),
        "fleet": (2, 0, 1, 0.0),
        "all": (2, 1, 1, 50.0),
    }


def test_cohort_includes_outcomes_after_period_end(spark, source):
    columns = "bookings", "delivered", "cancelled", "gross_rate"
    cohorts_df = figures.sell_through_by_cohort(spark, source, **PERIOD)
    assert collect_by_key(cohorts_df, "month_start", *columns) == {
        JANUARY: (2, 1, 1, 50.0)
    }


def test_cohort_breakdown_groups_by_dealer(spark, source):
    dealers_df = figures.cohort_sell_through_breakdown(spark, source).filter(
        "dimension = 'dealer'"
    )
    assert collect_by_key(
        dealers_df, "label", "month_start", "bookings", "gross_rate", "net_rate"
    ) == {
        "North Cars": (JANUARY, 2, 100.0, 50.0),
        "Fleet Outlet": (JANUARY, 2, 50.0, 50.0),
    }


def test_dealer_ranking_uses_events_in_period(spark, source):
    ranking_df = figures.dealer_ranking(spark, source, **PERIOD)
    assert collect_by_key(ranking_df, "dealer", "place", "bookings", "delivered") == {
        "North Cars": (1, 0, 1),
        "Fleet Outlet": (2, 2, 0),
        "all": (None, 2, 1),
    }


def test_category_report_ignores_returns_after_period_end(spark, source):
    total_df = figures.category_report(spark, source, **PERIOD).filter("depth = 0")
    assert collect_rows(total_df, "bookings", "delivered", "kept") == [(2, 1, 1)]


def test_sla_stats_use_durations_ending_in_period(spark, source):
    totals_df = figures.booking_sla_stats(spark, source, **PERIOD).filter("is_total")
    assert collect_by_key(totals_df, "metric", "n", "max_days") == {
        "delivery": (1, 5),
        "cancellation": (1, 25),
        "ending": (1, 25),
    }


def test_period_viewers_are_deduplicated_across_months(spark, source):
    monthly_df = traffic.traffic_kpis(spark, source, **PERIOD)
    assert collect_by_key(
        monthly_df, "month_start", "total_views", "unique_viewers"
    ) == {
        JANUARY: (5, 1),
        FEBRUARY: (5, 2),
    }
    assert collect_by_key(
        traffic.period_viewers(spark, source, **PERIOD), "dealer", "unique_viewers"
    ) == {
        "North Cars": 2,
        "Fleet Outlet": 1,
        "all": 2,
    }
