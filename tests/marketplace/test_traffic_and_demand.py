"""Tests for page views, opportunities and hub appointments."""

from datetime import date

import pytest

from forecourt import Warehouse
from forecourt.jobs import demand, traffic
from forecourt.plans.marketplace.traffic import traffic_kpis
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    assert_results_equal,
    collect_by_key,
    run_sql_definition,
    collect_result,
    collect_rows,
)
from tests.support.rows import listing, opportunity, page_view, stock_day, vehicle


@pytest.fixture
def two_cars_one_viewer(warehouse) -> str:
    view = page_view(1, "1", "2026-01-05 23:59", visitor_id=7)
    return warehouse(
        listings=[
            listing(key, stock_id=stock_id)
            for key, stock_id in zip("abc", "112", strict=True)
        ],
        inventory_days=[
            *[stock_day("1", "2026-01-05", view_count=3, region_name="cdmx Sur")] * 2,
            stock_day("2", "2026-01-05"),
            stock_day("1", "2026-01-06", region_name="CDMX Norte"),
        ],
        page_views=[
            view,
            view,
            page_view(2, "2", "2026-01-05", visitor_id=8, merged_id=7),
            page_view(3, "2", "2026-01-05", visitor_id=9, path_prefix="/br"),
        ],
    )


def test_viewers_are_deduplicated_per_car_daily_and_across_cars_monthly(
    spark, two_cars_one_viewer, output_dir
):
    daily_df = traffic.dealer_daily_traffic(
        spark, two_cars_one_viewer, end=date(2026, 1, 5), output_dir=output_dir
    )
    assert collect_rows(daily_df) == [(date(2026, 1, 5), "North Cars", 2, 3, 2, 1.5)]
    assert collect_rows(
        traffic.traffic_kpis(spark, two_cars_one_viewer), "unique_viewers"
    ) == [(1,)]


def test_monthly_traffic_matches_sql_when_stocks_exceed_broadcast_threshold(
    cluster_like, warehouse
):
    source = warehouse(**generate_edge_case_tables(seed=5))
    monthly_df = traffic_kpis(Warehouse(cluster_like, source), broadcast_bytes=0)
    assert_results_equal(
        collect_result(monthly_df), run_sql_definition(source, "traffic_kpis")
    )


def test_traffic_totals_normalize_region_names(spark, two_cars_one_viewer, output_dir):
    totals_df = traffic.stock_traffic_totals(
        spark, two_cars_one_viewer, output_dir=output_dir
    )
    assert collect_by_key(totals_df, "stock_id", "region", "published_days") == {
        "1": ("CDMX", 2),
        "2": (None, 1),
    }


def test_daily_traffic_uses_six_month_lookback(spark, two_cars_one_viewer, output_dir):
    daily_df = traffic.daily_stock_traffic(
        spark, two_cars_one_viewer, as_of=date(2026, 7, 6), output_dir=output_dir
    )
    assert collect_rows(daily_df) == [("1", date(2026, 1, 6), 0, 1)]


@pytest.fixture
def one_opportunity(warehouse) -> str:
    def make_appointment(event_id: str, status: str, created_at: str, **fields) -> dict:
        return {
            "event_id": event_id,
            "stock_id": "1001",
            "record_type": "AppointmentInHUB",
            "event_type": "CITA AUTO",
            "status": status,
            "created_at": created_at,
            **fields,
        }

    interests = [
        {"vehicle_id": "V", "ext_id": "x", "created_at": created_at}
        for created_at in ("2026-01-04 23:59", "2026-01-05", "2026-01-06", None)
    ]
    appointments = [
        make_appointment("confirmed", "ConfirmedAppointment", "2026-01-06"),
        make_appointment("later", "Scheduled", "2026-02-06", activity_at="2026-02-07"),
        make_appointment(
            "never asked about", "Scheduled", "2026-01-06", stock_id="1002"
        ),
    ]
    return warehouse(
        opportunities=[
            opportunity("O", interests=interests, appointments=appointments)
        ],
        vehicles=[vehicle("V")],
        inventory_days=[stock_day("1001", "2026-01-05")],
    )


def test_interests_before_first_publication_are_excluded(
    spark, one_opportunity, output_dir
):
    interests_df = demand.opportunity_interests(
        spark, one_opportunity, output_dir=output_dir
    )
    assert collect_rows(interests_df, "interest_no") == [(2,), (3,)]


def test_opportunity_count_deduplicates_interests_within_twelve_month_lookback(
    spark, one_opportunity, output_dir
):
    for as_of, expected in [(date(2027, 1, 5), [(1,)]), (date(2027, 1, 6), [])]:
        counts_df = demand.opportunities_per_stock_day(
            spark, one_opportunity, as_of=as_of, output_dir=output_dir
        )
        assert collect_rows(counts_df, "opportunity_count") == expected


def test_confirmed_appointment_takes_precedence_regardless_of_period(
    spark, one_opportunity, output_dir
):
    for start, expected in [(None, [("confirmed",)]), (date(2026, 2, 1), [])]:
        appointments_df = demand.hub_appointments(
            spark, one_opportunity, start=start, output_dir=output_dir
        )
        assert collect_rows(appointments_df, "event_id") == expected
