"""Tests that booking metrics reconcile across report tables built from edge-case data."""

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from forecourt.jobs.reports import booking_report
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_warehouse

OUTCOMES = ("delivered", "returned", "cancelled")


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> Callable[[str], DataFrame]:
    source = write_warehouse(
        tmp_path_factory.mktemp("source"), generate_edge_case_tables(seed=4)
    )
    output_dir = tmp_path_factory.mktemp("output")
    booking_report(spark, source, output_dir=str(output_dir))
    return lambda name: spark.read.parquet(str(output_dir / "booking_report" / name))


def sum_by_key(
    df: DataFrame, columns: tuple[str, ...], by: tuple[str, ...] = ()
) -> Counter:
    totals = Counter()
    for row in df.collect():
        for column in columns:
            totals[column, *(row[key] for key in by)] += row[column]
    assert any(totals.values())
    return totals


def test_outcome_totals_match_across_event_cohort_and_weekly_reports(table):
    weekly_df = table("performance_summary").filter(
        "grain = 'week' AND channel = 'all'"
    )
    event_totals = sum_by_key(table("sell_through_by_event"), OUTCOMES)
    assert (
        event_totals
        == sum_by_key(table("sell_through_by_cohort"), OUTCOMES)
        == sum_by_key(weekly_df, OUTCOMES)
    )


@pytest.mark.parametrize("dimension", ["category", "dealer", "payment", "region"])
def test_breakdown_sums_to_monthly_totals(table, dimension):
    breakdown_df = table("sell_through_breakdown").filter(f"dimension = '{dimension}'")
    monthly_df = table("sell_through_by_event")
    assert sum_by_key(breakdown_df, OUTCOMES, by=("month_start",)) == sum_by_key(
        monthly_df, OUTCOMES, by=("month_start",)
    )


def test_core_delivery_count_matches_across_reports(table):
    core_count = (
        table("unique_bookings")
        .filter("bucket = 'core' AND delivered_on IS NOT NULL")
        .count()
    )
    for report_df in (
        table("category_report").filter("bucket = 'core' AND depth = 3"),
        table("booking_to_delivery_matrix").filter("bucket = 'core'"),
        table("dealer_ranking").filter("NOT is_total"),
        table("monthly_income").filter("is_total"),
    ):
        assert sum_by_key(report_df, ("delivered",)).total() == core_count


def test_income_equals_sum_of_service_and_cancellation_fees(table):
    service_fees = sum_by_key(
        table("dealer_fees").dropna(subset="fee"), ("fee",)
    ).total()
    cancellation_fees = sum_by_key(
        table("cancellation_fee_chains"), ("income",)
    ).total()
    income = sum_by_key(
        table("monthly_income").filter("NOT is_total"), ("income",)
    ).total()
    assert income == service_fees + cancellation_fees


def test_latest_open_booking_balance_equals_active_booking_count(table):
    monthly_df = table("performance_summary").filter(
        "grain = 'month' AND channel = 'all'"
    )
    latest_month = monthly_df.orderBy("period_start", ascending=False).first()
    active_df = table("unique_bookings").filter("bucket = 'core' AND active")
    assert latest_month.open_at_close == active_df.count() > 0
