"""Tests for the jobs that write multiple datasets and for the pre-report audits."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from forecourt.jobs import audits, reports
from forecourt.sources.sinks import Bundle
from tests.support.results import (
    assert_results_equal,
    collect_by_key,
    run_sql_definition,
    collect_result,
    collect_rows,
)
from tests.support.rows import booking_tables

DETAIL_TABLES = [
    "unique_bookings",
    "daily_inventory",
    "current_listings",
    "stock_traffic_totals",
    "opportunity_interests",
    "hub_appointments",
    "price_index_snapshot",
]


def list_subdirectories(directory: Path) -> set[str]:
    return {entry.name for entry in directory.iterdir() if entry.is_dir()}


def test_kpi_report_writes_tables_and_date_range_run_overwrites_them(
    spark, data_dir, output_dir
):
    source = str(data_dir / "sf0.01")
    report_dir = Path(output_dir, "kpi_report")
    is_february = col("period_start") == date(2026, 2, 1)

    reports.kpi_report(spark, source, output_dir=output_dir)

    assert list_subdirectories(report_dir) == {"monthly", "weekly", *DETAIL_TABLES}
    assert Bundle(spark, str(report_dir)).is_complete()
    assert "business_unit=third_party" in list_subdirectories(
        report_dir / "daily_inventory"
    )
    for table in DETAIL_TABLES:
        assert_results_equal(
            collect_result(spark.read.parquet(str(report_dir / table))),
            run_sql_definition(source, table),
        )
    expected = collect_result(
        spark.read.parquet(str(report_dir / "monthly")).filter(is_february)
    )

    reports.kpi_report(
        spark,
        source,
        start=date(2026, 2, 1),
        end=date(2026, 2, 28),
        output_dir=output_dir,
    )

    assert_results_equal(
        collect_result(spark.read.parquet(str(report_dir / "monthly"))), expected
    )
    dates_df = spark.read.parquet(str(report_dir / "daily_inventory")).select(
        "inventory_date"
    )
    assert dates_df.distinct().count() == 28


def test_dashboard_export_writes_every_dataset_as_json(spark, data_dir, output_dir):
    source = str(data_dir / "sf0.001")
    export_dir = Path(output_dir, "dashboard_export")
    sql_datasets = {
        "unique_bookings",
        "booking_sla_stats",
        "price_index_snapshot",
        "daily_dealer_cars",
        "stock_traffic_totals",
        "appointment_kpis",
        "fleet_purchases",
        "monthly_summary",
        "listing_regions",
        "stock_view_totals",
    }

    reports.dashboard_export(spark, source, output_dir=output_dir)

    assert list_subdirectories(export_dir) == {
        "monthly",
        "affiliated",
        "by_category",
        "by_dealer",
        *sql_datasets,
    }
    for name in sql_datasets:
        files = (export_dir / name).glob("*.json")
        records = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        expected = run_sql_definition(source, name)
        assert [list(record) for record in records] == [expected.columns] * len(
            expected.rows
        )
        null_count = sum(
            value is None for record in records for value in record.values()
        )
        assert null_count == sum(row.count(None) for row in expected.rows)


def test_failed_bundle_is_incomplete_until_rerun(spark, output_dir):
    failing_df = spark.range(1).filter("assert_true(id > 0, 'stopped') IS NULL")
    bundle = Bundle(spark, output_dir)
    with bundle:
        bundle.write({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"), bundle:
        bundle.write({"a": spark.range(2), "b": failing_df})
    assert not bundle.is_complete()

    with bundle:
        written_dfs = bundle.write({"a": spark.range(3), "b": spark.range(3)})
    assert bundle.is_complete()
    assert [df.count() for df in written_dfs.values()] == [3, 3]


def test_signed_off_check_reports_one_finding_per_metric(spark, warehouse, tmp_path):
    source = warehouse(**booking_tables(a={"delivered_on": "2026-01-20"}, b={}))
    baseline_path = tmp_path / "signed_off.csv"
    baseline_path.write_text(
        "month_start,metric,value\n"
        "2026-01-01,bookings,1\n"
        "2026-01-01,net_rate,98.1\n"
        "2026-01-01,total_views,0\n"
        "2026-01-01,total_views,0\n"
        "2026-01-01,avg_published,12.5\n"
        "2026-01-01,opportunity_count,0\n"
        "2026-01-01,opportunity_count,9\n"
    )
    findings_df = audits.signed_off_figures_check(
        spark, source, signed_off_file=str(baseline_path)
    )
    assert collect_by_key(findings_df, "metric", "finding") == {
        "bookings": "deviates",
        "net_rate": "confirmed",
        "total_views": "confirmed",
        "avg_published": "vanished",
        "net_delivered": "not_signed_off",
        "opportunity_count": "conflicting",
    }


def test_saved_headline_metrics_pass_signed_off_check(spark, data_dir, output_dir):
    source = str(data_dir / "sf0.001")
    audits.headline_figures(spark, source, output_dir=output_dir)
    findings_df = audits.signed_off_figures_check(
        spark,
        source,
        signed_off_file=f"{output_dir}/headline_figures",
        allowed_drift_pct=0,
    )
    assert {row.finding for row in findings_df.collect()} == {"confirmed"}


def test_booking_source_parity_respects_allowed_difference(spark, warehouse):
    source = warehouse(**booking_tables(a={}, b={}))
    for tolerance, within_tolerance in [(2, True), (1, False)]:
        parity_df = audits.booking_source_parity(
            spark, source, allowed_difference=tolerance
        )
        assert collect_rows(parity_df) == [
            ("booked", date(2026, 1, 1), 2, 0, 2, within_tolerance)
        ]
