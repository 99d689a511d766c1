"""Test that each job's output matches its SQL definition."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forecourt import sql_definitions
from forecourt.jobs.catalog import JOBS
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    QueryResult,
    assert_results_equal,
    run_sql_definition,
    collect_result,
)
from tests.support.tables import write_warehouse

JOBS_WITH_SQL = [name for name in JOBS if name in sql_definitions.names()]

# Jobs that prefilter a large table before joining it.
SCREENED_JOBS = (
    "booking_history_funnel",
    "current_listings",
    "historical_stock_meta",
    "listing_aging",
    "average_channel_inventory",
    "monthly_pricing",
    "performance_summary",
    "daily_dealer_cars",
    "daily_stock_traffic",
    "stock_traffic_totals",
    "dealer_daily_traffic",
    "traffic_kpis",
)


def both_results(
    spark: SparkSession, name: str, source: str, output_dir: Path
) -> tuple[QueryResult, QueryResult]:
    writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
    options = {"output_dir": str(output_dir)} if writes_output else {}
    return collect_result(JOBS[name](spark, source, **options)), run_sql_definition(
        source, name
    )


def run_all_jobs(
    spark: SparkSession, source: str, output_dir: Path
) -> Iterator[dict[str, Future]]:
    """Run the jobs concurrently, since query planning dominates the runtime of small jobs."""
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(both_results, spark, job, source, output_dir)
        for job in JOBS_WITH_SQL
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(spark, data_dir, tmp_path_factory):
    yield from run_all_jobs(
        spark, str(data_dir / "sf0.01"), tmp_path_factory.mktemp("output")
    )


@pytest.fixture(scope="module")
def on_awkward(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source = write_warehouse(
        tmp_path_factory.mktemp("source"), generate_edge_case_tables(seed=1)
    )
    yield from run_all_jobs(session, source, tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    source = write_warehouse(tmp_path_factory.mktemp("source"), {})
    yield from run_all_jobs(spark, source, tmp_path_factory.mktemp("output"))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample, job):
    actual, expected = on_sample[job].result()
    assert expected.rows
    assert_results_equal(actual, expected)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone_without_broadcasts(
    on_awkward, job
):
    actual, expected = on_awkward[job].result()
    assert expected.rows
    assert_results_equal(actual, expected)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(on_empty, job):
    assert_results_equal(*on_empty[job].result())


@pytest.mark.parametrize("job", SCREENED_JOBS)
def test_matches_sql_with_saturated_prefilter(
    spark, data_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("forecourt.operators.screen.BITMAP_WORDS", 1)
    assert_results_equal(*both_results(spark, job, str(data_dir / "sf0.01"), tmp_path))
