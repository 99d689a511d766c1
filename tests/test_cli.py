"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from forecourt import Warehouse
from forecourt.cli import build_parser, run_job
from forecourt.jobs.catalog import JOBS
from tests.support.results import collect_by_key, collect_rows
from tests.support.rows import lead, listing, offer


@pytest.fixture
def run(spark):
    return lambda *args: run_job(spark, build_parser().parse_args(args))


def test_help_lists_all_jobs():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_passes_options_to_job_and_writes_output(spark, run, warehouse, output_dir):
    source = warehouse(leads=[lead(1, lead_status="APPROVED", decided_at="2026-01-01")])
    run("open_approvals", source, "--as-of", "2026-01-04", "--output-dir", output_dir)
    output_df = spark.read.parquet(f"{output_dir}/open_approvals")
    assert collect_by_key(output_df, "lead_id", "age_days", "state") == {
        1: (3, "in_flight")
    }


def test_loads_dataframe_option_from_path(spark, run, warehouse, tmp_path, output_dir):
    source = warehouse(
        listings=[listing(n, stock_id=n, offers=[offer(5)]) for n in "12"]
    )
    stocks_path = str(tmp_path / "stocks")
    spark.sql("SELECT '2' AS stock_id").write.parquet(stocks_path)
    price_log_df = run(
        "price_log_published",
        source,
        "--stocks",
        stocks_path,
        "--output-dir",
        output_dir,
    )
    assert collect_rows(price_log_df, "stock_id") == [("2",)]


def test_reads_source_from_catalog_with_column_renames(spark, run, warehouse):
    leads_df = Warehouse(spark, warehouse(leads=[lead(7)]))["leads"]
    leads_df.withColumnRenamed("lead_id", "id").createOrReplaceTempView("crm_leads")
    milestones_df = run(
        "lead_milestones",
        warehouse(),
        "--tables",
        '{"leads": "crm_leads"}',
        "--table-renames",
        '{"leads": {"id": "lead_id"}}',
    )
    assert collect_rows(milestones_df, "lead_id") == [(7,)]


def test_raises_on_missing_source_column(spark, run, warehouse, tmp_path):
    guide_prices_df = Warehouse(spark, warehouse())["guide_prices"]
    guide_prices_df.drop("guide_price").write.parquet(
        str(tmp_path / "guide_prices.parquet")
    )
    with pytest.raises(
        ValueError, match="guide_prices lacks the columns .'guide_price'."
    ):
        run("latest_guide_prices", str(tmp_path))


def test_exits_on_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["signed_off_figures_check", "anywhere"])
    assert "--signed-off-file" in capsys.readouterr().err
