"""Tests for the physical plan properties that let the jobs scale to large tables."""

import inspect
import re
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, to_date, when

from forecourt import Period, Warehouse
from forecourt.jobs.catalog import JOBS
from forecourt.operators.lookup import lookup
from forecourt.operators.running import running_count, with_running_aggregates
from forecourt.plans.extracts import EXTRACTS
from forecourt.plans.financing import funnel_kpis, leads
from forecourt.plans.marketplace import (
    bookings,
    inventory,
    outcomes,
    sell_through,
    traffic,
)
from forecourt.sources.sinks import write_table
from forecourt.streaming import state, summaries
from tests.support.results import collect_rows
from tests.support.rows import listing, page_view, stock_day

ROW_COUNT = 300_000
JANUARY = Period(date(2026, 1, 1), date(2026, 1, 31))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_downstream_operators(plan: str, scan_pattern: str) -> Iterator[list[str]]:
    """Yield the operators downstream of each file scan that matches ``scan_pattern``."""
    ancestors = {}
    for indent, operator, details in re.findall(
        r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE
    ):
        ancestors = {
            depth: name for depth, name in ancestors.items() if depth < len(indent)
        }
        if operator == "FileScan" and re.search(scan_pattern, details):
            yield list(reversed(ancestors.values()))
        ancestors[len(indent)] = operator


def max_partition_rows(df: DataFrame) -> int:
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    counts_df = by_partition.agg(count("*").alias("n"), F.max(F.hash("*")))
    return max(row.n for row in counts_df.collect())


def rows_per_shuffle(df: DataFrame, column: str) -> list[float]:
    """Execute ``df`` and return the row count of each shuffle stage that outputs ``column``."""
    df.collect()
    utils = df.sparkSession._jvm.PythonSQLUtils
    plan = utils.explainString(df._jdf.queryExecution(), "formatted")
    stages = re.findall(r"ShuffleQueryStage \((\d+)\).*rowCount=([^)]+)", plan)
    outputs = dict(re.findall(r"\((\d+)\) ShuffleQueryStage\n(.*)", plan))
    return [
        float(row_count)
        for stage, row_count in stages
        if f"{column}#" in outputs[stage]
    ]


@pytest.fixture(scope="module")
def src(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return Warehouse(session, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def large_table_plans(spark, data_dir) -> dict[str, str]:
    """Return the physical plans of the extracts and read-only jobs with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    src = Warehouse(session, str(data_dir / "sf0.001"))
    builders = {
        **EXTRACTS,
        "stock_traffic_totals": partial(traffic.stock_traffic_totals, period=JANUARY),
        "dealer_daily_traffic": partial(traffic.dealer_daily_traffic, period=JANUARY),
        "exact_viewers": partial(traffic.traffic_kpis, broadcast_bytes=0),
        **{
            name: partial(job, session)
            for name, job in JOBS.items()
            if not {"output_dir", "signed_off_file"}
            & set(inspect.signature(job).parameters)
        },
    }
    with ThreadPoolExecutor(4) as pool:
        plans = pool.map(lambda build: get_physical_plan(build(src)), builders.values())
    return dict(zip(builders, plans, strict=True))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/3 null keys) with AQE thresholds scaled down."""
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "64",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    bucket = col("id") % 3
    key = when(bucket == 0, "hot").when(bucket == 1, col("id").cast("string"))
    return session.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def test_lookup_splits_hot_and_null_keys_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_rows(skewed.join(counts_df, "key", "left")) >= ROW_COUNT / 3
    assert max_partition_rows(lookup(skewed, counts_df, "key")) < ROW_COUNT / 20


def test_running_aggregates_split_hot_key_across_partitions(skewed):
    result_df = with_running_aggregates(
        skewed, keys=["key"], order=["id"], number=running_count()
    )
    assert max_partition_rows(result_df) < ROW_COUNT / 8


def test_jobs_avoid_python_udfs_and_cartesian_or_nested_loop_joins(large_table_plans):
    forbidden = re.compile("EvalPython|InPandas|CartesianProduct|NestedLoopJoin")
    assert not [
        name for name, plan in large_table_plans.items() if forbidden.search(plan)
    ]


def test_tables_with_duplicates_are_aggregated_before_shuffle(large_table_plans):
    scan_pattern = (
        r"(inventory_days|page_views|ledger_entries|finance_log|guide_prices)\.parquet"
    )
    first_stages = [
        (name, " ".join(operators[: operators.index("Exchange")]))
        for name, plan in large_table_plans.items()
        for operators in find_downstream_operators(plan, scan_pattern)
    ]
    assert len(first_stages) > 50
    assert not [name for name, stage in first_stages if "Aggregate" not in stage]


@pytest.mark.parametrize(
    "build",
    [inventory.daily_inventory, traffic.traffic_kpis, traffic.stock_view_totals],
)
def test_date_range_filter_is_pushed_down(src, build):
    plan = get_physical_plan(build(src, JANUARY))
    assert "GreaterThanOrEqual(inventory_date,2026-01-01)" in plan
    assert "LessThanOrEqual(inventory_date,2026-01-31)" in plan


def test_period_filter_prunes_page_view_date_partitions(src, warehouse, tmp_path):
    timestamps = [
        "2025-12-31 23:59",
        "2026-01-01 00:00",
        "2026-01-31 23:59",
        "2026-02-01",
        None,
    ]
    rows = [
        page_view(n, "1001", timestamp, n) for n, timestamp in enumerate(timestamps)
    ]
    views_df = Warehouse(src.spark, warehouse(page_views=rows))["page_views"]
    dated_df = views_df.withColumn("event_date", to_date("event_time"))
    dated_df.write.parquet(
        str(tmp_path / "page_views.parquet"), partitionBy="event_date"
    )

    path_src = Warehouse(src.spark, str(tmp_path))
    override_src = Warehouse(
        src.spark, "nowhere", tables={"page_views": path_src["page_views"]}
    )
    for source in (path_src, override_src):
        january_df = traffic.filter_site_views(source["page_views"], JANUARY)
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2026-01-01", get_physical_plan(january_df)
        )
        assert collect_rows(january_df, "view_id") == [(1,), (2,)]

    tables = {"page_views": path_src["page_views"]}
    src_with_listings = Warehouse(src.spark, src.location, tables=tables)
    for build in (traffic.traffic_kpis, traffic.period_viewers):
        plan = get_physical_plan(build(src_with_listings, JANUARY))
        assert re.search(r"PartitionFilters: \[[^]]*>= 2026-01-01", plan)


def test_tier_conversion_prunes_unused_contract_fields(src):
    plan = get_physical_plan(
        funnel_kpis.compute_tier_conversion(leads.build_funnel_leads(src))
    )
    assert "contract:struct<first_signed_on:date>" in plan
    assert "first_name" not in plan


def test_opportunity_outcomes_avoid_shuffle_and_read_only_history_dates(src):
    plan = get_physical_plan(outcomes.get_opportunity_outcomes(src["opportunities"]))
    assert "Exchange" not in plan
    assert "returned_on:date" in plan
    assert "email" not in plan


def test_non_dealer_metrics_skip_dealer_lookups_and_parse_json_once(src):
    plan = get_physical_plan(
        sell_through.compute_by_event(bookings.unique_bookings(src))
    )
    assert "zone_name" not in plan
    assert plan.count("from_json") == 1


def test_unique_bookings_scans_reservations_and_parses_listings_once(large_table_plans):
    plan = large_table_plans["unique_bookings"]
    scans = Counter(re.findall(r"/(\w+)\.parquet", plan))
    assert (scans["reservations"], scans["vehicles"], scans["listings"]) == (1, 2, 2)
    assert plan.count("from_json") == 1
    assert plan.count("SortMergeJoin") == 5
    assert plan.count("Exchange hashpartitioning") <= 15


def test_stock_traffic_totals_precomputes_stock_ids(large_table_plans):
    scans = re.findall(r"/(\w+)\.parquet", large_table_plans["stock_traffic_totals"])
    assert sorted(scans) == ["inventory_days", "page_views"]


def test_lead_overview_prunes_columns_when_counting_records(large_table_plans):
    plan = large_table_plans["lead_overview"]
    assert plan.count("/leads.parquet") == 2
    assert len(re.findall(r"/finance_log\.parquet.*ReadSchema.*status", plan)) == 1


def test_retail_stock_is_deduplicated_and_partitioned_in_one_shuffle(
    cluster_like, data_dir
):
    src = Warehouse(cluster_like, str(data_dir / "sf0.001"))
    daily_df = inventory.daily_inventory_by_date(src)
    wide_scans = find_downstream_operators(
        get_physical_plan(daily_df), "published_price"
    )
    assert [operators.count("Exchange") for operators in wide_scans] == [3, 1]
    date_partitions_df = daily_df.select(
        "inventory_date", spark_partition_id()
    ).distinct()
    assert (
        date_partitions_df.count()
        == daily_df.select("inventory_date").distinct().count()
    )


def test_duplicate_snapshot_rows_are_deduplicated_before_shuffle(spark, warehouse):
    duplicates = [stock_day("own", "2026-01-05")] * (
        inventory.SKEWED_STOCK_ROW_THRESHOLD + 1
    )
    daily_df = inventory.daily_inventory_by_date(
        Warehouse(spark, warehouse(inventory_days=duplicates))
    )
    assert [row.business_unit for row in daily_df.collect()] == ["retail"]
    plan = spark._jvm.PythonSQLUtils.explainString(
        daily_df._jdf.queryExecution(), "formatted"
    )
    assert set(re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)) == {"1"}


def test_unchanged_daily_snapshots_are_shuffled_as_one_row(cluster_like, warehouse):
    rows = [
        stock_day("own", f"2026-01-{day:02}", published_price=90 if day > 20 else 100)
        for day in range(1, 32)
    ]
    daily_df = inventory.daily_inventory(
        Warehouse(cluster_like, warehouse(inventory_days=rows * 2))
    )
    assert set(rows_per_shuffle(daily_df, "published_price")) == {2}
    assert daily_df.count() == 31


@pytest.mark.parametrize(
    "build", [inventory.daily_inventory, inventory.daily_inventory_by_date]
)
def test_dealer_inventory_rows_are_shuffled_once(cluster_like, warehouse, build):
    source = warehouse(
        listings=[listing(str(n), stock_id=str(n)) for n in range(20)],
        inventory_days=[stock_day(str(n), "2026-01-05") for n in range(30)],
    )
    daily_df = build(Warehouse(cluster_like, source))
    assert sum(rows_per_shuffle(daily_df, "published_price")) == 30
    assert collect_rows(daily_df.groupBy("business_unit").count()) == [
        ("retail", 10),
        ("third_party", 20),
    ]


def test_stock_stream_shuffles_daily_rows_only_to_write_facts(
    spark, warehouse, output_dir
):
    rows = [
        stock_day("1001", f"2026-01-{day:02}", view_count=day) for day in range(5, 12)
    ]
    table = summaries.StockState(
        Warehouse(spark, warehouse(inventory_days=rows * 2)), output_dir
    )
    shuffle_row_counts = {}

    def measure_and_write(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
        shuffle_row_counts[path.rpartition("/")[2]] = sorted(
            rows_per_shuffle(df, "stock_id")
        )
        return write_table(df, path, *partition_by)

    with patch.object(state, "write_table", measure_and_write):
        assert collect_rows(table.catch_up(), "published_days") == [(7,)]
    assert shuffle_row_counts == {"facts": [1, 7], table.name: [1, 1, 1]}
