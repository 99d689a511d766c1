"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import Warehouse
from forecourt.streaming import state, summaries
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import (
    assert_results_equal,
    run_sql_definition,
    collect_result,
    collect_rows,
)
from tests.support.rows import (
    lead,
    log_record,
    page_view,
    reservation,
    stock_day,
    vehicle,
)
from tests.support.tables import append_file

LIVE_TABLES = [
    summaries.DailyViewers,
    summaries.StockState,
    summaries.ClientBookings,
    summaries.ConversationProgress,
]


@pytest.mark.parametrize("live_table", LIVE_TABLES)
def test_out_of_order_and_redelivered_rows_match_batch_result(
    spark, warehouse, output_dir, live_table
):
    tables = generate_edge_case_tables(seed=2)
    rows = tables[live_table.source]
    source = warehouse(**{**tables, live_table.source: rows[::3]})
    live_table(Warehouse(spark, source), output_dir).catch_up()

    append_file(source, live_table.source, rows[1::3])
    append_file(source, live_table.source, rows[2::3] + rows[::2])
    table = live_table(Warehouse(spark, source), output_dir, fold_every=2)
    result_df = table.catch_up(files_per_batch=1)

    expected = run_sql_definition(warehouse(**tables), live_table.name)
    assert_results_equal(collect_result(result_df), expected)
    assert spark.read.parquet(f"{output_dir}/{live_table.name}").count() == len(
        expected.rows
    )


def run_with_failure_after_each_write(table) -> set[str]:
    """Inject a failure after the first write to each path, restarting until the batch succeeds.

    Return the suffixes of the paths where a failure was injected.
    """
    failed_paths = set()

    def with_injected_failure(write_fn):
        def write_then_fail_once(df, path, *partition_by):
            result = write_fn(df, path, *partition_by)
            if (path_suffix := path.rpartition(table.name)[2]) not in failed_paths:
                failed_paths.add(path_suffix)
                raise ConnectionError("stopped")
            return result

        return write_then_fail_once

    writers = ("write_table", "write_partitions")
    with patch.multiple(
        state, **{name: with_injected_failure(getattr(state, name)) for name in writers}
    ):
        while True:
            try:
                table.catch_up()
                return failed_paths
            except StreamingQueryException as error:
                assert "ConnectionError: stopped" in str(error)


@pytest.mark.parametrize("live_table", LIVE_TABLES)
def test_recovers_from_failure_after_any_write_without_data_loss_or_duplicates(
    spark, warehouse, output_dir, live_table
):
    tables = generate_edge_case_tables(seed=2)
    rows = tables[live_table.source]
    source = warehouse(**{**tables, live_table.source: rows[::4]})
    src = Warehouse(spark, source)
    live_table(src, output_dir).catch_up()
    append_file(source, live_table.source, rows[1::4])
    live_table(src, output_dir).catch_up()

    append_file(source, live_table.source, rows[2::4] + rows[::3])
    failed_paths = run_with_failure_after_each_write(
        live_table(src, output_dir, fold_every=1)
    )
    assert failed_paths > {"", "_state/facts", "_state/changes/2", "_state/staged"}

    # Also simulate a failure after the batch is fully written but before Spark commits it.
    for commit_file in Path(
        output_dir, f"{live_table.name}_state/checkpoint/commits"
    ).glob("*2*"):
        commit_file.unlink()
    live_table(src, output_dir).catch_up()
    append_file(source, live_table.source, rows[3::4] + rows[::5])
    result_df = live_table(src, output_dir).catch_up()
    assert_results_equal(
        collect_result(result_df),
        run_sql_definition(warehouse(**tables), live_table.name),
    )


def test_single_day_batch_is_read_once_and_written_incrementally(
    spark, warehouse, output_dir
):
    history = [stock_day(str(n), f"2026-01-{n % 28 + 1:02}") for n in range(2_000)]
    source = warehouse(inventory_days=history)
    table = summaries.StockState(Warehouse(spark, source), output_dir)
    table.catch_up()
    files_before = set(Path(output_dir).rglob("*.parquet"))

    append_file(
        source, "inventory_days", [stock_day(str(n), "2026-02-01") for n in range(50)]
    )
    query = table.start()
    query.awaitTermination()

    files_after = set(Path(output_dir).rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 3 * 50
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 50
    assert collect_rows(table.read().groupBy("published_days").count()) == [
        (1, 1_950),
        (2, 50),
    ]


def test_fact_log_has_one_row_per_view_and_is_compacted_by_week(
    spark, warehouse, output_dir
):
    source = warehouse()
    for batch in range(7):
        views = [
            page_view(20 * batch + n, str(n), "2026-01-05", batch // 2)
            for n in range(20)
        ]
        append_file(source, "page_views", views)
    table = summaries.DailyViewers(Warehouse(spark, source), output_dir, fold_every=3)

    result_df = table.catch_up(files_per_batch=1)

    assert collect_rows(result_df, "view_count", "unique_viewers") == [(7, 4)] * 20
    state_dir = Path(output_dir, "stream_daily_viewers_state")
    fact_files = (state_dir / "facts/week=2026-01-05").rglob("*.parquet")
    assert [pq.read_metadata(file).num_rows for file in fact_files] == [60, 60]
    assert {path.name for path in state_dir.glob("recent_facts/[0-9]*")} == {
        "1",
        "2",
        "3",
    }


def test_table_rebuilds_and_resumes_after_checkpoint_loss(spark, warehouse, output_dir):
    source = warehouse(inventory_days=[stock_day("1001", "2026-01-05")])
    table = summaries.StockState(Warehouse(spark, source), output_dir)
    table.catch_up()
    append_file(source, "inventory_days", [stock_day("1001", "2026-01-06")])
    table.catch_up()

    shutil.rmtree(f"{output_dir}/{table.name}_state/checkpoint")
    assert collect_rows(table.catch_up(), "published_days") == [(2,)]
    append_file(source, "inventory_days", [stock_day("1001", "2026-01-07")])
    assert collect_rows(table.catch_up(), "published_days") == [(3,)]


def test_late_snapshot_is_counted_without_overwriting_latest_values(
    spark, warehouse, output_dir
):
    source = warehouse()
    table = summaries.StockState(Warehouse(spark, source), output_dir)
    query = table.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert table.read().isEmpty()
        for day, hub in [
            ("2026-01-09", None),
            ("2026-01-02", "Old hub"),
            ("2026-01-09", None),
        ]:
            append_file(source, "inventory_days", [stock_day("1001", day, hub=hub)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(table.read(), "published_days", "hub") == [(2, None)]


def test_duplicate_undated_and_conflicting_snapshots_count_once_each(
    spark, warehouse, output_dir
):
    initial_rows = [
        *(stock_day("moved", day, hub="North") for day in ("2025-12-31", "2026-01-02")),
        stock_day("moved", "2026-01-01", hub="South"),
        *(stock_day("differing", "2026-01-30", hub=hub) for hub in ("North", "")),
        stock_day("differing", "2026-01-31"),
        stock_day("undated", None),
        stock_day(None, "2026-01-01"),
    ]
    source = warehouse(inventory_days=initial_rows * 2)
    table = summaries.StockState(Warehouse(spark, source), output_dir)
    table.catch_up()
    append_file(
        source,
        "inventory_days",
        [*initial_rows[:3], stock_day("moved", "2025-12-30")] * 2,
    )
    columns = (
        "stock_id",
        "first_published_on",
        "last_published_on",
        "published_days",
        "hub",
    )
    assert collect_rows(table.catch_up(), *columns) == [
        ("differing", date(2026, 1, 30), date(2026, 1, 31), 3, None),
        ("moved", date(2025, 12, 30), date(2026, 1, 2), 4, "North"),
        ("undated", None, None, 1, None),
    ]


def test_vehicle_lookup_is_refreshed_between_batches(spark, warehouse, output_dir):
    source = warehouse(vehicles=[vehicle("a")], reservations=[reservation("a")])
    table = summaries.ClientBookings(Warehouse(spark, source), output_dir)
    table.catch_up()
    append_file(source, "vehicles", [vehicle("b")])
    append_file(source, "reservations", [reservation("b")])
    assert collect_rows(table.catch_up(), "vin") == [("VIN-A",), ("VIN-B",)]


def test_compaction_rewrites_only_partitions_with_updated_keys(
    spark, warehouse, output_dir
):
    snapshots = [stock_day("sold", "2026-01-05"), stock_day("on sale", "2026-02-02")]
    source = warehouse(inventory_days=snapshots)
    table = summaries.StockState(Warehouse(spark, source), output_dir, fold_every=1)
    files_before = set(table.catch_up().inputFiles())

    append_file(source, "inventory_days", [stock_day("on sale", "2026-03-02")])
    updated_df = table.catch_up()

    (unchanged_file,) = files_before & set(updated_df.inputFiles())
    assert "week=2026-01-05" in unchanged_file
    assert collect_rows(updated_df, "stock_id", "published_days") == [
        ("on sale", 2),
        ("sold", 1),
    ]


def test_file_with_all_rows_filtered_out_leaves_table_unchanged(
    spark, warehouse, output_dir
):
    source = warehouse(inventory_days=[stock_day("1001", "2026-01-05")])
    table = summaries.StockState(Warehouse(spark, source), output_dir)
    result_before = collect_result(table.catch_up())
    append_file(
        source, "inventory_days", [stock_day("1001", "2026-01-06", country="BR")]
    )
    assert collect_result(table.catch_up()) == result_before


def test_conversation_progress_tracks_max_step_and_its_earliest_timestamp(
    spark, warehouse, output_dir
):
    def make_event(
        record_id: int, name: str | None, hour: int, lead_id: int = 1
    ) -> dict:
        event_time = f"2026-01-10 {hour:02}:00"
        return log_record(
            record_id, "assistant", name, lead_id=lead_id, created_at=event_time
        )

    initial_events = [
        make_event(1, "handoff_started", 12),
        make_event(2, "message_sent", 15),
        make_event(3, None, 9, 2),
    ]
    late_events = [
        initial_events[0],
        make_event(4, "handoff_started", 11),
        make_event(5, "other", 8),
        make_event(6, None, 8, 3),
    ]
    source = warehouse(
        leads=[lead(1), lead(2), lead(3, profile=None)], finance_log=initial_events
    )
    append_file(source, "finance_log", late_events)

    table = summaries.ConversationProgress(Warehouse(spark, source), output_dir)

    at_hour = partial(datetime, 2026, 1, 10)
    assert collect_rows(table.catch_up(files_per_batch=1)) == [
        (1, 4, at_hour(8), at_hour(15), 5, at_hour(11)),
        (2, 1, at_hour(9), at_hour(9), 0, at_hour(9)),
    ]
