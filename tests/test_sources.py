"""Reading sources, replacing results and keeping snapshots."""

import json
import subprocess
import sys
import textwrap
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError

from forecourt import Warehouse
from forecourt.jobs import analyst, stock
from forecourt.plans.extracts import EXTRACTS
from forecourt.sources import scratch, sinks
from forecourt.sources.outputs import RESULTS_DIR_SETTING, output_path
from forecourt.sources.snapshots import SnapshotStore
from tests.support.results import (
    assert_results_equal,
    collect_by_key,
    run_sql_definition,
    collect_result,
    collect_rows,
)
from tests.support.rows import lead, log_record, reservation, stock_day, vehicle
from tests.support.tables import append_file


class TestWarehouse:
    def test_files_that_arrive_after_pinning_are_not_seen(self, spark, warehouse):
        folder = warehouse(vehicles=[vehicle("V1")])
        src = Warehouse(spark, folder)
        src.pin("vehicles")
        append_file(folder, "vehicles", [vehicle("V2")])
        assert src["vehicles"].count() == 1
        assert Warehouse(spark, folder)["vehicles"].count() == 2

    def test_a_table_from_elsewhere_gets_the_declared_names_and_types(
        self, spark, warehouse
    ):
        folder = warehouse(vehicles=[vehicle("V1")])
        declared = Warehouse(spark, folder)["vehicles"]
        foreign = declared.selectExpr(
            "* EXCEPT (stock_id)", "int(stock_id) AS unit", "1 AS extra"
        )

        with pytest.raises(ValueError, match="lacks the columns .'stock_id'."):
            Warehouse(spark, folder, tables={"vehicles": foreign})
        src = Warehouse(
            spark,
            folder,
            tables={"vehicles": foreign},
            renames={"vehicles": {"unit": "stock_id"}},
        )
        assert src["vehicles"].dtypes == declared.dtypes
        assert collect_rows(src["vehicles"]) == collect_rows(declared)

    def test_unknown_tables_are_named_in_the_error(self, spark):
        with pytest.raises(KeyError, match="unknown table 'cars'"):
            Warehouse(spark, "anywhere")["cars"]

    def test_stock_ids_of_manual_returns_stay_text(self, spark, tmp_path):
        file = tmp_path / "returns.csv"
        file.write_text("stock_id,email,returned_on\n007,a@example.com,2026-01-02\n")
        returns = Warehouse(spark, "anywhere", returns_file=str(file)).manual_returns
        assert collect_rows(returns) == [("007", "a@example.com", date(2026, 1, 2))]

    def test_a_mistyped_manual_return_fails_instead_of_vanishing(self, spark, tmp_path):
        file = tmp_path / "returns.csv"
        file.write_text("stock_id,email,returned_on\n007,a@example.com,tomorrow\n")
        with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
            Warehouse(
                spark, "anywhere", returns_file=str(file)
            ).manual_returns.collect()


class TestSharedFolder:
    def test_default_outputs_lie_in_sparks_warehouse_folder_apart_per_source(
        self, spark
    ):
        first, again, other = (
            output_path(Warehouse(spark, at), None, "t") for at in "aab"
        )
        assert first.startswith(spark.conf.get(scratch.WAREHOUSE_DIR_SETTING))
        assert first == again != other

    def test_a_cluster_without_a_shared_folder_is_refused(self):
        session = Mock()
        session.conf.get.return_value = None
        session.sparkContext.getCheckpointDir.return_value = None
        session.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.make_unique_path(session)

    @pytest.mark.parametrize("name", ["", "..", "/data", "a/b"])
    def test_a_result_name_cannot_point_outside_its_own_folder(self, spark, name):
        with pytest.raises(ValueError, match="name"):
            output_path(Warehouse(spark, "anywhere"), "results", name)


class TestReruns:
    def test_a_rerun_replaces_the_table_and_nothing_beside_it(
        self, spark, warehouse, output_dir
    ):
        for stock_id, day in [("1", "2026-01-01"), ("2", "2026-01-02")]:
            source = warehouse(inventory_days=[stock_day(stock_id, day)])
            result = stock.daily_inventory(spark, source, output_dir=output_dir)
            Path(output_dir, f"note{stock_id}.txt").touch()
        assert collect_rows(result, "stock_id") == [("2",)]
        assert Path(output_dir, "note1.txt").exists()

    def test_rerunning_a_range_replaces_those_dates_only(
        self, spark, warehouse, output_dir
    ):
        before = warehouse(
            inventory_days=[stock_day("old", f"2026-01-0{n}") for n in (1, 2, 3, 5)]
        )
        after = warehouse(
            inventory_days=[stock_day("new", f"2026-01-0{n}") for n in (1, 2, 4, 5)]
        )
        stock.daily_inventory(spark, before, output_dir=output_dir)

        rerun = stock.daily_inventory(
            spark,
            after,
            start=date(2026, 1, 2),
            end=date(2026, 1, 4),
            output_dir=output_dir,
        )

        table = spark.read.parquet(f"{output_dir}/daily_inventory")
        stored = collect_by_key(table, "inventory_date", "stock_id")
        assert {day.day: row for day, row in stored.items()} == {
            1: "old",
            2: "new",
            4: "new",
            5: "old",
        }
        assert rerun.count() == 2

    def test_a_daily_run_adds_its_date(self, spark, warehouse, output_dir):
        source = warehouse(
            inventory_days=[stock_day("1", f"2026-01-0{n}") for n in (1, 2, 2, 3)]
        )
        for day in (date(2026, 1, 1), date(2026, 1, 2), date(2026, 1, 2)):
            stock.daily_inventory(
                spark, source, start=day, end=day, output_dir=output_dir
            )
        table = spark.read.parquet(f"{output_dir}/daily_inventory")
        assert collect_rows(table, "inventory_date") == [
            (date(2026, 1, 1),),
            (date(2026, 1, 2),),
        ]

    def test_json_spells_a_missing_date_as_null(self, spark, tmp_path):
        sinks.write_json(spark.sql("SELECT date(NULL) AS day"), str(tmp_path / "set"))
        (file,) = (tmp_path / "set").glob("*.json")
        assert json.loads(file.read_text()) == {"day": None}


class TestSnapshots:
    @pytest.mark.parametrize(
        ("saved_at", "force", "rebuilt"),
        [
            (datetime(2026, 4, 11, 11), False, False),
            (datetime(2026, 4, 11, 11), True, True),
            (datetime(2026, 4, 11, 10, 59), False, True),
            (datetime(2026, 4, 10, 23), False, True),
        ],
    )
    def test_fresh_means_saved_since_todays_load(
        self, spark, output_dir, saved_at, force, rebuilt
    ):
        now = datetime(2026, 4, 11, 12)
        SnapshotStore(spark, output_dir).serve(
            "extract", lambda: spark.range(1), saved_at
        )
        build = Mock(return_value=spark.range(2))

        served = SnapshotStore(spark, output_dir).serve("extract", build, now, force)

        assert served.rebuilt == build.called == rebuilt
        assert (served.saved_at, served.rows.count()) == (
            (now, 2) if rebuilt else (saved_at, 1)
        )

    def test_a_failed_rebuild_leaves_the_previous_snapshot_in_service(
        self, spark, output_dir
    ):
        store = SnapshotStore(spark, output_dir)
        now = datetime(2026, 4, 11, 12)
        store.serve("extract", lambda: spark.range(1), now)
        failing = spark.range(1).filter("assert_true(id > 0, 'source down') IS NULL")
        with pytest.raises(Exception, match="source down"):
            store.serve("extract", lambda: failing, now, force=True)
        kept = store.serve("extract", Mock(side_effect=AssertionError), now)
        assert (kept.rebuilt, collect_rows(kept.rows)) == (False, [(0,)])
        assert (
            store.serve("extract", lambda: spark.range(3), now, force=True).rows.count()
            == 3
        )

    def test_another_process_finds_the_snapshot_without_any_setting(self, spark):
        folder = output_path(Warehouse(spark, "sources"), None, "snapshots")
        SnapshotStore(spark, folder).serve(
            "extract", lambda: spark.range(7), datetime.max
        )
        script = f"""
            from datetime import datetime
            from forecourt import Warehouse, build_session
            from forecourt.sources import outputs, snapshots

            settings = {{"spark.sql.warehouse.dir": {spark.conf.get("spark.sql.warehouse.dir")!r}}}
            spark = build_session("local[1]", settings)
            folder = outputs.output_path(Warehouse(spark, "sources"), None, "snapshots")
            served = snapshots.SnapshotStore(spark, folder).serve("extract", None, datetime.max)
            assert served.rows.count() == 7
        """
        command = [sys.executable, "-c", textwrap.dedent(script)]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)

    def test_results_have_a_setting_of_their_own_outside_the_working_space(
        self, spark, output_dir
    ):
        session = spark.newSession()
        default = output_path(Warehouse(session, "sources"), None, "table")
        assert session.conf.get(scratch.SHARED_DIR_SETTING) not in default
        session.conf.set(RESULTS_DIR_SETTING, output_dir)
        assert output_path(Warehouse(session, "sources"), None, "table").startswith(
            output_dir
        )

    @pytest.mark.parametrize("extract", EXTRACTS)
    def test_every_extract_equals_the_job_of_its_name(
        self, spark, data_dir, output_dir, extract
    ):
        source = str(data_dir / "sf0.001")
        served = analyst.cached_extract(
            spark, source, extract=extract, output_dir=output_dir
        )
        expected = run_sql_definition(source, extract)
        assert expected.rows
        assert_results_equal(collect_result(served), expected)


class TestAdHocSql:
    def test_the_result_is_stored_and_no_view_is_left(
        self, spark, warehouse, output_dir
    ):
        sql = "WITH v AS (SELECT * FROM vehicles) SELECT vin FROM v WHERE vin RLIKE 'V{2}';"
        source = warehouse(vehicles=[vehicle("V"), vehicle("VV")])
        analyst.ad_hoc_query(
            spark, source, sql=sql, name="doubles", output_dir=output_dir
        )
        assert collect_rows(
            spark.read.parquet(f"{output_dir}/ad_hoc_query/doubles")
        ) == [("VIN-VV",)]
        assert not spark.catalog.tableExists("vehicles")

    def test_extracts_and_sources_can_be_joined(self, spark, warehouse, output_dir):
        source = warehouse(
            leads=[
                lead(1, asset_id="7"),
                lead(2, asset_id="8"),
                lead(3, project="DIRECT"),
            ],
            finance_log=[log_record(1, "document", "OPEN", asset_id="7")],
        )
        sql = """
            SELECT lead_id, stage, file_state
            FROM Lead_Funnel JOIN leads USING (lead_id)
            LEFT JOIN vehicle_file_status USING (asset_id) -- a comment may end the query
        """
        assert collect_rows(
            analyst.ad_hoc_query(spark, source, sql=sql, output_dir=output_dir)
        ) == [
            (1, "awaiting_documents", "in_review"),
            (2, "awaiting_documents", None),
        ]

    def test_a_join_may_repeat_column_names(self, spark, warehouse, output_dir):
        source = warehouse(
            reservations=[reservation("V", stock_id="7")], vehicles=[vehicle("V")]
        )
        sql = "SELECT * FROM reservations r JOIN vehicles v ON r.vehicle_id = v.vehicle_id"
        joined = analyst.ad_hoc_query(spark, source, sql=sql, output_dir=output_dir)
        assert collect_rows(joined, "stock_id", "stock_id_2", "vehicle_id_2") == [
            ("7", "1001", "V")
        ]

    @pytest.mark.parametrize(
        ("sql", "expected"),
        [
            ("SELECT count(*) FROM leads; -- all", {"count(1)": 1}),
            ("SELECT '; -- {}' AS a /* it's ; */ ; /* done */\n;", {"a": "; -- {}"}),
            ("SELECT 1 AS a, 2 AS A, 3 AS a_2", {"a": 1, "A_3": 2, "a_2": 3}),
        ],
    )
    def test_ordinary_wordings(self, spark, warehouse, output_dir, sql, expected):
        source = warehouse(leads=[lead(1)])
        answer = analyst.ad_hoc_query(spark, source, sql=sql, output_dir=output_dir)
        assert collect_result(answer).dicts() == [expected]

    def test_tables_that_are_not_named_need_not_exist(self, spark, output_dir):
        answer = analyst.ad_hoc_query(
            spark, "nowhere", sql="SELECT 1 AS n", output_dir=output_dir
        )
        assert collect_rows(answer) == [(1,)]

    def test_the_default_query_covers_all_sources(self, spark, data_dir, output_dir):
        src = Warehouse(spark, str(data_dir / "sf0.001"))
        activity = analyst.ad_hoc_query(spark, src, output_dir=output_dir)
        counts = dict(collect_rows(activity.groupBy("source_table").sum("row_count")))
        assert len(counts) == 12
        assert counts == {table: src[table].count() for table in counts}

    @pytest.mark.parametrize(
        "sql", ["INSERT INTO leads VALUES (1)", "SELECT 1) INSERT INTO t (a"]
    )
    def test_only_queries_are_run(self, spark, warehouse, output_dir, sql):
        with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
            analyst.ad_hoc_query(spark, warehouse(), sql=sql, output_dir=output_dir)
