"""Helpers to collect DataFrames as Python values and compare them with reference SQL results."""

from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame

from forecourt import sql_definitions
from forecourt.sources.schemas import TABLES


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]

    def dicts(self) -> list[dict]:
        return [dict(zip(self.columns, row, strict=True)) for row in self.rows]


def collect_result(df: DataFrame) -> QueryResult:
    return QueryResult(df.columns, _sort_rows(df.collect()))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return collect_result(df.select(*columns) if columns else df).rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows into a dict keyed by the ``key`` column, which must be unique.

    Values are scalars if one column is given and tuples otherwise.
    """
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_sql(source: str | Path, sql: str) -> QueryResult:
    """Run a DuckDB query against the tables in the ``source`` directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            path = Path(source) / f"{table}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table)
        relation = connection.sql(sql)
        return QueryResult(relation.columns, _sort_rows(relation.fetchall()))


def run_sql_definition(source: str | Path, name: str) -> QueryResult:
    """Run the named SQL definition against the tables in the ``source`` directory."""
    return run_sql(source, sql_definitions.build_standalone_sql(name))


def assert_results_equal(actual: QueryResult, expected: QueryResult) -> None:
    """Assert that two results have the same columns and rows.

    Floats are compared with a tolerance because summation order affects rounding. All other values
    must match exactly.
    """
    assert actual.columns == expected.columns
    assert len(actual.rows) == len(expected.rows)
    for actual_row, expected_row in zip(actual.rows, expected.rows, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
                for value in expected_row
            )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [repr(None if isinstance(value, float) else value) for value in row]

    return sorted(map(tuple, rows), key=sort_key)
