"""Idempotent writers that overwrite their previous output and return the written rows."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from forecourt.period import ALL_DATES, Period
from forecourt.sources import files
from forecourt.sources.warehouse import read_csv

Writer = Callable[..., DataFrame]

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, restoring partition columns to their positions in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows to avoid small files while still splitting large partitions across tasks."""
    return rows.hint("rebalance", partition_by)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``."""
    _log.info("Replacing %s", path)
    _write_parquet(rows, path, partition_by, "static")
    return read_table(rows.sparkSession, path, rows.schema)


def write_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Dynamically overwrite only the Parquet partitions present in ``rows``."""
    _log.info("Replacing partitions of %s", path)
    _write_parquet(rows, path, partition_by, "dynamic")


def overwrite_date_range(
    rows: DataFrame, path: str, date_col: str, period: Period
) -> DataFrame:
    """Overwrite the partitions within ``period`` in a table partitioned by ``date_col``.

    Other partitions are unchanged. Existing partitions in the period with no new rows are emptied.
    Each task writes one file per date it holds, so ``rows`` should already be partitioned by date.
    """
    if period == ALL_DATES:
        return write_table(rows, path, date_col)
    spark = rows.sparkSession
    rows = rows.filter(period.covers(date_col))
    partition_dirs = [
        files.join(path, name)
        for name in files.list_names(spark, path)
        if name.startswith(f"{date_col}=")
        and date.fromisoformat(name.partition("=")[2]) in period
    ]
    files_before = {
        directory: files.list_names(spark, directory) for directory in partition_dirs
    }
    write_partitions(rows, path, date_col)
    for directory, file_names in files_before.items():
        if files.list_names(spark, directory) == file_names:
            write_table(rows.drop(date_col).limit(0), directory)
    return read_table(spark, path, rows.schema).filter(period.covers(date_col))


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines dataset at ``path``. Missing values are written as ``null``."""
    _log.info("Replacing %s", path)
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.json(path, schema=rows.schema, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at ``path``."""
    _log.info("Replacing %s", path)
    rows.write.csv(path, mode="overwrite", header=True)
    return read_csv(rows.sparkSession, path, rows.schema.toDDL())


class Bundle:
    """Context manager for writing related datasets to one directory.

    The ``_STATUS`` marker is set to ``complete`` only when the block exits without an error, so
    readers can distinguish a successful run from a partial one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, writer: Writer = write_table
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._writer = writer
        self._status_file = files.join(folder, "_STATUS")

    def __enter__(self) -> "Bundle":
        files.write_text(self._spark, self._status_file, "incomplete")
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            files.write_text(self._spark, self._status_file, "complete")

    def is_complete(self) -> bool:
        """Return whether the last run wrote all of its datasets."""
        return files.read_text(self._spark, self._status_file) == "complete"

    def write(
        self, datasets: Mapping[str, DataFrame], **partition_by: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Write independent datasets concurrently, so small writes do not leave executors idle.

        Each keyword argument maps a Parquet table name to its partition columns.
        """
        with ThreadPoolExecutor(len(datasets)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self._spark)(self._writer),
                    rows,
                    files.join(self._folder, name),
                    *partition_by.get(name, ()),
                )
                for name, rows in datasets.items()
            }
        return {name: future.result() for name, future in futures.items()}


def _write_parquet(
    rows: DataFrame, path: str, partition_by: tuple[str, ...], overwrite_mode: str
) -> None:
    writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
