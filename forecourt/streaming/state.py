"""The two state tables that a micro-batch writes. Any interrupted write can be safely replayed.

A batch only appends its own rows to a backlog. Once the backlog reaches a given number of batches,
it is compacted into the base table, which is partitioned by week to avoid rewriting unchanged data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from forecourt.functions.dates import truncate_to_week
from forecourt.operators.screen import prefilter_by_keys, split_candidates
from forecourt.sources import files
from forecourt.sources.sinks import (
    rebalance_for_write,
    read_table,
    write_partitions,
    write_table,
)

WEEK = "week"
_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class _Backlog:
    """Uncompacted batches, stored in numbered directories that are reused after each compaction."""

    spark: SparkSession
    path: str

    def span(self) -> tuple[int, int]:
        """Return the IDs of the last compacted batch and the last appended batch."""
        last_compacted, last_added = (
            files.read_text(self.spark, self._stamp_file) or "0 0"
        ).split()
        return int(last_compacted), int(last_added)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        last_compacted, _ = self.span()
        written_df = write_table(
            df, files.join(self.path, str(batch_id - last_compacted))
        )
        files.write_text(self.spark, self._stamp_file, f"{last_compacted} {batch_id}")
        return written_df

    def through(self, batch_id: int, like: DataFrame) -> DataFrame:
        offsets = range(1, batch_id - self.span()[0] + 1)
        batch_paths = (files.join(self.path, str(offset)) for offset in offsets)
        return self.spark.read.schema(like.schema).parquet(*batch_paths)

    def mark_folded(self, batch_id: int) -> None:
        files.write_text(self.spark, self._stamp_file, f"{batch_id} {batch_id}")

    @property
    def _stamp_file(self) -> str:
        return files.join(self.path, "_SPAN")


@dataclass(frozen=True)
class FactLog:
    """A log of all processed facts, used to deduplicate across batches.

    Attributes:
        keys: The non-null columns that uniquely identify a fact.
        day: The non-null event date column. All duplicates of a fact must have the same value.
        fold_every: The number of batches to accumulate before compacting into a few files per week.
    """

    state_dir: str
    keys: Sequence[str]
    day: str
    fold_every: int

    def add(self, facts: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append the facts not seen in earlier batches, evaluating the distinct ``facts`` once.

        Returns the new facts and the previously logged facts, covering at least the same weeks.
        """
        path = files.join(self.state_dir, "facts")
        backlog = _Backlog(
            facts.sparkSession, files.join(self.state_dir, "recent_facts")
        )
        batch_df = facts.withColumn(WEEK, truncate_to_week(self.day))
        if batch_id == 0:
            written_df = write_table(
                _compact_facts(batch_df, 0), path, WEEK, _LAST_BATCH
            )
            backlog.mark_folded(0)
            return written_df, written_df.limit(0)

        # Compact only completed batches, so that a replay sees the same history.
        prev_batch_id = batch_id - 1
        if prev_batch_id - backlog.span()[0] >= self.fold_every:
            compacted_df = _compact_facts(
                backlog.through(prev_batch_id, like=batch_df), prev_batch_id
            )
            write_partitions(compacted_df, path, WEEK, _LAST_BATCH)
            backlog.mark_folded(prev_batch_id)

        batch_df = write_table(batch_df, files.join(self.state_dir, "arrived"))
        weeks = _collect_distinct_weeks(batch_df)
        backlog_df = backlog.through(prev_batch_id, like=batch_df).filter(
            col(WEEK).isin(weeks)
        )
        history_df = _read_weeks(path, weeks, like=batch_df).unionByName(backlog_df)
        # The log is far larger than a batch, so prefilter it to shuffle only candidate duplicates.
        candidates_df = prefilter_by_keys(history_df, batch_df, *self.keys)
        return (
            backlog.add(
                batch_df.join(candidates_df, list(self.keys), "left_anti"), batch_id
            ),
            history_df,
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key.

    Attributes:
        path: The Parquet table as of the last compaction; ``read`` merges in pending changes.
        home_day: The column that determines a new row's week partition. Updates never move the row.
        merge: The aggregate expressions that combine rows with the same key.
        fold_every: The number of batches per compaction. With 1, ``path`` is always up to date.
    """

    path: str
    state_dir: str
    keys: Sequence[str]
    home_day: str
    merge: Sequence[Column]
    fold_every: int

    def upsert(self, summaries: DataFrame, batch_id: int) -> None:
        """Merge ``summaries`` into the table by key, exactly once."""
        spark = summaries.sparkSession
        changes_df = self._merged(summaries)
        backlog = self._backlog(spark)
        marker_path = files.join(self.state_dir, "_STAGED")
        if batch_id == 0:
            write_table(
                rebalance_for_write(self._with_week(changes_df), WEEK), self.path, WEEK
            )
            # Reset the markers so that a stream restarted from scratch does not use stale ones.
            files.write_text(spark, marker_path, "0")
            backlog.mark_folded(0)
            return

        n_pending = batch_id - backlog.span()[0]
        if not n_pending:
            return
        # Stage the merged partitions and write a marker before modifying the table. A replay that
        # finds its marker only copies the staged data again, which keeps the upsert idempotent.
        staging_path = files.join(self.state_dir, "staged")
        if files.read_text(spark, marker_path) != str(batch_id):
            backlog.add(changes_df, batch_id)
            if n_pending < self.fold_every:
                return
            write_table(
                self._weeks_with(backlog.through(batch_id, like=changes_df)),
                staging_path,
            )
            files.write_text(spark, marker_path, str(batch_id))
        staged_df = read_table(spark, staging_path, self._with_week(changes_df).schema)
        write_partitions(rebalance_for_write(staged_df, WEEK), self.path, WEEK)
        backlog.mark_folded(batch_id)

    def read(self, empty_summaries: DataFrame) -> DataFrame:
        """Return the current row per key, shuffling only rows that may have pending changes."""
        spark = empty_summaries.sparkSession
        empty_df = self._merged(empty_summaries)
        if not files.list_names(spark, self.path):
            return empty_df
        base_df = read_table(spark, self.path, empty_df.schema)
        backlog = self._backlog(spark)
        last_compacted, last_added = backlog.span()
        if last_compacted == last_added:
            return base_df
        changes_df = backlog.through(last_added, like=empty_df)
        candidates_df, unchanged_df = split_candidates(base_df, changes_df, *self.keys)
        return unchanged_df.unionByName(
            self._merged(candidates_df.unionByName(changes_df))
        )

    def _backlog(self, spark: SparkSession) -> _Backlog:
        return _Backlog(spark, files.join(self.state_dir, "changes"))

    def _merged(self, summaries: DataFrame, *extra_keys: str) -> DataFrame:
        return summaries.groupBy(*self.keys, *extra_keys).agg(*self.merge)

    def _with_week(self, df: DataFrame) -> DataFrame:
        return df.withColumn(WEEK, truncate_to_week(self.home_day))

    def _weeks_with(self, changes_df: DataFrame) -> DataFrame:
        """Return the updated contents of the week partitions affected by ``changes_df``."""
        keys = list(self.keys)
        updates_df = self._with_week(self._merged(changes_df))
        if self.home_day not in keys:
            base_df = read_table(changes_df.sparkSession, self.path, updates_df.schema)
            key_weeks_df = prefilter_by_keys(
                base_df.select(*keys, col(WEEK).alias("home")), changes_df, *keys
            )
            updates_df = updates_df.join(key_weeks_df, keys, "left").withColumn(
                WEEK, coalesce("home", WEEK)
            )
            updates_df = write_table(
                updates_df.drop("home"), files.join(self.state_dir, "filed")
            )
        current_df = _read_weeks(
            self.path, _collect_distinct_weeks(updates_df), like=updates_df
        )
        return self._merged(current_df.unionByName(updates_df), WEEK)


def _compact_facts(facts: DataFrame, last_batch: int) -> DataFrame:
    return rebalance_for_write(facts, WEEK).withColumn(_LAST_BATCH, lit(last_batch))


def _collect_distinct_weeks(df: DataFrame) -> list[date]:
    """Collect the distinct weeks. The result is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(WEEK).distinct().collect()]


def _read_weeks(path: str, weeks: Sequence[date], like: DataFrame) -> DataFrame:
    """Read the given week partitions with the schema of ``like``, without listing other files."""
    spark = like.sparkSession
    partition_names = files.list_names(spark, path) & {
        f"{WEEK}={week}" for week in weeks
    }
    partition_paths = [files.join(path, name) for name in sorted(partition_names)]
    reader = spark.read.schema(like.schema).option("basePath", path)
    return reader.parquet(*partition_paths).select(like.columns)
