"""Incremental maintenance of a summary table from a file stream.

Late rows must never be dropped, so there is no watermark to evict IDs from a state store, and
streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. State is kept in
two Parquet tables instead: the log of processed facts, and the summary.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources import files
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.state import FactLog, KeyedTable

COMPACTION_INTERVAL = 10


class LiveTable(ABC):
    """A summary table with one row per key; ``read`` returns it as of the latest micro-batch.

    Each batch writes only its delta. Every ``fold_every`` batches, deltas are compacted into the
    Parquet directory ``<output_dir>/<name>``; pass 1 if other tools read that directory directly.

    Attributes:
        name: The table's directory name. Its checkpoint and log are stored in ``<name>_state``.
        source: The source table to stream from.
        fact_keys: The columns that uniquely identify a fact.
        fact_day: The date column of a fact.
        keys: The primary key columns of the table.
        home_day: The date column that determines a new row's weekly partition.
    """

    name: str
    source: str
    fact_keys: tuple[str, ...]
    fact_day: str
    keys: tuple[str, ...]
    home_day: str

    def __init__(
        self, src: Warehouse, output_dir: str, fold_every: int = COMPACTION_INTERVAL
    ) -> None:
        if fold_every < 1:
            raise ValueError(f"fold_every must be 1 or more, not {fold_every}")
        path = files.join(output_dir, self.name)
        state_dir = f"{path}_state"
        self.src = src
        self._checkpoint = files.join(state_dir, "checkpoint")
        self._log = FactLog(state_dir, self.fact_keys, self.fact_day, fold_every)
        self._table = KeyedTable(
            path, state_dir, self.keys, self.home_day, self.merge(), fold_every
        )

    @abstractmethod
    def facts(self, source_df: DataFrame) -> DataFrame:
        """Extract narrow fact rows from the source. Duplicate facts are counted only once."""

    @abstractmethod
    def summaries(self, facts: DataFrame) -> DataFrame:
        """Map each fact to a partial aggregate: the summary row for that fact alone."""

    @abstractmethod
    def merge(self) -> list[Column]:
        """Return the commutative, associative aggregates that merge each key's summaries."""

    def without_copies(self, facts: DataFrame) -> DataFrame:
        """Deduplicate the facts within a batch."""
        return facts.distinct()

    def additions(self, facts: DataFrame, prior_facts: DataFrame) -> DataFrame:
        """Return the summaries added by new facts, given ``prior_facts`` from the same weeks."""
        return self.summaries(facts)

    def condensed(self, initial_summaries: DataFrame) -> DataFrame:
        """Optionally pre-aggregate the first batch; the result must ``merge`` to the same table."""
        return initial_summaries

    def present(self, df: DataFrame) -> DataFrame:
        """Drop any internal columns that are only needed for merging."""
        return df

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the stream with a trigger interval such as '5 minutes', or run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.facts(self.src.stream(self.source, files_per_batch))
            .writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run and return the table."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the current table, which is empty until the first file is processed."""
        empty_summaries = self.summaries(self.facts(self.src.empty(self.source)))
        return self.present(self._table.read(empty_summaries))

    def _apply_batch(self, facts: DataFrame, batch_id: int) -> None:
        updates = self.additions(*self._log.add(self.without_copies(facts), batch_id))
        self._table.upsert(
            self.condensed(updates) if batch_id == 0 else updates, batch_id
        )
