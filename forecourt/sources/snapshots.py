"""Cached snapshots of expensive extracts, invalidated by the daily source load."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files
from forecourt.sources.sinks import write_table

# The local time by which the daily source load is complete.
DAILY_LOAD_TIME = time(11, 0)


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's rows, when they were saved, and whether this request rebuilt them."""

    rows: DataFrame
    saved_at: datetime
    rebuilt: bool


class SnapshotStore:
    """File-backed cache with one snapshot per extract name. Nothing is cached in memory."""

    def __init__(
        self, spark: SparkSession, folder: str, daily_load_time: time = DAILY_LOAD_TIME
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._daily_load = daily_load_time

    def serve(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        now: datetime,
        force: bool = False,
    ) -> Snapshot:
        """Return the cached snapshot if it was saved since today's load; otherwise rebuild it.

        ``now`` is local time. ``build_fn`` is called only on a rebuild, so a cache hit never reads
        the sources. Writes alternate between two directories and the ``_CURRENT`` pointer is
        updated last, so a failed rebuild leaves the previous snapshot available.
        """
        if not name.isidentifier():
            raise ValueError(
                f"an extract name consists of letters, digits and _, not {name!r}"
            )
        path = files.join(self._folder, name)
        pointer_file = files.join(path, "_CURRENT")
        version, _, timestamp = (
            files.read_text(self._spark, pointer_file) or ""
        ).partition(" ")
        if timestamp and not force:
            saved_at = datetime.fromisoformat(timestamp)
            if saved_at >= datetime.combine(now.date(), self._daily_load):
                df = self._spark.read.parquet(files.join(path, version))
                return Snapshot(df, saved_at, rebuilt=False)
        version = "b" if version == "a" else "a"
        df = write_table(build_fn(), files.join(path, version))
        files.write_text(self._spark, pointer_file, f"{version} {now.isoformat()}")
        return Snapshot(df, now, rebuilt=True)
