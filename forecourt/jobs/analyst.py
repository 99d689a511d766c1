"""Jobs for ad hoc analysis."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.dates import LOCAL_TIMEZONE
from forecourt.plans import ad_hoc
from forecourt.plans.extracts import EXTRACTS
from forecourt.sources.outputs import output_path
from forecourt.sources.sinks import write_table
from forecourt.sources.snapshots import SnapshotStore
from forecourt.sources.warehouse import Source, Warehouse


def ad_hoc_query(
    spark: SparkSession,
    source: Source,
    *,
    sql: str = ad_hoc.SOURCE_ACTIVITY_SQL,
    name: str = "result",
    output_dir: str | None = None,
) -> DataFrame:
    """Run a SQL query against the source tables by logical name and write the result as ``name``.

    Queries can also select from extracts such as ``unique_bookings`` or ``lead_funnel`` to reuse
    their cleaning logic. Results are written under this job's directory, so ``name`` cannot
    overwrite another job's table.
    """
    src = Warehouse.of(spark, source)
    path = output_path(src, output_dir, "ad_hoc_query", name)
    return write_table(ad_hoc.run_query(src, sql), path)


def cached_extract(
    spark: SparkSession,
    source: Source,
    *,
    extract: str = "daily_inventory",
    force: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Read an expensive extract from its snapshot, rebuilding it if it predates today's load."""
    if extract not in EXTRACTS:
        raise ValueError(
            f"unknown extract {extract!r}; the extracts are {', '.join(EXTRACTS)}"
        )
    src = Warehouse.of(spark, source)
    store = SnapshotStore(spark, output_path(src, output_dir, "snapshots"))
    now = datetime.now(ZoneInfo(LOCAL_TIMEZONE)).replace(tzinfo=None)
    return store.serve(extract, lambda: EXTRACTS[extract](src), now, force).rows
