"""Output locations for job results."""

import hashlib

from pyspark.sql import DataFrame

from forecourt.sources import files, scratch
from forecourt.sources.sinks import write_table
from forecourt.sources.warehouse import Warehouse

RESULTS_DIR_SETTING = "spark.forecourt.results.dir"


def output_path(src: Warehouse, output_dir: str | None, *names: str) -> str:
    """Return a job's subdirectory of ``output_dir``. Nothing outside it is ever overwritten.

    ``output_dir`` defaults to a per-source directory under ``RESULTS_DIR_SETTING`` if set, or else
    under Spark's warehouse directory. Clearing scratch storage affects neither.
    """
    for name in names:
        if not name.isidentifier():
            raise ValueError(
                f"a result's name consists of letters, digits and _, not {name!r}"
            )
    if output_dir is None:
        warehouse_id = hashlib.sha256(src.location.encode()).hexdigest()[:16]
        default_dir = files.join(
            src.spark.conf.get(scratch.WAREHOUSE_DIR_SETTING), "forecourt_results"
        )
        output_dir = files.join(
            src.spark.conf.get(RESULTS_DIR_SETTING, default_dir), warehouse_id
        )
    return files.join(str(output_dir), *names)


def write_result_table(
    df: DataFrame, src: Warehouse, output_dir: str | None, name: str
) -> DataFrame:
    """Overwrite the result table ``name`` and return the written rows."""
    return write_table(df, output_path(src, output_dir, name))
