"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"
WAREHOUSE_DIR_SETTING = "spark.sql.warehouse.dir"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_resolve_shared_dir(df.sparkSession))
    return df.checkpoint()


def make_unique_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return files.join(_resolve_shared_dir(spark), "forecourt", "runs", uuid.uuid4().hex)


def _resolve_shared_dir(spark: SparkSession) -> str:
    """Return the configured shared directory. Only local mode falls back to Spark's warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return files.join(spark.conf.get(WAREHOUSE_DIR_SETTING), "forecourt_scratch")
