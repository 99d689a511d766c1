"""DataFrame utilities shared by the corpus operators."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from forecourt.operators.lookup import lookup
from forecourt.operators.screen import split_candidates
from forecourt.sources import files, scratch


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from the directory or URI ``source``."""
    return spark.read.parquet(files.join(source, f"{table_name}.parquet"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, the Parquet output is compressed and supports column pruning.
    """
    path = scratch.make_unique_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_valid_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark would otherwise pass them through."""
    return make_valid_utf8(col(text_col).cast("string"))


def text_or_empty(text_col: str) -> Column:
    """Apply ``to_valid_utf8`` and replace nulls with the empty string."""
    return coalesce(to_valid_utf8(text_col), lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit content hash, used to join findings back to texts without relying on row ids."""
    return unhex(substring(sha2(text, 256), 1, 32))


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(name for n in count() if (name := f"_work{n}") not in existing_names)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand ``struct_col`` into top-level columns, overwriting any with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def split_by_findings(
    df: DataFrame, join_key: Column, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that cannot match and candidate rows left-joined to ``findings``.

    ``findings`` must be a materialized table with one row per ``key``. Both outputs nest the input
    columns in a ``row`` struct. A fixed-size bitmap prefilters the rows, so only the candidates are
    shuffled.
    """
    keyed_df = df.select(struct("*").alias("row"), join_key.alias("key"))
    candidates_df, unmatched_df = split_candidates(keyed_df, findings, "key")
    return unmatched_df, lookup(candidates_df, findings, "key")


def with_findings(df: DataFrame, join_key: Column, findings: DataFrame) -> DataFrame:
    """Left-join ``findings`` on its ``key`` column. The added columns are null for unmatched rows."""
    unmatched_df, joined_df = split_by_findings(df, join_key, findings)
    combined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    temp_col = unused_column_name(df, findings)
    findings_struct = struct(*findings.drop("key").columns).alias(temp_col)
    return flatten_struct(combined_df.select("row.*", findings_struct), temp_col)
