"""Skew-tolerant equi-joins that let Spark split hot keys across tasks.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from
a shuffle and nothing downstream relies on the join's partitioning. Grouping by the join key just
before the join breaks the first condition and grouping by it afterwards breaks the second, so the
usual "aggregate, then join" sends all rows of a hot key, or all null keys, to one task. Joining on
both the key and its hash gives the join its own partitioning and satisfies both conditions.

Skew is detected from compressed size, and identical rows compress to almost nothing. If ``df`` can
contain duplicates, aggregate them before the join. This adds no cost for ``semi_join`` with a
small table, since Spark then pushes the filter back below the aggregate.

No join hints are used: Spark broadcasts the table if its size is under the session's threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

_KEY_HASH = "_key_hash"


def lookup(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key. Unmatched rows get nulls."""
    return _join(df, lookup_df, keys, "left")


def join_matches(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Inner join ``lookup_df``, dropping unmatched rows."""
    return _join(df, lookup_df, keys, "inner")


def semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, which may contain duplicates."""
    return _join(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not occur in ``keys_df``. Rows with null keys are kept."""
    return _join(df, keys_df.select(*keys).distinct(), keys, "left_anti")


def flag_matches(df: DataFrame, keys_df: DataFrame, *keys: str, flag: str) -> DataFrame:
    """Add a non-null ``flag`` column indicating whether the row's key occurs in ``keys_df``."""
    flagged_keys_df = keys_df.select(*keys).distinct().withColumn(flag, lit(True))
    return lookup(df, flagged_keys_df, *keys).withColumn(flag, isnotnull(flag))


def validate_key_types(
    left_df: DataFrame, right_df: DataFrame, keys: tuple[str, ...]
) -> None:
    """Raise ``TypeError`` if join key types differ, since equal values would hash differently."""
    for key in keys:
        left_type = left_df.schema[key].dataType
        right_type = right_df.schema[key].dataType
        if left_type != right_type:
            raise TypeError(
                f"{key} is {left_type} on one side and {right_type} on the other"
            )


def _join(
    left_df: DataFrame, right_df: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    validate_key_types(left_df, right_df, keys)
    key_hash = F.hash(*keys).alias(_KEY_HASH)
    joined_df = left_df.select("*", key_hash).join(
        right_df.select("*", key_hash), [_KEY_HASH, *keys], how
    )
    return joined_df.drop(_KEY_HASH)
