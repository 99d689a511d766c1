"""A bitmap prefilter that identifies rows with no matching join key before any shuffle.

The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast
regardless of table size. A row whose bit is clear has no match. A row whose bit is set may match,
so an exact join must follow. The false positive rate is 1.5% with a million keys and 14% with ten
million. A saturated bitmap passes every row, which is slower but does not change the result. Set
``BITMAP_WORDS_CONF_KEY`` to increase the bitmap size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
)

from forecourt.operators.lookup import validate_key_types

# Bitmap size in 64-bit words: the config key, the default, and a maximum that caps the broadcast.
BITMAP_WORDS_CONF_KEY = "spark.forecourt.screen.words"
BITMAP_WORDS = 2**20
MAX_BITMAP_WORDS = 2**24

_WORD = "_word"
_BITS = "_bits"
_IS_CANDIDATE = "_passes"


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return all rows whose key occurs in ``keys_df``, plus a few false positives."""
    return (
        flag_candidates(df, keys_df, *keys, flag=_IS_CANDIDATE)
        .filter(_IS_CANDIDATE)
        .drop(_IS_CANDIDATE)
    )


def split_candidates(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows that pass ``prefilter_by_keys`` and the rest, which cannot match."""
    flagged_df = flag_candidates(df, keys_df, *keys, flag=_IS_CANDIDATE)
    return flagged_df.filter(_IS_CANDIDATE).drop(_IS_CANDIDATE), flagged_df.filter(
        ~col(_IS_CANDIDATE)
    ).drop(_IS_CANDIDATE)


def flag_candidates(
    df: DataFrame, keys_df: DataFrame, *keys: str, flag: str
) -> DataFrame:
    """Add a ``flag`` column that is true if the row's key may occur in ``keys_df``.

    Rows with the same key get the same flag. Null is treated as a regular key value.
    """
    validate_key_types(df, keys_df, keys)
    position = pmod(F.hash(*keys), lit(_get_bitmap_word_count(df.sparkSession) * 64))
    word_index = shiftright(position, 6).alias(_WORD)
    bit_index = position % 64
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias(_BITS))
    # The bitmap has at most one row per word, regardless of the number of keys.
    probed_df = df.select("*", word_index).join(broadcast(bitmap_df), _WORD, "left")
    return probed_df.select(
        *df.columns, getbit(_BITS, bit_index).eqNullSafe(1).alias(flag)
    )


def _get_bitmap_word_count(spark: SparkSession) -> int:
    n_words = int(spark.conf.get(BITMAP_WORDS_CONF_KEY, str(BITMAP_WORDS)))
    if not 1 <= n_words <= MAX_BITMAP_WORDS:
        raise ValueError(
            f"{BITMAP_WORDS_CONF_KEY} must lie between 1 and {MAX_BITMAP_WORDS}, not {n_words}"
        )
    return n_words
