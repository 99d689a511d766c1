"""Deciding on a broadcast by measuring the table, where that saves shuffling a far larger one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, octet_length

from forecourt.functions.numbers import total

BROADCAST_LIMIT_BYTES = 128 * 2**20

# What a row takes in a broadcast hash table besides its values.
_ROW_OVERHEAD_BYTES = 64


def fits_broadcast(table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether a table of text columns takes at most ``limit_bytes``. This computes the table."""
    row_bytes = octet_length(concat_ws("", *table.columns)) + _ROW_OVERHEAD_BYTES
    return table.agg(total(row_bytes)).first()[0] <= limit_bytes
