"""A fixed-size Bloom filter that lets tasks drop most non-matching hashes before a shuffle.

It has no false negatives, but must be followed by an exact join to remove false positives. The
false positive rate is 1 in 2,000 with a million keys and 1 in 20 with ten million.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# A hash's high bits select one of 2**20 64-bit words; its low bits select three bits in that word.
_ADDRESS_BITS = 20
_BIT_INDEX_SHIFTS = (0, 6, 12)


class BloomFilter:
    """An 8 MB Bloom filter over the 64-bit hashes in column ``key`` of a DataFrame of any size."""

    def __init__(self, df: DataFrame, key: str) -> None:
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(key, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_INDEX_SHIFTS
        )
        bitmask = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", one, pos) for pos in bit_positions),
        )
        word_index = shiftrightunsigned(key, 64 - _ADDRESS_BITS)
        word_indices, words = (
            df.groupBy(word_index).agg(bit_or(bitmask)).toArrow().columns
        )
        self._words = np.zeros(2**_ADDRESS_BITS, np.uint64)
        self._words[word_indices.to_numpy()] = words.to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be present in the filter."""
        words = self._words[(hashes >> 64 - _ADDRESS_BITS).view(np.int64)]
        candidates = np.flatnonzero(words)
        for shift in _BIT_INDEX_SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
