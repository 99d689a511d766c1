"""Vectorized tokenization of text batches into numpy arrays, with no per-word Python loop."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(characters: str, *, non_ascii: bool = False) -> bytes:
    """Build a table mapping the given ASCII characters, and optionally non-ASCII bytes, to 1."""
    return bytes(
        chr(byte) in characters if byte < 128 else non_ascii for byte in range(256)
    )


NON_SPACE = bytes(not is_space for is_space in byte_class(string.whitespace))
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, non_ascii=True)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, stored as flat arrays.

    Attributes:
        vocabulary: The distinct words.
        codes: Index of each word in ``vocabulary``.
        bounds: Word offsets; text ``n`` spans ``bounds[n]`` to ``bounds[n + 1]`` (exclusive).
        starts: Offset of each word in the concatenated UTF-8 bytes of the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    @cached_property
    def stutters(self) -> np.ndarray:
        """A mask of the words that repeat the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across batches."""
        return hash_strings(self.vocabulary)

    def total(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per vocabulary entry."""
        return segment_sums(vocabulary_values[self.codes], self.bounds)


def split_words(texts: pa.Array, alphabet: bytes = NON_SPACE) -> Words:
    """Split non-null texts into words, defined as maximal runs of bytes from ``alphabet``."""
    data, offsets = utf8_bytes(texts)
    is_word_byte = byte_class_mask(data, alphabet)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    encoded = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_bounds(ends - starts)),
        pa.py_buffer(data[is_word_byte]),
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    return Words(encoded.dictionary, codes, np.searchsorted(starts, offsets), starts)


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII characters that ``ALPHANUMERIC`` would mistake for letters with spaces."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that spreads every input bit over the output."""
    values = (values ^ (values >> 32)) * _ODD_MULTIPLIER
    return values ^ (values >> 29)


def window_hashes(
    values: np.ndarray, segment_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start of each window of ``width`` 64-bit values within one segment."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for shift in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += values[shift : shift + n_windows]
    starts = np.flatnonzero(segment_ids[:n_windows] == segment_ids[width - 1 :])
    return mix64(hashes[starts]), starts


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Convert boundary offsets to the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that make up ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)
