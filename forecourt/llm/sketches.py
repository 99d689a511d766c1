"""Shingling, bottom-k MinHash sketches and near-duplicate clustering for bounded batches of texts.

A shingle set is a sorted array of 64-bit hashes from a single hash function, so its sketch is
simply its first k values. The k smallest values across two sketches are a random sample of the
union of the two sets, and the fraction present in both estimates the Jaccard similarity (Broder,
"On the Resemblance and Containment of Documents", 1997).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import (
    lengths_to_bounds,
    distinct,
    bounds_to_segment_ids,
    find_sorted_indices,
    concat_ranges,
    segment_sums,
    split_words,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two near duplicates.
        miss_rate: Maximum false negative rate of the sketch filter for a pair exactly at the
            threshold. The rate is lower for more similar pairs, and zero for pairs whose union
            fits in a sketch.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.min_agreement < 1
        ):
            raise ValueError(
                f"{self} needs a threshold up to 1 and a sketch large enough for it"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of hashes near duplicates share in a full union sketch, up to ``miss_rate``."""
        k, p = self.sketch_size, Fraction(*self.ratio)
        binomial_pmf = (
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def is_met(self, n_shared: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        """Return whether ``n_shared / n_total`` meets the threshold. Also accepts Spark columns."""
        return n_shared * self.ratio[1] >= n_total * self.ratio[0]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct word shingle hashes of each text.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.vocabulary_hashes[words.codes]
    shingle_hashes, starts = window_hashes(word_hashes, words.owners, shingle_size)
    shingle_sets = np.split(shingle_hashes, np.searchsorted(starts, words.bounds[1:-1]))
    for index in np.flatnonzero((words.counts > 0) & (words.counts < shingle_size)):
        word_slice = slice(words.bounds[index], words.bounds[index + 1])
        shingle_sets[index], _ = window_hashes(
            word_hashes[word_slice], words.owners[word_slice], words.counts[index]
        )
    return [distinct(shingles.view(np.int64)) for shingles in shingle_sets]


def merge_similar(
    shingle_sets: Sequence[np.ndarray],
    labels: Sequence[int],
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the clusters of near-duplicate sets and return the updated cluster labels.

    Pairs are never materialized. Each set is compared with the later sets that still have a
    different label and propagates its label to the matches, so the first set always keeps its label.
    """
    labels = np.array(labels)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketch_index = _SketchIndex(shingle_sets, similarity)
    for query_id, shingles in enumerate(shingle_sets[:-1]):
        candidates = (
            query_id + 1 + np.flatnonzero(labels[query_id + 1 :] != labels[query_id])
        )
        smaller = np.minimum(sizes[candidates], len(shingles))
        larger = np.maximum(sizes[candidates], len(shingles))
        candidates = candidates[similarity.is_met(smaller, larger)]
        if len(candidates):
            candidates = sketch_index.likely(
                query_id, sketch_index.overlapping(query_id, candidates)
            )
        if len(candidates):
            is_shared = (
                find_sorted_indices(
                    shingles, np.concatenate([shingle_sets[i] for i in candidates])
                )
                >= 0
            )
            n_shared = segment_sums(is_shared, lengths_to_bounds(sizes[candidates]))
            matches = candidates[
                similarity.is_met(
                    n_shared, len(shingles) + sizes[candidates] - n_shared
                )
            ]
            labels[np.isin(labels, labels[matches])] = labels[query_id]
    return labels


class _SketchIndex:
    """Inverted index over bottom-k sketches, with one posting list per hash value."""

    def __init__(
        self, shingle_sets: Sequence[np.ndarray], similarity: SimilarityConfig
    ) -> None:
        self._similarity = similarity
        sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        self._values = np.concatenate(sketches)
        self._sizes = np.array([len(sketch) for sketch in sketches])
        self._bounds = lengths_to_bounds(self._sizes)
        order = np.argsort(self._values)
        self._listed = bounds_to_segment_ids(self._bounds)[order]
        self._list_starts = np.searchsorted(self._values[order], self._values)
        self._list_ends = np.searchsorted(self._values[order], self._values, "right")

    def overlapping(self, query_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose sketches share enough hashes with the query sketch."""
        query_slice = slice(*self._bounds[query_id : query_id + 2])
        postings = concat_ranges(
            self._list_starts[query_slice],
            self._list_ends[query_slice] - self._list_starts[query_slice],
        )
        overlaps = np.bincount(self._listed[postings], minlength=len(self._sizes))[
            candidates
        ]
        return candidates[self._is_enough(overlaps, self._sizes[query_id])]

    def likely(self, query_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that may match the query, based on each pair's union sketch."""
        query_sketch = self._values[slice(*self._bounds[query_id : query_id + 2])]
        sizes = self._sizes[candidates]
        hashes = self._values[concat_ranges(self._bounds[candidates], sizes)]
        bounds = lengths_to_bounds(sizes)
        query_ranks = np.searchsorted(query_sketch, hashes)
        is_shared = query_sketch.take(query_ranks, mode="clip") == hashes
        unmatched_cumsum = lengths_to_bounds(~is_shared)
        union_ranks = (
            query_ranks
            + unmatched_cumsum[:-1]
            - np.repeat(unmatched_cumsum[bounds[:-1]], sizes)
        )
        n_shared = segment_sums(
            is_shared & (union_ranks < self._similarity.sketch_size), bounds
        )
        return candidates[
            self._is_enough(
                n_shared, len(query_sketch) + np.diff(unmatched_cumsum[bounds])
            )
        ]

    def _is_enough(self, n_shared: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        """Check overlap exactly for sets that fit in a sketch; allow for sampling error otherwise."""
        meets_threshold = self._similarity.is_met(n_shared, n_total)
        return meets_threshold | (n_shared >= self._similarity.min_agreement)
