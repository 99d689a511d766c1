"""License detection using an exact set-similarity join of text blocks with notice templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any
order. The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008): words are sorted by ascending corpus frequency, and prefix, length and positional filters
prune candidate pairs with no false negatives. The templates are an in-memory list sent to every
task, so only the counts of their words are shuffled.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A block ends at an
empty line or a sentence boundary: terminal punctuation followed by a line break, or by a space and
a capitalised word. This keeps line-wrapped sentences intact and prevents words scattered across a
long paragraph from matching a notice.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from forecourt.llm.batches import Chunk, Columns, map_chunks, with_computed_columns
from forecourt.llm.license_templates import PHRASES, TEMPLATES, Template
from forecourt.llm.tables import text_or_empty
from forecourt.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_class,
    distinct,
    byte_class_mask,
    concat_ranges,
    split_words,
    utf8_bytes,
)

MIN_CONTAINMENT = 0.8

_SENTENCE_END_BYTES = byte_class(".!?")
_UPPERCASE_BYTES = byte_class(string.ascii_uppercase)

_FINDINGS_SCHEMA = """
    n_words bigint,
    mentions array<struct<word: bigint, label: string>>,
    notices array<struct<word: bigint, template: int, containment: double, label: string>>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words``, phrase ``mentions`` and license ``notices``.

    A notice is emitted for every (block, template) pair with containment of at least
    ``min_containment``; its ``label`` is null if the block's wording indicates another license.
    ``word`` is the zero-based word offset where a phrase or block starts. A null or empty text
    yields zero words and two empty arrays. Empty input returns no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, not {min_containment}"
        )
    template_text = " ".join(
        f"{tmpl.text} {tmpl.marks} {tmpl.rivals}" for tmpl in templates
    )
    tokens = _sort_by_block_frequency(
        docs.select(text_or_empty(text)), sorted(set(_tokens(template_text)))
    )
    index = _TemplateIndex(templates, tokens, Fraction(str(min_containment)))

    def scan_chunk(texts: pa.Array) -> Columns:
        words = _words(texts)
        return {
            "n_words": words.counts,
            "mentions": _group_by_text(words, _find_mentions(words, phrases)),
            "notices": _group_by_text(
                words, index.join(words, _find_block_starts(texts, words))
            ),
        }

    return with_computed_columns(
        docs, scan_chunk, _FINDINGS_SCHEMA, text_or_empty(text)
    )


class _TemplateIndex:
    """Inverted index over template prefixes. Words are encoded as their rank in ``tokens``."""

    def __init__(
        self, templates: Sequence[Template], tokens: list[str], threshold: Fraction
    ) -> None:
        rank_by_token = {token: rank for rank, token in enumerate(tokens)}

        def encode(text: str) -> set[int]:
            return {rank_by_token[token] for token in _tokens(text)}

        self._tokens = tokens
        self._templates = [
            (encode(tmpl.text), encode(tmpl.marks), encode(tmpl.rivals), tmpl.label)
            for tmpl in templates
        ]
        sizes = [len(ranks) for ranks, *_ in self._templates]
        if not sizes or not all(sizes):
            raise ValueError(
                "at least one template is needed, and each must have a word"
            )
        self._needed = np.array([math.ceil(threshold * size) for size in sizes])
        # To meet the threshold, a block needs one of a template's first (size - needed + 1) words.
        postings = sorted(
            (rank, template_id, len(ranks) - position - 1)
            for template_id, (ranks, *_) in enumerate(self._templates)
            for position, rank in enumerate(
                sorted(ranks)[: len(ranks) - self._needed[template_id] + 1]
            )
        )
        self._ranks, self._numbers, self._words_after = np.array(postings).T

    def join(self, words: Words, block_starts: np.ndarray) -> Iterator[tuple]:
        """Yield (block start, template index, containment, label) for every match."""
        blocks, ranks = _build_block_token_sets(words, block_starts, self._tokens)
        bounds = np.searchsorted(blocks, np.arange(len(block_starts) + 1))
        for block, template_id in self._candidates(blocks, ranks, bounds):
            block_ranks = set(ranks[bounds[block] : bounds[block + 1]].tolist())
            template_ranks, required, excluded, label = self._templates[template_id]
            if (overlap := len(template_ranks & block_ranks)) >= self._needed[
                template_id
            ]:
                label_applies = required <= block_ranks and excluded.isdisjoint(
                    block_ranks
                )
                yield block_starts[block], template_id, overlap / len(template_ranks), (
                    label if label_applies else None
                )

    def _candidates(
        self, blocks: np.ndarray, ranks: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        # Prefix filter: pair each word of a block with the templates that have it in their prefix.
        starts = np.searchsorted(self._ranks, ranks)
        n_postings = np.searchsorted(self._ranks, ranks, "right") - starts
        entry = np.repeat(np.arange(len(ranks)), n_postings)
        posting = concat_ranges(starts, n_postings)

        # Length filter.
        length_mask = (
            np.diff(bounds)[blocks[entry]] >= self._needed[self._numbers[posting]]
        )
        entry = entry[length_mask][::-1]
        posting = posting[length_mask][::-1]

        # Positional filter: both sides need enough words after their last common prefix word.
        pairs = blocks[entry] * len(self._templates) + self._numbers[posting]
        pairs, last, overlap = np.unique(pairs, return_index=True, return_counts=True)
        block, template_id = np.divmod(pairs, len(self._templates))
        remaining = np.minimum(
            bounds[block + 1] - entry[last] - 1, self._words_after[posting[last]]
        )
        is_candidate = overlap + remaining >= self._needed[template_id]
        return zip(
            block[is_candidate].tolist(),
            template_id[is_candidate].tolist(),
            strict=True,
        )


def _sort_by_block_frequency(texts: DataFrame, tokens: list[str]) -> list[str]:
    """Sort tokens by the number of blocks containing them across all texts, rarest first."""

    def count_blocks(chunks: Iterator[Chunk]) -> Iterator[Columns]:
        n_blocks = np.zeros(len(tokens), np.int64)
        for (chunk,) in chunks:
            words = _words(chunk)
            _, token_indices = _build_block_token_sets(
                words, _find_block_starts(chunk, words), tokens
            )
            n_blocks += np.bincount(token_indices, minlength=len(tokens))
        yield {"token": tokens, "n_blocks": n_blocks}

    counts = (
        map_chunks(texts, count_blocks, "token string, n_blocks bigint")
        .groupBy("token")
        .sum()
    )
    n_blocks = dict(counts.collect())
    return sorted(tokens, key=lambda token: n_blocks.get(token, 0))


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _tokens(text: str) -> list[str]:
    words = _words(pa.array([text]))
    return words.vocabulary.take(words.codes).to_pylist()


def _lookup_token_indices(words: Words, tokens: list[str]) -> np.ndarray:
    """Return each word's index in ``tokens``, or -1 if it is absent."""
    indices = pc.index_in(words.vocabulary, pa.array(tokens, words.vocabulary.type))
    return indices.fill_null(-1).to_numpy()[words.codes]


def _find_block_starts(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the index of the first word of each block."""
    data, _ = utf8_bytes(texts)
    newlines = np.flatnonzero(data[1:] == ord("\n")) + 1
    last_byte_idx = np.maximum(newlines - 1 - (data[newlines - 1] == ord("\r")), 0)
    line_ends = newlines[
        byte_class_mask(data[last_byte_idx], _SENTENCE_END_BYTES)
        | (data[last_byte_idx] == ord("\n"))
    ]
    punct_idx = np.flatnonzero(
        byte_class_mask(data[:-1], _SENTENCE_END_BYTES) & (data[1:] == ord(" "))
    )
    after_line, after_punct = (
        np.searchsorted(words.starts, ends) for ends in (line_ends, punct_idx)
    )
    is_capitalised = np.append(
        byte_class_mask(data[words.starts], _UPPERCASE_BYTES), False
    )
    return distinct(
        np.concatenate(
            [words.bounds, after_line, after_punct[is_capitalised[after_punct]]]
        )
    )


def _build_block_token_sets(
    words: Words, block_starts: np.ndarray, tokens: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (block index, token index) pairs as two parallel arrays.

    Words not in ``tokens`` are dropped because they cannot contribute to an overlap.
    """
    token_indices = _lookup_token_indices(words, tokens)
    word_indices = np.flatnonzero(token_indices >= 0)
    blocks = np.searchsorted(block_starts, word_indices, "right") - 1
    return np.divmod(
        distinct(blocks * len(tokens) + token_indices[word_indices]), len(tokens)
    )


def _find_mentions(words: Words, phrases: Mapping[str, str]) -> Iterator[tuple]:
    """Yield (start word index, label) wherever a phrase's words occur consecutively."""
    tokens = sorted(set(_tokens(" ".join(phrases))))
    token_indices = _lookup_token_indices(words, tokens)
    for phrase, label in phrases.items():
        first, *rest = map(tokens.index, _tokens(phrase))
        starts = np.flatnonzero(token_indices == first)
        starts = starts[starts + len(rest) < words.bounds[words.owners[starts] + 1]]
        for offset, token in enumerate(rest, start=1):
            starts = starts[token_indices[starts + offset] == token]
        yield from ((start, label) for start in starts)


def _group_by_text(words: Words, findings: Iterator[tuple]) -> list[list[tuple]]:
    """Sort findings and group them by text, converting chunk word indices to per-text offsets."""
    by_text: list[list[tuple]] = [[] for _ in words.counts]
    for word_idx, *details in sorted(findings):
        text_idx = words.owners[word_idx]
        by_text[text_idx].append((word_idx - words.bounds[text_idx], *details))
    return by_text
