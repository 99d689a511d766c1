"""Redaction of personal data (PII) and nearby terms that could re-identify it.

Masking an email address is not enough if its owner's name appears next to it. Following Sánchez
and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a term's
*disclosure* score for an entity is their pointwise mutual information (PMI) divided by the entity's
information content. The score is 1 if the term only occurs near that entity, and 0 or less if it
reveals nothing about it. Probabilities are estimated from document frequencies across the corpus.

Terms are alphanumeric tokens, compared after ASCII lowercasing. A term co-occurs with an entity if
it falls within a window around a mention, so the number of pairs is linear in the number of
mentions. Apart from these pairs and the term counts, only texts with a sensitive term are shuffled.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    lit,
    log2,
    size,
    sort_array,
    struct,
    try_divide,
)
from xxhash import xxh3_64_digest

from forecourt.llm.batches import (
    Chunk,
    Columns,
    map_chunks,
    partial_sums,
    with_computed_columns,
)
from forecourt.llm.identifiers import PII_DETECTORS, Detector, Mention
from forecourt.llm.tables import (
    digest,
    text_or_empty,
    unused_column_name,
    materialize,
    to_valid_utf8,
    with_findings,
)
from forecourt.llm.words import (
    ALPHANUMERIC,
    replace_unicode_punctuation,
    distinct,
    split_words,
)
from forecourt.operators.lookup import join_matches

TERM_KIND = "term"

_TERM = regex.compile(r"[\p{L}\p{N}\p{M}]+")


@dataclass(frozen=True)
class SanitisationPolicy:
    """PII detectors and the disclosure thresholds for redacting nearby terms.

    Attributes:
        window: Number of terms on each side of a mention that count as co-occurring with it.
        min_contexts: Minimum number of distinct context windows in which a term must co-occur with
            an entity. Defaults to 1 because most people are mentioned only once. Higher values
            avoid redacting rare words that co-occur by chance in a small corpus, no matter how
            often their text is duplicated.
        generalise_from: Minimum disclosure score at which a term is replaced with a broader one.
        remove_from: Minimum disclosure score at which a term is removed.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    window: int = 8
    min_contexts: int = 1
    generalise_from: float = 0.8
    remove_from: float = 0.95


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_col: str = "text",
) -> DataFrame:
    """Add columns for the PII ``spans`` found in each full text and the ``sanitised`` text.

    Spans use code point offsets and are ordered by detector and start, with sensitive terms last.
    Mentions are replaced with placeholders such as ``[EMAIL]``; overlapping mentions share one.
    A sensitive term is redacted throughout any text where it co-occurs with its entity, so texts
    with no mentions are never modified. Null texts have no spans and stay null. Duplicate rows
    count as separate documents and get identical results. Empty input returns no rows.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    entity_contexts = materialize(_extract_entity_contexts(texts, policy))
    sensitive_pairs = _compute_disclosures(texts, entity_contexts, policy).filter(
        col("disclosure") >= policy.generalise_from
    )
    terms_col = unused_column_name(docs)
    findings = materialize(
        join_matches(
            _pairs(entity_contexts).drop("context").distinct(),
            sensitive_pairs,
            "entity",
            "term",
        )
        .groupBy("key")
        .agg(sort_array(collect_set(struct("disclosure", "term"))).alias(terms_col))
    )

    def sanitise_chunk(chunk: pa.Array, sensitive_terms: pa.ListArray) -> Columns:
        raw_texts = chunk.to_pylist()
        results = [
            _sanitise_text(
                text,
                {entry["term"]: entry["disclosure"] for entry in doc_terms or ()},
                policy,
            )
            for text, doc_terms in zip(
                raw_texts, sensitive_terms.to_pylist(), strict=True
            )
        ]
        return dict(
            zip(("spans", "sanitised"), zip(*results, strict=True), strict=True)
        )

    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
    joined_df = with_findings(docs, digest(text_or_empty(text_col)), findings)
    input_cols = to_valid_utf8(text_col), col(terms_col)
    return with_computed_columns(joined_df, sanitise_chunk, schema, *input_cols).drop(
        terms_col
    )


def _extract_entity_contexts(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per document and ``entity``, with nearby ``terms`` and their context hashes."""

    def extract_contexts(text: str) -> list[tuple]:
        if not (mentions := _find_mentions(text, policy)):
            return []
        terms = _find_terms(text, mentions)
        contexts_by_entity: dict[int, dict[int, int]] = {}
        for mention in mentions:
            index = bisect_left(terms, mention.start, key=regex.Match.start)
            window = [
                t[0]
                for t in terms[max(index - policy.window, 0) : index + policy.window]
            ]
            contexts = dict.fromkeys(
                map(_hash_term, window), _hash_term(" ".join(window))
            )
            contexts_by_entity.setdefault(
                _hash_term(f"{mention.kind} {mention.entity}"), {}
            ).update(contexts)
        return [
            (entity, list(contexts.items()))
            for entity, contexts in contexts_by_entity.items()
        ]

    def process_chunk(chunk: pa.Array) -> Columns:
        return {"seen": [extract_contexts(text) for text in chunk.to_pylist()]}

    schema = "seen array<struct<entity: long, terms: array<struct<term: long, context: long>>>>"
    contexts_df = with_computed_columns(
        texts, process_chunk, schema, col("text")
    ).filter(size("seen") > 0)
    return contexts_df.select(digest(col("text")).alias("key"), "seen").select(
        "key", inline("seen")
    )


def _pairs(entity_contexts: DataFrame) -> DataFrame:
    return entity_contexts.select("key", "entity", inline("terms"))


def _compute_disclosures(
    texts: DataFrame, entity_contexts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Compute the ``disclosure`` score for each entity-term pair that meets ``min_contexts``."""
    pairs = _pairs(entity_contexts)
    n_contexts = count_distinct("context") if policy.min_contexts > 1 else lit(1)
    pair_counts = (
        pairs.groupBy("entity", "term")
        .agg(count("*").alias("n_both"), n_contexts.alias("n_contexts"))
        .filter(col("n_contexts") >= policy.min_contexts)
    )
    entity_counts = entity_contexts.groupBy("entity").agg(count("*").alias("n_entity"))
    # Both sides are already partitioned by term, so this join drops most of the vocabulary without another shuffle.
    term_counts = _compute_document_frequencies(texts, policy).join(
        pairs.select("term").distinct(), "term"
    )
    counts = join_matches(
        join_matches(pair_counts, entity_counts, "entity"), term_counts, "term"
    )
    information_content = log2(texts.count() / col("n_entity"))
    pmi = information_content + log2(col("n_both") / col("n_term"))
    # An entity present in every text has zero information content, so there is nothing to disclose.
    disclosure = try_divide(pmi, information_content)
    return counts.select("entity", "term", disclosure.alias("disclosure"))


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count the texts that contain each ``term``, ignoring occurrences inside mentions."""

    def count_terms(chunk: pa.Array) -> Columns:
        masked = pa.array(
            [
                _mask_mentions(text, _find_mentions(text, policy))
                for text in chunk.to_pylist()
            ]
        )
        words = split_words(
            pc.ascii_lower(replace_unicode_punctuation(masked)), ALPHANUMERIC
        )
        doc_frequencies = np.bincount(distinct(words.codes << 32 | words.owners) >> 32)
        return {
            "term": words.vocabulary_hashes.view(np.int64),
            "n_term": doc_frequencies,
        }

    def aggregate_partition(chunks: Iterator[Chunk]) -> Iterator[Columns]:
        return partial_sums(starmap(count_terms, chunks), "term", "n_term")

    partial_counts = map_chunks(
        texts, aggregate_partition, "term bigint, n_term bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))


def _sanitise_text(
    text: str | None, disclosures: dict[int, float], policy: SanitisationPolicy
) -> tuple[list[tuple], str | None]:
    """Return the redacted spans and sanitised text, given the sensitive terms' disclosure scores."""
    if not text or not (mentions := _find_mentions(text, policy)):
        return [], text
    spans = [mention[:3] for mention in mentions]
    edits = [
        (mention.start, mention.end, f"[{mention.kind.upper()}]")
        for mention in mentions
    ]
    for term in _find_terms(text, mentions) if disclosures else ():
        if (disclosure := disclosures.get(_hash_term(term[0]))) is not None:
            spans.append((TERM_KIND, *term.span()))
            should_remove = disclosure >= policy.remove_from
            edits.append(
                (*term.span(), "" if should_remove else _generalise_term(term[0]))
            )
    return spans, _apply_edits(text, edits)


def _generalise_term(term: str) -> str:
    """Mask the second half of a number (e.g. 19xx), or replace any other term with a placeholder."""
    if term.isdigit():
        return term[: len(term) // 2].ljust(len(term), "x")
    return "[NAME]" if term[0].isupper() else "[TERM]"


def _find_mentions(text: str, policy: SanitisationPolicy) -> list[Mention]:
    return [
        mention for detector in policy.detectors for mention in detector.mentions(text)
    ]


def _find_terms(text: str, mentions: list[Mention]) -> list[regex.Match]:
    """Find all terms outside the mentions, preserving their offsets in the original text."""
    return list(_TERM.finditer(_mask_mentions(text, mentions)))


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Replace each mention with spaces, preserving character offsets."""
    parts, cursor = [], 0
    for start, end in sorted(mention[1:3] for mention in mentions):
        parts += text[cursor:start], " " * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    """Apply span replacements. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _hash_term(term: str) -> int:
    return int.from_bytes(xxh3_64_digest(term.encode().lower()), signed=True)
