"""Finding benchmark items in a corpus, even with other numbers, names and units filled in.

Documents and items are turned into templates, and their windows of tokens are joined by hash.
Windows with the same offset between document and item form an alignment. It counts only if its
slots are consistent: where the item repeats a value, the document has to repeat its own. Plain
windows of words go through the same join, so a verbatim copy is found in any case.

The benchmark may have any size. Tasks hold only a Bloom filter of its windows, and the documents'
windows that pass it are all that is shuffled, besides the texts with a finding. Equal items are
searched for once, and the short phrase that an item shares most with others proposes no pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import Columns, build_list_array, with_computed_columns
from forecourt.llm.bloom import BloomFilter
from forecourt.llm.tables import (
    digest,
    text_or_empty,
    split_by_findings,
    materialize,
    with_findings,
)
from forecourt.llm.templates import Tokens, tokenize_variants
from forecourt.llm.words import lengths_to_bounds, window_hashes
from forecourt.operators.lookup import anti_join, join_matches, semi_join, lookup

_WINDOW_KEYS = ("window", "reading")
_ITEM_KEYS = ("wording", "reading")
_WINDOWS_SCHEMA = """windows array<struct<
    window: bigint, reading: int, n_tokens: bigint, start: bigint, fillers: array<bigint>
>>"""


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_item_tokens: Shorter items are skipped, as they are indistinguishable from normal text.
        min_literals: Windows with fewer non-placeholder tokens are skipped as uninformative.
        min_consistency: Minimum fraction of an item's repeated values an alignment must repeat.
        min_tokens: Number of item tokens in consistent alignments that is sufficient for a match.
        min_coverage: Fraction of item tokens that is sufficient, even below ``min_tokens``.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_literals: int = 3
    min_consistency: float = 0.5
    min_tokens: int = 13
    min_coverage: float = 0.7


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    text: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column with one entry per item found in the full text, sorted by ``item_id``.

    Each leak reports the item's ``coverage``, its ``n_matched`` tokens, and whether it is
    ``reparameterised`` (has different slot values). Null or empty documents and items never match.
    Items that share an id, including null, are treated as variants of one item, and the best match
    is reported. An empty benchmark produces empty arrays, and empty ``docs`` returns no rows.
    """
    items = benchmark.select(
        col(item_id_col).alias("item_id"), _hash_item_text(item_text_col)
    ).distinct()
    best = F.max(
        struct("coverage", ~col("reparameterised"), "n_matched", "reparameterised")
    )
    leak = struct("item_id", "best.coverage", "best.n_matched", "best.reparameterised")
    doc_windows, item_windows = _prepare_join_windows(
        docs, benchmark, criteria, text, item_text_col
    )
    findings = materialize(
        join_matches(
            _find_matches(doc_windows, item_windows, criteria), items, "wording"
        )
        .groupBy("key", "item_id")
        .agg(best.alias("best"))
        .groupBy("key")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    flagged = with_findings(docs, digest(text_or_empty(text)), findings)
    return flagged.withColumn("leaks", coalesce("leaks", array()))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    text: str = "text",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving the columns of ``docs``.

    One leak is enough to drop a document, so the first pass searches for one representative of each
    group of items sharing an instruction or template. The second pass searches for the other items
    in the remaining documents only.
    """

    def find_leak_keys(doc_df: DataFrame, item_df: DataFrame) -> DataFrame:
        return materialize(
            _find_matches(doc_df, item_df, criteria).select("key").distinct()
        )

    doc_windows, item_windows = _prepare_join_windows(
        docs, benchmark, criteria, text, item_text_col
    )
    representatives = item_windows.groupBy("family", "reading").agg(
        F.min("wording").alias("wording")
    )
    first_pass = find_leak_keys(
        doc_windows, semi_join(item_windows, representatives, *_ITEM_KEYS)
    )
    second_pass = find_leak_keys(
        anti_join(doc_windows, first_pass, "key"),
        anti_join(item_windows, representatives, *_ITEM_KEYS),
    )
    findings = first_pass.union(second_pass).withColumn("leaks", lit(True))
    unmatched, joined = split_by_findings(docs, digest(text_or_empty(text)), findings)
    return unmatched.select("row.*").union(
        joined.filter(isnull("leaks")).select("row.*")
    )


def _prepare_join_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria,
    text: str,
    item_text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate document windows and the item windows, both deduplicated by text."""
    items = benchmark.select(
        _hash_item_text(item_text_col), text_or_empty(item_text_col).alias("text")
    ).distinct()
    item_windows = materialize(
        _flag_boilerplate(materialize(_build_item_windows(items, criteria)), criteria)
    )
    doc_windows = _build_document_windows(
        docs.select(text_or_empty(text).alias("text")), item_windows, criteria
    )
    return materialize(doc_windows.distinct()), item_windows


def _find_matches(
    doc_windows: DataFrame, item_windows: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Join document and item windows and return the matching items for each document ``key``."""
    # Duplicates are already removed, so one repartition by key serves all downstream aggregations.
    return _matches(
        _join_windows(doc_windows, item_windows).repartition("key"), criteria
    )


def _hash_item_text(item_text_col: str) -> Column:
    return xxhash64(text_or_empty(item_text_col)).alias("wording")


def _build_item_windows(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    def compute_windows(texts: pa.Array) -> Columns:
        widths = range(
            min(criteria.min_item_tokens, criteria.window), criteria.window + 1
        )
        return {"windows": _extract_windows(texts, widths, criteria, None)}

    n_tokens = col("n_tokens")
    return (
        with_computed_columns(items, compute_windows, _WINDOWS_SCHEMA, col("text"))
        .select("wording", inline("windows"))
        .filter(n_tokens >= criteria.min_item_tokens)
        .filter(size("fillers") == least(n_tokens, lit(criteria.window)))
    )


def _flag_boilerplate(windows: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Flag each item's most widely shared span as boilerplate in the ``stock`` column.

    The span is kept too short to match on its own, so every match includes an unflagged window.
    The ``family`` column holds the item's most widely shared window.
    """
    counts = windows.groupBy(*_WINDOW_KEYS).agg((count("*") - 1).alias("n_others"))
    by_item = Window.partitionBy(*_ITEM_KEYS)
    lookahead = by_item.orderBy("start").rangeBetween(
        0, max(criteria.min_tokens - criteria.window - 1, 0)
    )
    weighted = lookup(windows, counts, *_WINDOW_KEYS).withColumn(
        "weight", F.sum("n_others").over(lookahead)
    )
    offset = col("start") - F.max(struct("weight", "start")).over(by_item)["start"]
    in_span = (offset >= 0) & ~_is_enough(offset + size("fillers"), criteria)
    return weighted.select(
        *windows.columns,
        (in_span & (col("n_others") > 0)).alias("stock"),
        F.max(struct("n_others", "window")).over(by_item)["window"].alias("family"),
    )


def _build_document_windows(
    docs: DataFrame, item_windows: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    widths = [
        width for (width,) in item_windows.select(size("fillers")).distinct().collect()
    ]
    bloom_bc = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(item_windows, "window")
    )

    def compute_windows(texts: pa.Array) -> Columns:
        return {
            "windows": _extract_windows(
                texts, widths or [criteria.window], criteria, bloom_bc.value
            )
        }

    return (
        with_computed_columns(docs, compute_windows, _WINDOWS_SCHEMA, col("text"))
        .filter(size("windows") > 0)
        .select(digest(col("text")).alias("key"), "windows")
        .select("key", inline("windows"))
        .drop("n_tokens")
        .withColumnsRenamed({"start": "found_start", "fillers": "found_fillers"})
    )


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all matching windows of the document-item pairs sharing a non-boilerplate window."""
    content_hits = join_matches(
        doc_windows, item_windows.filter(~col("stock")), *_WINDOW_KEYS
    )
    candidate_pairs = content_hits.select("key", *_ITEM_KEYS).distinct()
    boilerplate_windows = join_matches(
        candidate_pairs, item_windows.filter("stock"), *_ITEM_KEYS
    )
    return content_hits.unionByName(
        boilerplate_windows.join(doc_windows, ["key", *_WINDOW_KEYS])
    )


def _matches(hits: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Compute consistent-alignment coverage per document and item tokenization, keeping matches."""
    group_keys = ("key", *_ITEM_KEYS, "n_tokens")
    tokens = hits.select("*", posexplode("fillers").alias("offset", "filler"))
    position = col("start") + col("offset")
    filler = col("filler")
    doc_filler = get("found_fillers", "offset")
    alignments = tokens.groupBy(*group_keys, col("found_start") - col("start")).agg(
        collect_set(position).alias("places"),
        collect_set(
            when(
                filler != 0,
                struct(position, filler, xxhash64(filler, doc_filler).alias("pairing")),
            )
        ).alias("slots"),
        bool_or(filler != doc_filler).alias("reparameterised"),
    )
    n_values = size(array_distinct("slots.filler"))
    n_repeats = size("slots") - n_values
    n_conflicts = size(array_distinct("slots.pairing")) - n_values
    return (
        alignments.filter(
            n_repeats - n_conflicts >= criteria.min_consistency * n_repeats
        )
        .groupBy(*group_keys)
        .agg(
            size(array_distinct(flatten(collect_set("places")))).alias("n_matched"),
            bool_or("reparameterised").alias("reparameterised"),
        )
        .filter(_is_enough(col("n_matched"), criteria))
        .withColumn("coverage", col("n_matched") / col("n_tokens"))
    )


def _is_enough(n_matched: Column, criteria: MatchCriteria) -> Column:
    """Return whether ``n_matched`` of an item's ``n_tokens`` meets either match threshold."""
    coverage = n_matched / col("n_tokens")
    return (n_matched >= criteria.min_tokens) | (coverage >= criteria.min_coverage)


def _extract_windows(
    texts: pa.Array,
    widths: Sequence[int],
    criteria: MatchCriteria,
    bloom: BloomFilter | None,
) -> pa.ListArray:
    """Extract each text's windows in both tokenizations, filtered by literals and ``bloom``."""

    def iter_variant_windows(variant: int, tokens: Tokens) -> Iterator[pa.Table]:
        bounds = np.searchsorted(tokens.owners, np.arange(len(texts) + 1))
        for width in widths:
            hashes, starts = window_hashes(tokens.values, tokens.owners, width)
            selected = bloom.passing(hashes) if bloom else np.arange(len(starts))
            fillers = tokens.fillers[starts[selected, None] + np.arange(width)].view(
                np.int64
            )
            is_informative = (fillers == 0).sum(axis=1) >= criteria.min_literals
            selected = selected[is_informative]
            text_indices = tokens.owners[starts[selected]]
            yield pa.table(
                {
                    "owner": text_indices,
                    "window": hashes[selected].view(np.int64),
                    "reading": np.full(len(selected), variant),
                    "n_tokens": np.diff(bounds)[text_indices],
                    "start": starts[selected] - bounds[text_indices],
                    "fillers": build_list_array(
                        np.arange(len(selected) + 1) * width,
                        fillers[is_informative].ravel(),
                    ),
                }
            )

    parts = [
        part
        for entry in enumerate(tokenize_variants(texts))
        for part in iter_variant_windows(*entry)
    ]
    table = pa.concat_tables(parts).sort_by("owner")
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    return build_list_array(
        lengths_to_bounds(np.bincount(columns.pop("owner"), minlength=len(texts))),
        columns,
    )
