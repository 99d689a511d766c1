"""Main-text extraction by diffing each web page against its nearest neighbour on the same host.

Pages with similar URLs come from the same template, so lines that two such pages share in the same
order are boilerplate. Each host's pages are sorted by path, and a page's lines are aligned with
those of the previous or next page using a longest common subsequence (LCS).

A two-page diff cannot distinguish a rotating advert from an article, or a paragraph quoted by both
pages from boilerplate. Explicit markup therefore overrides the diff result.

Only line hashes are sorted, and large hosts are sorted in slices. A full page is shuffled only if
the diff removes a line that its markup does not already identify as boilerplate.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate, batched
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    floor,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest

from forecourt.llm.batches import Columns, with_computed_columns
from forecourt.llm.html_lines import Line, Zone, extract_visible_lines
from forecourt.llm.tables import (
    digest,
    text_or_empty,
    unused_column_name,
    materialize,
    with_findings,
)
from forecourt.operators.running import running_count, with_running_aggregates
from forecourt.operators.top_row import get_min_row_per_key

# If a diff retains less than this fraction of a page's text, the neighbour may be the same article.
MIN_RETAINED_RATIO = 0.1

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_LARGE_HOST_PAGES = 250
_PAGES_PER_BLOCK = 50
_STRIP_COLUMNS = 8_192


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", *, use_markup: bool = True
) -> DataFrame:
    """Add a ``text`` column with all of a page's non-boilerplate lines, joined by single spaces.

    If ``use_markup`` is false, only the diff is used. The diff removes no lines if the page's URL
    is null or has no host, if it is the only page on its host, or if every line would be removed.
    Identical pages on a host are treated as one page, at their first path in sort order. Ties
    between equally near neighbours go to the earlier one. Null or empty HTML yields an empty
    string, and empty input returns no rows.
    """
    key = digest(concat(_extract_host(url), lit("/"), text_or_empty(html)))
    keyed_pages = pages.select(
        _extract_host(url).alias("host"),
        regexp_extract(text_or_empty(url), _URL, 2).alias("path"),
        key.alias("key"),
        text_or_empty(html).alias("html"),
    )
    fingerprints = _build_page_fingerprints(
        keyed_pages.filter(col("host") != ""), use_markup
    )
    shared_col = unused_column_name(pages)
    findings = materialize(
        _find_shared_lines(_with_neighbours(fingerprints)).toDF("key", shared_col)
    )

    def remove_boilerplate(page: str, shared_lines: set[int]) -> str:
        lines = enumerate(_extract_lines(page, use_markup))
        return " ".join(
            text
            for i, (text, zone) in lines
            if i not in shared_lines and zone != Zone.FURNITURE
        )

    def extract_texts(chunk: pa.Array, shared_lines: pa.ListArray) -> Columns:
        index_sets = (set(indices or ()) for indices in shared_lines.to_pylist())
        return {"text": list(map(remove_boilerplate, chunk.to_pylist(), index_sets))}

    annotated = with_findings(pages, key, findings)
    return with_computed_columns(
        annotated, extract_texts, "text string", text_or_empty(html), col(shared_col)
    ).drop(shared_col)


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Hirschberg's algorithm halves ``left`` and finds the optimal split of ``right``, so the full DP
    table is never stored. Elements unique to one side are dropped first, which resolves most cases.
    """
    common = set(left).intersection(right)
    indices = [i for i, element in enumerate(left) if element in common]
    left, right = [left[i] for i in indices], [
        element for element in right if element in common
    ]
    if len(left) < 2 or left == right:
        return indices
    mid = len(left) // 2
    prefix_lengths = _compute_lcs_lengths(left[:mid], right)
    suffix_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = max(
        range(len(right) + 1), key=lambda j: prefix_lengths[j] + suffix_lengths[j]
    )
    return [
        *(indices[i] for i in longest_common_subsequence(left[:mid], right[:split])),
        *(
            indices[mid + i]
            for i in longest_common_subsequence(left[mid:], right[split:])
        ),
    ]


def _compute_lcs_lengths(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Each DP table row is a bit vector, with a zero bit wherever the length increases. The table is
    processed in column strips, propagating one carry per row, so memory use stays linear.
    """
    carries, increments = [0] * len(left), []
    for strip in batched(right, _STRIP_COLUMNS):
        match_masks: dict[Hashable, int] = defaultdict(int)
        for j, element in enumerate(strip):
            match_masks[element] |= 1 << j
        row = all_ones = (1 << len(strip)) - 1
        for i, element in enumerate(left):
            matches = row & match_masks.get(element, 0)
            if matches or carries[i]:
                total = row + matches + carries[i]
                row, carries[i] = (total | (row - matches)) & all_ones, total >> len(
                    strip
                )
        increments += (bit == "0" for bit in reversed(f"{row:0{len(strip)}b}"))
    return list(accumulate(increments, initial=0))


def _extract_host(url: str) -> Column:
    return lower(regexp_extract(text_or_empty(url), _URL, 1))


def _extract_lines(page: str, use_markup: bool) -> list[Line]:
    lines = extract_visible_lines(page)
    return lines if use_markup else [Line(line.text, Zone.UNMARKED) for line in lines]


def _build_page_fingerprints(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Compute line ``hashes`` and line weights (``stakes``) for each distinct page of a host.

    A line's weight is its length if the diff classifies it, or 0 if the markup does.
    """

    def compute_fingerprints(chunk: pa.Array) -> Columns:
        parsed = [_extract_lines(page, use_markup) for page in chunk.to_pylist()]
        return {
            "hashes": [
                [xxh3_64_intdigest(t.encode()) >> 1 for t, _ in lines]
                for lines in parsed
            ],
            "stakes": [
                [len(t) * (zone == Zone.UNMARKED) for t, zone in lines]
                for lines in parsed
            ],
        }

    fingerprints = with_computed_columns(
        pages,
        compute_fingerprints,
        "hashes array<long>, stakes array<int>",
        col("html"),
    )
    return get_min_row_per_key(
        fingerprints.drop("html").filter(size("hashes") > 0), ["key"], ["path"]
    )


def _with_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Add the previous and next page on the same host as ``before`` and ``after``.

    A window partitioned by host alone would put all of a host's pages in one task. To avoid this
    skew, it runs over blocks of consecutive pages, each padded with one page on either side.
    """
    sort_cols = ["path", "key"]
    numbered = with_running_aggregates(
        fingerprints, ["host"], sort_cols, _LARGE_HOST_PAGES, position=running_count()
    )
    prev_block, current_block, next_block = (
        floor((col("position") + n) / _PAGES_PER_BLOCK) for n in (-1, 0, 1)
    )
    blocks = numbered.withColumn(
        "block", explode(array_distinct(array(prev_block, current_block, next_block)))
    )
    window = Window.partitionBy("host", "block").orderBy("position")
    page = struct("path", "hashes")
    neighbours = {"before": lag(page).over(window), "after": lead(page).over(window)}
    return blocks.withColumns(neighbours).filter(col("block") == current_block)


def _find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the ``key`` and shared line indices of each page where the diff removes lines."""

    def compute_diffs(*columns: pa.Array) -> Columns:
        return {
            "shared": list(
                map(
                    _diff_against_neighbours,
                    *(column.to_pylist() for column in columns),
                )
            )
        }

    input_cols = map(col, ("hashes", "stakes", "path", "before", "after"))
    diffs = with_computed_columns(
        pages, compute_diffs, "shared array<int>", *input_cols
    )
    return diffs.filter(size("shared") > 0).select("key", "shared")


def _diff_against_neighbours(
    hashes: list[int], stakes: list[int], path: str, *others: dict | None
) -> list[int]:
    """Return the indices of lines shared with the nearest neighbour.

    Falls back to the other neighbour if the nearest one looks like a duplicate of the page.
    """
    nearest_first = sorted(
        filter(None, others),
        key=lambda neighbour: -len(commonprefix([path, neighbour["path"]])),
    )
    max_retained, best_shared = -1, []
    for neighbour in nearest_first:
        aligned = longest_common_subsequence(hashes, neighbour["hashes"])
        if len(aligned) == len(hashes):
            continue
        shared = [line for line in aligned if stakes[line]]
        retained = sum(stakes) - sum(stakes[line] for line in shared)
        if retained >= MIN_RETAINED_RATIO * sum(stakes):
            return shared
        if retained > max_retained:
            max_retained, best_shared = retained, shared
    return best_shared
