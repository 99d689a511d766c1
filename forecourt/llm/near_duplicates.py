"""Near-duplicate grouping with bottom-k MinHash sketches, verifying each edge on full shingle sets.

1. Identical texts collapse into one node, which keeps the k smallest hashes of its shingles.
2. The sketch values form an inverted index. Near duplicates share many values, so a node only needs
   to be in its shortest posting lists, which excludes those of common passages.
3. Each posting list selects a hub node, and lists with the same hub form a candidate group. A text
   is thus shuffled to about one group instead of once per list, and no pairs are shuffled.
4. Each candidate group is partitioned into cells of bounded size. Within a cell, posting list
   overlaps generate candidate edges, union sketches filter them and the full sets verify them. Each
   cell emits only a spanning forest.
5. The hub is replicated to every cell. Members that are not connected to it, and that share enough
   shingles with other texts, are then compared with the rest of the group, block by block.
6. Connected components merges the forests.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import Chunk, Columns, map_chunks, with_computed_columns
from forecourt.llm.sketches import SimilarityConfig, merge_similar, build_shingle_sets
from forecourt.llm.tables import digest, text_or_empty, split_by_findings, materialize
from forecourt.operators.components import connected_components
from forecourt.operators.lookup import join_matches, lookup
from forecourt.operators.reshape import union_by_name
from forecourt.operators.screen import prefilter_by_keys
from forecourt.operators.top_row import nulls_last

# Target total weight per block. A member's weight is its shingle count plus a constant, which
# bounds both a cell's memory use and its number of pairs.
BLOCK_WEIGHT = 500_000
_MEMBER_WEIGHT = 1_000

_CELL_KEYS = ("hub", "block", "other_block")
_EDGES_PER_BATCH = 10_000


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text that is null
    or has no words has no shingles and no edges. Ids may be null or duplicated: each row is treated
    as a document, and ``component_id`` is null only if all ids in the component are null. Other
    columns are not read, and empty input returns no rows. ``block_weight`` does not affect results.
    """
    rows, groups = _group(docs, similarity, doc_id, text, block_weight)
    return lookup(rows.drop("sketch"), groups, "key").select(
        col("id").alias(doc_id),
        "n_shingles",
        coalesce("least_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``group_near_duplicates`` group.

    Rows without words belong to no group and are all kept. The output has the columns of ``docs``.
    """
    _, groups = _group(docs, similarity, doc_id, text, block_weight)
    unmatched, joined = split_by_findings(
        docs, digest(text_or_empty(text)), materialize(groups)
    )
    canonical = joined.filter(
        col("leads") & col("row")[doc_id].eqNullSafe(col("least_id"))
    )
    ungrouped = joined.filter(isnull("leads"))
    return union_by_name(
        unmatched, ungrouped, canonical.dropDuplicates(["key"])
    ).select("row.*")


def _group(
    docs: DataFrame,
    similarity: SimilarityConfig,
    doc_id: str,
    text: str,
    block_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the sketched rows and the duplicate groups.

    Each grouped text has its group's ``least_id`` and a ``leads`` flag marking the canonical text.
    """

    def compute_sketches(chunk: pa.Array) -> Columns:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "sketch": sketches,
        }

    texts = docs.select(col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    texts = texts.withColumn("key", digest(col("text")))
    schema = "n_shingles bigint, sketch array<bigint>"
    rows = materialize(
        with_computed_columns(texts, compute_sketches, schema, col("text")).drop("text")
    )
    nodes = materialize(
        rows.filter(col("n_shingles") > 0)
        .groupBy("key", "n_shingles", "sketch")
        .agg(F.min("id").alias("id"), count("*").alias("n_rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(
        _with_blocks(_build_candidate_groups(nodes, similarity), nodes, block_weight)
    )
    edges = materialize(
        _link_cells(
            _assign_hub_cells(members), _get_member_texts(texts, members), similarity
        )
    )
    multi_block_members = members.filter(col("n_blocks") > 1)
    if not multi_block_members.isEmpty():
        multi_block_texts = materialize(_get_member_texts(texts, multi_block_members))
        candidates = _prune_candidates(
            multi_block_members, edges, multi_block_texts, similarity
        )
        cell_assignments = _assign_cross_block_cells(
            materialize(candidates), block_weight
        )
        edges = edges.union(
            _link_cells(cell_assignments, multi_block_texts, similarity)
        )
    return rows, _build_duplicate_groups(
        nodes, connected_components(edges, "node", "root")
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its posting lists.

    Any two near duplicates share a hub. This relies on prefix filtering: under any global ordering,
    two sketches that share ``needed`` values share one outside the last ``needed - 1`` of either.
    The ordering used here puts values with the longest posting lists last.
    """
    numerator, denominator = similarity.ratio
    min_overlap = expr(
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
    )
    postings = nodes.select(
        "node",
        size("sketch").alias("n_values"),
        least(min_overlap, lit(similarity.min_agreement)).cast("int").alias("needed"),
        explode("sketch").alias("value"),
    )
    posting_counts = postings.groupBy("value").count().filter(col("count") > 1)
    n_shared = size("shared")
    prefix_postings = materialize(
        join_matches(postings, posting_counts, "value")
        .groupBy("node", "n_values", "needed")
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
        .filter(n_shared >= col("needed"))
        .select(
            "node",
            (col("n_values") - n_shared).alias("n_private"),
            explode(F.slice("shared.value", 1, n_shared - col("needed") + 1)).alias(
                "value"
            ),
        )
    )
    # The hub is the member with the fewest unshared values, as it most likely matches the others.
    hubs = (
        prefix_postings.groupBy("value")
        .agg(
            F.min(struct("n_private", "node"))["node"].alias("hub"),
            count("*").alias("count"),
        )
        .filter(col("count") > 1)
    )
    return join_matches(prefix_postings, hubs, "value").select("hub", "node").distinct()


def _with_blocks(
    candidate_groups: DataFrame, nodes: DataFrame, block_weight: int
) -> DataFrame:
    """Add each member's ``key`` and ``n_shingles``, and its candidate group's ``n_blocks``."""
    members = candidate_groups.join(nodes.select("node", "key", "n_shingles"), "node")
    block_counts = members.groupBy("hub").agg(
        _n_blocks(lit(True), block_weight).alias("n_blocks")
    )
    return join_matches(members, block_counts, "hub")


def _n_blocks(condition: Column, block_weight: int) -> Column:
    weight = when(condition, col("n_shingles") + _MEMBER_WEIGHT).otherwise(0)
    return least(ceil(F.sum(weight) / block_weight), count_if(condition))


def _assign_hub_cells(members: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into one cell per block, replicating the hub to each."""
    hashed_block = array(pmod(xxhash64("node"), "n_blocks"))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    blocks = when(col("node") == col("hub"), all_blocks).otherwise(hashed_block)
    cell_assignments = members.withColumn("block", explode(blocks))
    return cell_assignments.withColumns(
        {"other_block": col("block"), "label": col("node")}
    )


def _prune_candidates(
    members: DataFrame, edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unshared shingles and add the current component ``label``.

    This prunes texts that only share a passage, however many there are, without losing any edges.
    """

    def count_shingles(chunks: Iterator[Chunk]) -> Iterator[Columns]:
        for chunk, nodes in chunks:
            shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
            node_ids = np.repeat(
                nodes.to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            shingles, first_idx, _, counts = np.unique_all(np.concatenate(shingle_sets))
            yield {
                "shingle": shingles,
                "node": node_ids[first_idx],
                "n_holders": counts,
            }

    node_texts = texts.join(members.select("key", "node").distinct(), "key").select(
        "text", "node"
    )
    unshared_counts = (
        map_chunks(
            node_texts, count_shingles, "shingle bigint, node bigint, n_holders bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("n_holders").alias("n_holders"), F.min("node").alias("node"))
        .filter(col("n_holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    candidates = lookup(members, unshared_counts, "node").filter(
        similarity.is_met(n_shared, col("n_shingles"))
    )
    return lookup(candidates, edges, "hub", "node").withColumn(
        "label", coalesce("root", "node")
    )


def _assign_cross_block_cells(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign one cell per block pair in a candidate group, unless both are connected to the hub.

    Blocks of members that are not yet connected to the hub are numbered first.
    """
    is_unlinked = col("label") != col("hub")
    block_counts = members.groupBy("hub").agg(
        _n_blocks(is_unlinked, block_weight).alias("n_apart"),
        greatest(_n_blocks(~is_unlinked, block_weight), lit(1)).alias("n_linked"),
    )
    n_unlinked = col("n_apart")
    n_linked = col("n_linked")
    node_hash = xxhash64("node")
    block = when(is_unlinked, pmod(node_hash, n_unlinked)).otherwise(
        n_unlinked + pmod(node_hash, n_linked)
    )
    partner_blocks = sequence(
        lit(0), when(is_unlinked, n_unlinked + n_linked).otherwise(n_unlinked) - 1
    )
    return (
        join_matches(members, block_counts.filter(n_unlinked > 0), "hub")
        .withColumn("partner", explode(partner_blocks))
        .filter(col("partner") != block)
        .withColumns(
            {
                "block": least(block, "partner"),
                "other_block": greatest(block, "partner"),
            }
        )
    )


def _get_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one ``text`` per member ``key``. The prefilter may also pass a few non-members."""
    return prefilter_by_keys(
        texts.select("key", "text"), members, "key"
    ).dropDuplicates(["key"])


def _link_cells(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each cell's spanning forest as (``hub``, ``node``, ``root``) edges.

    ``seats`` holds the cell assignments. The hub is used as the root where possible.
    """

    def iter_members(chunks: Iterator[Chunk]) -> Iterator[tuple]:
        for chunk, *id_columns in chunks:
            nodes, labels, *cell_keys = (column.to_pylist() for column in id_columns)
            shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
            yield from zip(
                zip(*cell_keys, strict=True), nodes, labels, shingle_sets, strict=True
            )

    def iter_edges(chunks: Iterator[Chunk]) -> Iterator[tuple[int, int, int]]:
        for (hub, *_), cell_members in groupby(iter_members(chunks), itemgetter(0)):
            _, nodes, labels, shingle_sets = zip(*cell_members, strict=True)
            roots = merge_similar(shingle_sets, labels, similarity).tolist()
            yield from (
                (hub, *edge)
                for edge in zip(nodes, roots, strict=True)
                if edge[0] != edge[1]
            )

    def batch_edges(chunks: Iterator[Chunk]) -> Iterator[Columns]:
        for edges in batched(iter_edges(chunks), _EDGES_PER_BATCH):
            yield dict(zip(("hub", "node", "root"), np.array(edges).T, strict=True))

    cells = (
        texts.join(seats, "key")
        .select("text", "node", "label", *_CELL_KEYS)
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, col("label") != col("hub"))
    )
    return map_chunks(cells, batch_edges, "hub bigint, node bigint, root bigint")


def _build_duplicate_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    node_roots = nodes.select("node", "key", "id", "n_rows").join(
        components, "node", "left"
    )
    node_roots = node_roots.withColumn("root", coalesce("root", "node"))
    group_stats = node_roots.groupBy("root").agg(
        F.min("id").alias("least_id"),
        min_by("node", nulls_last("id", "key")).alias("leader"),
        F.sum("n_rows").alias("group_rows"),
    )
    return join_matches(
        node_roots, group_stats.filter(col("group_rows") > 1), "root"
    ).select("key", "least_id", (col("node") == col("leader")).alias("leads"))
