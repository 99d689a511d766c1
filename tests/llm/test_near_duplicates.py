from itertools import combinations

import numpy as np
import pytest

from forecourt.llm import near_duplicates
from forecourt.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from forecourt.llm.sketches import SimilarityConfig, merge_similar
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    to_multiset,
    make_documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
)


def brute_force_clusters(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in component) per row using all-pairs Jaccard similarity."""
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))} - {()}
        for tokens in tokenized_docs
    ]
    components = [{n} for n in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    min_ids = (
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    )
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def make_mixed_corpus() -> list[tuple]:
    """Build small clusters, increasingly edited copies, a transitive chain and texts sharing a passage."""
    small_clusters = [
        replace_random_words(prose(n // 3, 15 + 4 * (n // 3)), n, n % 3)
        for n in range(120)
    ]
    edited_copies = [
        replace_random_words(prose(500, 150), n, n % 8) for n in range(120)
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(0, 150, 5)]
    shared_passage_texts = [f"{prose(600, 100)} {prose(700 + n, n)}" for n in range(60)]
    short_texts = ["One two", "one  TWO", "one two three", "ÉTÉ", "été"]
    texts = small_clusters + edited_copies + chain + shared_passage_texts + short_texts
    return list(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("percent", "block_weight"), [(85, 500_000), (85, 6_000), (80, 15_000)]
)
def test_clusters_match_brute_force_regardless_of_block_size(
    cluster_like, percent, block_weight
):
    rows = make_mixed_corpus()
    config = SimilarityConfig(percent / 100)
    docs_df = make_documents(cluster_like, rows)
    clusters_df = group_near_duplicates(docs_df, config, block_weight=block_weight)
    assert to_multiset(clusters_df.collect()) == to_multiset(
        brute_force_clusters(rows, percent)
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for scale in range(1, 60):
        start = 10_000 * scale
        n_shingles = 17 * scale - scale % 2
        rows += [(2 * scale, make_numbered_words(start, start + 20 * scale + 4))]
        rows += [(2 * scale + 1, make_numbered_words(start, start + n_shingles + 4))]
    clustered_rows = group_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(0.85)
    ).collect()
    linked_pair_ids = {
        row.doc_id // 2 for row in clustered_rows if row.doc_id != row.component_id
    }
    assert linked_pair_ids == set(range(2, 60, 2))


def test_sketches_have_no_false_negatives_at_threshold():
    rng = np.random.default_rng(0)
    config = SimilarityConfig(0.85)
    for _ in range(2_000):
        union = rng.integers(-(2**63), 2**63, 400)
        pair = np.sort(union[:370]), np.sort(union[30:])
        assert merge_similar(pair, [5, 3], config).tolist() == [5, 5]


def test_near_identical_texts_and_shared_passages_skip_cross_block_comparisons(
    spark, monkeypatch
):
    edited_copies = [replace_random_words(prose(1, 300), n, 1) for n in range(200)]
    shared_passage_texts = [
        f"{prose(2, 100)} {make_numbered_words(100 * n, 100 * n + 40)}"
        for n in range(200)
    ]
    original_link_cells = near_duplicates._link_cells
    assignment_counts = []

    def spy_link_cells(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_link_cells(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_cells", spy_link_cells)
    docs_df = make_documents(spark, enumerate(edited_copies + shared_passage_texts))
    clustered_rows = group_near_duplicates(docs_df, block_weight=20_000).collect()

    assert {row.component_id for row in clustered_rows} == {0, *range(200, 400)}
    assert assignment_counts[0] < 3 * 400
    assert assignment_counts[1] == 0


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "word"),
        (7, replace_random_words(prose(9007, 30_000), 1, 20)),
    ]
    docs_df = add_conflicting_columns(
        make_documents(spark, rows), "component_id", "leads", "sketch"
    )
    assert to_multiset(group_near_duplicates(docs_df).collect()) == to_multiset(
        brute_force_clusters(rows, 80)
    )

    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert_passed_through(deduplicated_rows, len(rows) - 3)
    assert to_multiset(rows) - to_multiset(
        row[:2] for row in deduplicated_rows
    ) == to_multiset([(None, "word"), *EDGE_CASE_ROWS[6:8]])


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="large enough"):
        SimilarityConfig(threshold=0.3, sketch_size=8)
