"""Test the operators against brute-force results on data with a hot key, null keys and ties."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, lit, when

from forecourt.operators import lookup, running
from forecourt.operators.broadcast import fits_broadcast
from forecourt.operators.components import connected_components
from forecourt.operators.ranking import with_rank
from forecourt.operators.reconcile import reconcile
from forecourt.operators.reshape import explode_with_position
from forecourt.operators.screen import (
    MAX_BITMAP_WORDS,
    BITMAP_WORDS_CONF_KEY,
    flag_candidates,
    prefilter_by_keys,
)
from forecourt.operators.top_row import get_max_row_per_key, get_min_row_per_key
from forecourt.operators.totals import aggregate_with_total
from tests.support.results import collect_by_key, collect_rows


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{n}" for n in range(20)]
    return [
        (n, rng.choice(keys), rng.choice([None] * 6 + [1, 2, 3])) for n in range(600)
    ]


@pytest.fixture
def frame(cluster_like, records):
    return cluster_like.createDataFrame(records, "id int, key string, value int")


def group_by_key(records: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row_id, key, value in records:
        groups[key].append((row_id, value))
    return groups


def test_max_and_min_row_per_key_sort_nulls_last(frame, records):
    max_df = get_max_row_per_key(
        frame, ["key"], by=["value", "id"], also=[count("*").alias("n")]
    )
    min_df = get_min_row_per_key(frame, ["key"], by=["value", "id"])

    groups = group_by_key(records).items()
    assert collect_by_key(max_df, "key", "id", "n") == {
        key: (max(rows, key=lambda row: (row[1] or 0, row[0]))[0], len(rows))
        for key, rows in groups
    }
    assert collect_by_key(min_df, "key", "id") == {
        key: min(rows, key=lambda row: (row[1] or 9, row[0]))[0] for key, rows in groups
    }


@pytest.mark.parametrize("large_key_rows", [0, 50, 600], ids=["all", "some", "none"])
def test_running_aggregates_are_independent_of_skew_threshold(
    frame, records, large_key_rows
):
    value = col("value")
    result_df = running.with_running_aggregates(
        frame,
        keys=["key"],
        order=["id"],
        large_key_rows=large_key_rows,
        number=running.running_count(),
        twos=running.running_count(value == 2),
        first=running.running_first(value),
        last=running.running_last(value),
        rare=running.running_last(when(col("id") < 10, col("id"))),
    )

    expected = {}
    for rows in group_by_key(records).values():
        for row_number, (row_id, _) in enumerate(rows, start=1):
            seen = [value for _, value in rows[:row_number] if value] or [None]
            sparse_last = max(
                (other for other, _ in rows[:row_number] if other < 10), default=None
            )
            expected[row_id] = (
                row_number,
                seen.count(2),
                seen[0],
                seen[-1],
                sparse_last,
            )
    assert (
        collect_by_key(result_df, "id", "number", "twos", "first", "last", "rare")
        == expected
    )


def test_with_rank_gives_ties_equal_rank_and_leaves_gaps(spark):
    scores = [("a", "x", 5), ("b", "x", 5), ("c", "x", 1), ("d", "y", 0)]
    scores_df = spark.createDataFrame(scores, "name string, board string, score bigint")
    ranked_df = with_rank(scores_df, board=["board"], score="score")
    assert collect_by_key(ranked_df, "name", "place", "board_total") == {
        "a": (1, 11),
        "b": (1, 11),
        "c": (3, 11),
        "d": (1, 0),
    }


def test_existence_joins_do_not_duplicate_rows_or_match_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, key string")
    keys_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")

    assert collect_rows(lookup.semi_join(df, keys_df, "key"), "id") == [(1,)]
    assert collect_rows(lookup.anti_join(df, keys_df, "key"), "id") == [(2,), (3,)]
    flagged_df = lookup.flag_matches(df, keys_df, "key", flag="known")
    assert collect_by_key(flagged_df, "id", "known") == {1: True, 2: False, 3: False}


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).select(col("id").cast("string").alias("key"), "id")
    filtered_df = prefilter_by_keys(df, df.filter("id % 2 = 0"), "key")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 100_000
    assert false_positives < 300


def test_saturated_bitmap_flags_every_row_once(spark, monkeypatch):
    monkeypatch.setattr("forecourt.operators.screen.BITMAP_WORDS", 2)
    flagged_df = flag_candidates(
        spark.range(-50, 0), spark.range(5_000), "id", flag="maybe"
    )
    assert collect_rows(flagged_df, "maybe") == [(True,)] * 50


def test_bitmap_size_is_configurable_per_session_up_to_max(spark):
    def count_candidates(bitmap_words: int) -> int:
        session = spark.newSession()
        session.conf.set(BITMAP_WORDS_CONF_KEY, bitmap_words)
        return prefilter_by_keys(
            session.range(2_000), session.range(1_000), "id"
        ).count()

    assert (count_candidates(1), count_candidates(MAX_BITMAP_WORDS)) == (2_000, 1_000)
    with pytest.raises(ValueError, match=BITMAP_WORDS_CONF_KEY):
        count_candidates(MAX_BITMAP_WORDS + 1)


def test_fits_broadcast_accounts_for_bytes_and_row_count(spark):
    def make_text_df(num_rows: int, length: int):
        return spark.range(num_rows).select(lit("x" * length).alias("text"))

    assert fits_broadcast(make_text_df(0, 0), limit_bytes=0)
    assert fits_broadcast(make_text_df(10, 10), limit_bytes=1_000)
    assert not fits_broadcast(make_text_df(10, 100), limit_bytes=1_000)
    assert not fits_broadcast(make_text_df(100, 0), limit_bytes=1_000)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id is"):
        lookup.lookup(spark.range(1), spark.sql("SELECT 0 AS id"), "id")


def test_explode_preserves_position_of_null_elements(spark):
    df = spark.createDataFrame(
        [(1, [7, None, 7]), (2, []), (3, None)], "id int, xs array<int>"
    )
    exploded_df = explode_with_position(df, "xs", number="n", item="x", keep=["id"])
    assert collect_rows(exploded_df) == [(1, 1, 7), (1, 2, None), (1, 3, 7)]


def test_total_row_is_distinct_from_group_named_all(spark):
    names_df = spark.createDataFrame([("all",), (None,)], "name string")
    assert set(collect_rows(aggregate_with_total(names_df, "name", count("*")))) == {
        ("all", False, 1),
        (None, False, 1),
        ("all", True, 2),
    }


def test_reconcile_uses_inclusive_tolerance_and_keeps_unmatched_keys(spark):
    left_df = spark.createDataFrame(
        [("a", 10), ("b", 10), ("c", 2)], "key string, l int"
    )
    right_df = spark.createDataFrame([("a", 12), ("b", 7)], "key string, r int")

    def run_reconcile(missing: int | None) -> dict:
        result_df = reconcile(
            left_df, right_df, ["key"], ("l", "r"), tolerance=2, missing=missing
        )
        return collect_by_key(result_df, "key", "difference", "agrees")

    assert run_reconcile(missing=0) == {
        "a": (-2, True),
        "b": (3, False),
        "c": (2, True),
    }
    assert run_reconcile(missing=None)["c"] == (None, False)


@pytest.mark.parametrize("set_aside_from", [1, 10**9])
def test_connected_components_match_depth_first_search(spark, set_aside_from):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((n, n + 1) for n in range(120)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((2500, n) for n in range(2000, 3000)),
        *((rng.randrange(3000, 6000), rng.randrange(3000, 6000)) for _ in range(1400)),
        (7000, 7000),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack += neighbours[node]

    edges_df = spark.createDataFrame([*edges, *edges[:50], (1, None)], "a int, b int")
    result_df = connected_components(edges_df, "a", "b", set_aside_from)
    assert collect_by_key(result_df, "node", "root") == {
        n: root for n, root in roots.items() if n != root
    }
