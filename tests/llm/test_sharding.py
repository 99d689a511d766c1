from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    to_multiset,
    make_documents,
    add_conflicting_columns,
)


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (5, 101), (64, TABLE_SIZE)]
)
def test_lookup_table_is_balanced_and_independent_of_shard_order(n_shards, size):
    lookup_table = build_lookup_table(shard_names(n_shards), size)
    assert set(Counter(lookup_table).values()) <= {
        size // n_shards,
        size // n_shards + 1,
    }
    assert set(lookup_table) == set(shard_names(n_shards))
    assert lookup_table == build_lookup_table(shard_names(n_shards)[::-1], size)


def test_removing_shard_reassigns_few_slots_of_other_shards():
    shards = shard_names(20)
    before = build_lookup_table(shards)
    after = build_lookup_table(shards[:7] + shards[8:])
    n_reassigned = sum(
        old not in (new, shards[7]) for old, new in zip(before, after, strict=True)
    )
    assert n_reassigned < 0.01 * TABLE_SIZE


@pytest.mark.parametrize(
    ("shards", "size"), [("ab", 9), ("", 7), ("aa", 7), ("abc", 2), ("a", 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(list(shards), size)


def test_assigns_shards_evenly_from_lookup_table_without_shuffle(cluster_like):
    sharded_df = assign_shards(
        cluster_like.range(40_000).toDF("doc_id"), shard_names(8)
    )
    rows = sharded_df.collect()
    lookup_table = build_lookup_table(shard_names(8))
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert all(
        4_700 < count < 5_300 for count in Counter(row.shard for row in rows).values()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_writes_edge_case_rows_with_conflicting_columns_exactly_once(spark, tmp_path):
    docs_df = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "slot", "Shard"
    )
    output_path = tmp_path / "shards"
    rows = write_shards(docs_df, str(output_path), shard_names(3)).collect()
    assert_passed_through(rows, len(EDGE_CASE_ROWS))
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(EDGE_CASE_ROWS))
    assert {shard_dir.name for shard_dir in output_path.glob("shard=*")} == {
        f"shard={row.shard}" for row in rows
    }
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, str(output_path), shard_names(3))


def test_handles_empty_input(spark, output_dir):
    assert (
        write_shards(make_documents(spark, []), output_dir, shard_names(3)).collect()
        == []
    )
