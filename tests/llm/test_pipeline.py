from contextlib import nullcontext

import pyarrow as pa
import pytest

import corpus_pipeline
from forecourt.llm.queries import load_tokenizer
from forecourt.llm.tables import read_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    replace_random_words,
    junk,
    prose,
    add_conflicting_columns,
)
from tests.support.faults import losing_machines

CLEAN_DOCS = [(n, prose(n)) for n in range(60)]
JUNK_DOCS = [(n, junk(n)) for n in range(60, 92)]
LABELS = [(n, int(n < 60)) for n in range(20, 84)]
COMMON_WORDS = "the of and to in is that"
BENCHMARK_ITEM = prose(500, 30)


@pytest.mark.parametrize("conditions", [nullcontext, losing_machines])
def test_each_stage_processes_previous_stage_output(spark, corpus, conditions):
    injected_docs = [
        (100, prose(1)),
        (101, replace_random_words(prose(2), 1, 1)),
        (102, f"{prose(102)} {BENCHMARK_ITEM}"),
        # Synthetic name and email address.
        (103, f"{prose(103)} {COMMON_WORDS} Quorn ann@example.org"),
    ]
    source = corpus(
        CLEAN_DOCS + JUNK_DOCS + injected_docs,
        labels=LABELS,
        benchmark=[(1, BENCHMARK_ITEM)],
    )

    with conditions(spark):
        rows = corpus_pipeline.run(spark, source).collect()

    texts = load_tokenizer().decode(pa.array([row.token_ids for row in rows]))
    actual = dict(zip((row.doc_id for row in rows), texts, strict=True))
    assert actual == dict([*CLEAN_DOCS, (103, f"{prose(103)} {COMMON_WORDS}  [EMAIL]")])
    assert [row.n_chars for row in rows] == list(map(len, texts))
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    source = corpus(
        EDGE_CASE_ROWS,
        labels=[(n, 1) for n, _ in EDGE_CASE_ROWS],
        benchmark=[(None, None)],
    )
    conflicting_columns = "score", "leaks", "spans", "sanitised", "decoded"
    docs_df = add_conflicting_columns(
        read_table(spark, source, "documents"), *conflicting_columns, "n_tokens"
    )

    result_df = stage(spark, docs_df, source)

    rows = result_df.collect()
    assert_passed_through(rows, len(EDGE_CASE_ROWS) - (name == "near_duplicates"))
    assert {row[column] for row in rows for column in conflicting_columns} == {"mine"}
    if name != "bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows) == set(docs_df.collect())


def test_classifier_keeps_all_documents_when_labels_are_empty(spark, corpus):
    source = corpus(JUNK_DOCS)
    docs_df = read_table(spark, source, "documents")
    assert corpus_pipeline.keep_good_documents(spark, docs_df, source).count() == len(
        JUNK_DOCS
    )


def test_handles_empty_input(spark, corpus):
    assert corpus_pipeline.run(spark, corpus()).collect() == []
