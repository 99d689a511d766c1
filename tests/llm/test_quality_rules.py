import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.llm import text_measures
from forecourt.llm.quality_rules import BAD, RULES, fit_label_model, rate_quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    junk,
    prose,
    table,
    add_conflicting_columns,
)

BASIC_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.text("aA#é  \n\r", max_size=40), min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_basic_measures_match_brute_force(texts):
    measures = text_measures._compute_measures(pa.array(texts))
    assert list(zip(*(measures[name] for name in BASIC_MEASURES))) == list(
        map(brute_force, texts)
    )


def test_computes_rule_specific_measures():
    measures = text_measures._compute_measures(
        pa.array(["The NEW car car, a a 4x4!! Läuft.\n\nOK?"])
    )
    names = "n_letters n_plain_words n_stop_words n_upper_words n_sentences n_stutters n_lines"
    assert [measures[name][0] for name in names.split()] == [22, 8, 3, 2, 2, 1, 2]


def test_label_model_recovers_accuracies_unsupervised_and_beats_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 6)) < accuracies, 1, -1) * true_labels[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    votes_df = table(
        spark, zip(votes.tolist(), true_labels.tolist()), "votes array<int>, truth int"
    )

    model = fit_label_model(votes_df, 6)

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(model.accuracy_on_good, accuracies, atol=0.03)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracies, atol=0.03)
    n_correct = votes_df.filter(
        (model.probability(col("votes")) > 0.5) == (col("truth") == 1)
    ).count()
    assert n_correct > np.sum((votes.sum(axis=1) >= 0) == (true_labels == 1)) + 1_000


def test_rejects_all_junk_types_but_tolerates_single_negative_vote(spark):
    price_list = " ".join(
        f"${word}" if n % 9 == 0 else word for n, word in enumerate(prose(0).split())
    )
    texts = [price_list, *map(prose, range(1, 200)), *map(junk, range(200, 240))]
    scored_rows = sorted(
        rate_quality(make_documents(spark, enumerate(texts))).collect()
    )
    assert [row.quality >= 0.5 for row in scored_rows] == [True] * 200 + [False] * 40
    assert scored_rows[0].votes.count(BAD) == 1


def test_all_documents_in_clean_corpus_score_high(spark):
    texts = [prose(n, 50 + n, "de" if n % 3 else "en") for n in range(100)]
    scored_rows = rate_quality(make_documents(spark, enumerate(texts))).collect()
    assert min(row.quality for row in scored_rows) > 0.9


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    scored_df = rate_quality(
        add_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "n_words", "votes", "quality"
        )
    )
    assert to_multiset(
        scored_df.select("doc_id", *BASIC_MEASURES).collect()
    ) == to_multiset((doc_id, *brute_force(text)) for doc_id, text in EDGE_CASE_ROWS)
    blank_docs_df = (
        scored_df.filter("n_words = 0").select("votes", "quality").distinct()
    )
    assert blank_docs_df.collect() == [([0] * len(RULES), 0.0)]


def test_handles_empty_input(spark):
    assert rate_quality(make_documents(spark, [])).collect() == []
