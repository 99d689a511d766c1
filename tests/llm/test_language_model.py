import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import language_model
from forecourt.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    add_conflicting_columns,
)

WORD_CYCLE = "red green blue black white yellow purple".split()
TRAINING_CORPUS = [
    *((n, prose(n, 200, "de" if n % 2 else "en")) for n in range(120)),
    *((n, " ".join((WORD_CYCLE * 30)[n % 7 : n])) for n in range(120, 180)),
    (180, None),
]
SMALL_MODEL_SETTINGS = LanguageModelConfig(
    n_word_vectors=300, n_broadcast_counts=500, epochs=2, n_parts=2
)


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


TOKEN_COUNTS = Counter(token for _, text in TRAINING_CORPUS for token in tokenize(text))
SMOOTHED_TOKEN_TOTAL = TOKEN_COUNTS.total() + 0.1 * (len(TOKEN_COUNTS) + 1)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(spark, TRAINING_CORPUS), SMALL_MODEL_SETTINGS
    )


def collect_scores(spark, model, texts: list[str]) -> list:
    return sorted(score_texts(make_documents(spark, enumerate(texts)), model).collect())


def test_unigram_scores_match_brute_force_with_edge_cases_and_conflicting_columns(
    spark, model
):
    rows = EDGE_CASE_ROWS + TRAINING_CORPUS[:5]
    scored_rows = score_texts(
        add_conflicting_columns(make_documents(spark, rows), "score", "lift"), model
    ).collect()

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        counts = [TOKEN_COUNTS[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / SMOOTHED_TOKEN_TOTAL) for count in counts
        )
        return doc_id or 0, len(counts), sum(map(bool, counts)), score

    actual = sorted((row.doc_id or 0, *row[1:4]) for row in scored_rows)
    np.testing.assert_allclose(
        actual, sorted(build_expected_row(*row) for row in rows), rtol=1e-10
    )
    assert (model.n_tokens, model.n_distinct) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.mark.parametrize("context", ["", "red green", "der unseen-word"])
def test_next_token_probabilities_sum_to_one(model, context):
    words = [token.decode() for token in TOKEN_COUNTS if token != "end"]
    tokens = language_model._tokens(
        pa.array([f"{context} {word}" for word in ["", *words]])
    )
    lifts = model.network.log10_lifts(*model.vocabulary.vectors(tokens))
    lifts = lifts[tokens.bounds[:-1] + len(context.split())]
    counts = np.array(
        [TOKEN_COUNTS["end"], *(TOKEN_COUNTS[word.encode()] for word in words)]
    )
    assert np.ptp(lifts) > 0.1
    assert (
        (counts + 0.1) / SMOOTHED_TOKEN_TOTAL
    ) @ 10**lifts + 0.1 / SMOOTHED_TOKEN_TOTAL == pytest.approx(1, abs=1e-5)


def test_outperforms_unigram_baseline_on_held_out_texts(spark, model):
    held_out = [prose(1000, 300, "en"), prose(1001, 300, "de")]
    for row in collect_scores(spark, model, held_out):
        assert (row.score - row.unigram_score) / row.n_tokens > 0.15


def test_score_depends_on_word_order(spark, model):
    forward_row, reversed_row = collect_scores(
        spark, model, [" ".join(WORD_CYCLE * 5), " ".join(WORD_CYCLE[::-1] * 5)]
    )
    assert forward_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert forward_row.score > reversed_row.score + 10


def test_scores_are_independent_of_broadcast_size(spark, model):
    def compute_scores(n_broadcast_counts: int) -> list:
        updated_model = replace(
            model,
            settings=replace(
                SMALL_MODEL_SETTINGS, n_broadcast_counts=n_broadcast_counts
            ),
        )
        return collect_scores(spark, updated_model, [prose(2000), "never seen", ""])

    np.testing.assert_allclose(compute_scores(0), compute_scores(10**6), rtol=1e-9)


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = train_language_model(
        make_documents(spark, []), LanguageModelConfig(n_parts=1)
    )
    assert score_texts(make_documents(spark, []), model).collect() == []
    assert collect_scores(spark, model, ["two words"]) == [(0, 3, 0, 0.0, 0.0)]
