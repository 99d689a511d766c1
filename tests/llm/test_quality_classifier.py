import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import quality_classifier
from forecourt.llm.quality_classifier import (
    ClassifierConfig,
    score_quality,
    train_classifier,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    junk,
    prose,
    table,
    add_conflicting_columns,
)

CORPUS = [
    (n, prose(n, 60 + n, "de" if n % 3 else "en") if n % 5 else junk(n))
    for n in range(300)
]
LABELS = [(n, int(n % 5 > 0)) for n in range(300)]


def make_labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        make_documents(spark, CORPUS), make_labels(spark, LABELS[:200])
    )


def test_classifies_held_out_texts_accurately(spark, model):
    scored_rows = score_quality(make_documents(spark, CORPUS[200:]), model).collect()
    assert sum((row.score >= 0.7) == (row.doc_id % 5 > 0) for row in scored_rows) >= 98


def test_subword_features_generalise_to_unseen_words(spark):
    stems = [
        "".join(np.random.default_rng(n).choice(list("bdfgklm"), 6)) for n in range(42)
    ]
    rows = [(n, stem + ("ing" if n % 2 else "zzq")) for n, stem in enumerate(stems)]
    model = train_classifier(
        make_documents(spark, rows), make_labels(spark, [(n, n % 2) for n in range(40)])
    )
    negative_score, positive_score = model.scores(
        pa.array([text for _, text in rows[40:]])
    )
    assert negative_score < 0.3 < 0.7 < positive_score


def test_score_matches_softmax_over_mean_feature_embedding(model):
    text = "thäer the the NEW###"
    features = []
    for word in ["thäer", "the", "\t", "NEW###"]:
        single_word = quality_classifier.Words(
            pa.array([word]), *[np.zeros(1, int)] * 3
        )
        buckets, _ = quality_classifier._extract_features(single_word, model.settings)
        assert len(buckets) == 1 + sum(
            max(len(word) + 3 - size, 0) for size in (2, 3, 4)
        )
        features += buckets.tolist()
    exp_logits = np.exp(
        model.output @ model.vectors[features].mean(axis=0) + model.bias
    )
    _, score = model.scores(pa.array(["other", text]))
    assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), 1e-4)


def test_training_is_independent_of_unlabelled_rows_and_input_order(spark, model):
    docs_df = make_documents(spark, CORPUS[:200][::-1]).repartition(5)
    retrained_model = train_classifier(docs_df, make_labels(spark, LABELS[:200][::-1]))
    assert np.array_equal(retrained_model.vectors, model.vectors)


@pytest.mark.parametrize("bound", [{"max_examples": 7}, {"max_sample_chars": 79}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = make_documents(spark, [(n, "ten chars.") for n in range(300)])
    assert (
        train_classifier(
            docs_df, make_labels(spark, LABELS), ClassifierConfig(**bound)
        ).n_examples
        == 7
    )


def test_handles_edge_case_rows_invalid_labels_and_conflicting_columns(spark):
    docs_df = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "score", "label", "quality"
    )
    labels = [
        (9001, 0),
        (9002, 0),
        (9004, None),
        (9005, 7),
        (9007, 1),
        (9008, 0),
        (9008, 1),
    ]
    labels = add_conflicting_columns(
        make_labels(spark, [*labels, (None, 1), (1, 1)]), "text"
    )
    model = train_classifier(docs_df, labels)
    rows = score_quality(docs_df, model).collect()

    assert model.n_examples == 4
    assert_passed_through(rows, len(EDGE_CASE_ROWS))
    scores = [row.score for row in rows]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] == scores[-1] < 0.1
    assert scores[7] == scores[8]
    assert scores[9] == pytest.approx(0.5, abs=0.05)


def test_handles_empty_input(spark):
    model = train_classifier(make_documents(spark, []), make_labels(spark, []))
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert model.scores(pa.array(["any text", ""])).tolist() == [0.5, 0.5]
