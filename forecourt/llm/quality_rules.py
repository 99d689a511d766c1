"""Quality filtering with weak supervision.

Each labelling rule votes good or bad on a text, or abstains. Each rule's accuracy on good and bad
texts is estimated from agreement between rules across the corpus, using the expectation-maximisation
(EM) algorithm of Dawid and Skene (1979). Texts are scored by their posterior probability of being
good, so failing a single rule does not necessarily filter a text out.

Spark aggregates the corpus to one count per vote pattern. Only these counts are collected to the
driver, at most ``3 ** n_rules`` rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from forecourt.llm.tables import materialize
from forecourt.llm.text_measures import measure_texts

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the number of vote patterns collected to the driver at about half a million.
MAX_RULES = 12

# Prior for the rule accuracy estimates, and its weight as a pseudo-count of texts.
_PRIOR_ACCURACY = 0.8
_PRIOR_TEXTS = 5
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabellingRule:
    """A rule that votes by thresholding a SQL expression over the ``measure_texts`` columns.

    The rule abstains if the value is null or strictly between the ``good`` and ``bad`` thresholds,
    or if the text has fewer than ``min_words`` words.
    """

    name: str
    value: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        normalised_value = (expr(self.value) - self.good) / (self.bad - self.good)
        return (
            when(col("n_words") < self.min_words, ABSTAIN)
            .when(normalised_value <= 0, GOOD)
            .when(normalised_value >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabellingRule("symbols", "n_symbols / n_words", good=0.02, bad=0.1),
    LabellingRule("letters", "n_letters / word_chars", good=0.9, bad=0.8),
    LabellingRule("plain_words", "n_plain_words / n_words", good=0.85, bad=0.65),
    LabellingRule(
        "word_length", "abs(word_chars / n_words - 6)", good=2, bad=3.5, min_words=10
    ),
    LabellingRule("capitals", "n_upper_words / n_words", good=0.05, bad=0.3),
    LabellingRule(
        "stop_words", "n_stop_words / n_words", good=0.12, bad=0.03, min_words=20
    ),
    LabellingRule(
        "sentences", "n_sentences / n_words", good=0.025, bad=0.008, min_words=50
    ),
    LabellingRule("stutters", "n_stutters / n_words", good=0.05, bad=0.2),
    LabellingRule("repeated_phrases", "n_repeat_words / n_words", good=0.2, bad=0.5),
    LabellingRule("repeated_lines", "n_dup_lines / n_lines", good=0.1, bad=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good texts) and each rule's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and each rule's good and bad vote weights.

        Weights are log-likelihood ratios, clipped at zero so that a rule that is no better than
        chance is ignored rather than inverted.
        """
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)).clip(min=0),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad).clip(max=0),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        evidence = (
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))


def rate_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, text metrics, rule ``votes`` and ``quality`` score for each row.

    ``quality`` is the posterior probability that the text is good, or 0 if the text is null or has
    no words. Rows with null or duplicate ids are all counted and returned. Only the id and text
    columns are read. Empty input returns no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    metrics_df = materialize(
        measure_texts(docs.select(id_col, text_col), text_col).drop(text_col)
    )
    votes_df = metrics_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = fit_label_model(votes_df, len(rules))
    quality = when(col("n_words") > 0, model.probability(col("votes"))).otherwise(0.0)
    return votes_df.withColumn("quality", quality)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column with EM, without ground-truth labels."""
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, n_rules)
    pattern_counts = np.array([count for _, count in patterns], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    has_vote = votes != ABSTAIN

    def estimate_accuracy(counts: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (counts @ is_correct + _PRIOR_ACCURACY * _PRIOR_TEXTS) / (
            counts @ has_vote + _PRIOR_TEXTS
        )

    # Any one kind of low-quality text passes most rules, so each bad vote cuts the initial posterior tenfold.
    posterior = 0.1 ** voted_bad.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        n_good = pattern_counts * posterior
        n_bad = pattern_counts * (1 - posterior)
        good_share = (n_good.sum() + 1) / (pattern_counts.sum() + 2)
        model = LabelModel(
            good_share,
            estimate_accuracy(n_good, voted_good),
            estimate_accuracy(n_bad, voted_bad),
        )
        prior, good_weights, bad_weights = model.log_odds()
        previous_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-(prior + voted_good @ good_weights + voted_bad @ bad_weights))
        )
        if np.allclose(posterior, previous_posterior, rtol=0, atol=_TOLERANCE):
            break
    return model
