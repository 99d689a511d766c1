"""Supervised text quality classifier based on subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): the
embeddings of a text's hashed words and character n-grams are averaged, and a softmax layer maps
the average to class probabilities. Both are trained with stochastic gradient descent on a bounded
sample of the labelled texts. The model has a fixed size and is broadcast, so scoring needs no
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, xxhash64

from forecourt.llm.batches import Columns, with_computed_columns
from forecourt.llm.tables import text_or_empty
from forecourt.llm.words import (
    Words,
    lengths_to_bounds,
    bounds_to_segment_ids,
    split_words,
    utf8_bytes,
    window_hashes,
)

# Sentinel token for a word that repeats the previous one. Averaging would otherwise lose this signal.
_REPEAT_MARKER = "\t"


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled texts to train on, sampled by id hash.
        max_sample_chars: Maximum total characters in the sample, which bounds training memory.
            Texts that exceed the remaining budget are skipped, not truncated.
        min_steps: Target minimum number of SGD steps. Small samples are trained for more than
            ``epochs`` passes to reach it.
    """

    n_buckets: int = 2**19
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 5_000
    max_sample_chars: int = 20_000_000
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier: one embedding per hash bucket and a softmax layer for classes 0 and 1."""

    settings: ClassifierConfig
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    n_examples: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text.

        The output projection is linear, so it is applied to the embeddings before averaging, and
        the features of each distinct word are summed only once.
        """
        words = _words(texts)
        buckets, word_ids = _extract_features(words, self.settings)

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return words.total(np.bincount(word_ids, weights, len(words.vocabulary)))

        logit_sums = [
            sum_per_text(logits[buckets]) for logits in self.output @ self.vectors.T
        ]
        mean_logits = (
            np.stack(logit_sums, axis=1) / np.maximum(sum_per_text(None), 1)[:, None]
        )
        return _softmax(mean_logits + self.bias)[:, 1]


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: float


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: ClassifierConfig = ClassifierConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a binary classifier for ``label_col``, using only documents with an id in ``labels``.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the mean label and
    the lexicographically smallest text. Null texts are treated as empty. With no training
    examples, the model scores every text 0.5.
    """
    examples = list(
        _iter_examples(
            _sample_labelled_texts(docs, labels, config, label_col, id_col, text_col),
            config,
        )
    )
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.n_buckets, config.dimensions), np.float32)
    output_weights = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions))
    bias = np.zeros(2)
    epochs = max(config.epochs, config.min_steps // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, learning_rate in zip(
        order, np.linspace(config.learning_rate, 0, len(order)), strict=True
    ):
        buckets, frequencies, target = examples[index]
        feature_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ feature_embeddings
        error = learning_rate * (
            [1 - target, target] - _softmax(output_weights @ mean_embedding + bias)
        )
        if len(buckets):
            # Normalise the step so the update to the mean embedding is independent of text length.
            step = (error @ output_weights / (frequencies @ frequencies)).astype(
                np.float32
            )
            embeddings[buckets] = feature_embeddings + np.outer(frequencies, step)
        output_weights += np.outer(error, mean_embedding) / (
            1 + mean_embedding @ mean_embedding
        )
        bias += error
    return QualityModel(
        config, embeddings, output_weights.astype(np.float32), bias, len(examples)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed over the full text.

    Null texts and texts with no words are scored from the model's bias alone. Identical texts get
    identical scores. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": broadcast_model.value.scores(texts)}

    return with_computed_columns(
        docs, score_batch, "score double", text_or_empty(text_col)
    )


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    config: ClassifierConfig,
    label_col: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the text and label for up to ``max_examples`` ids, ordered by id hash."""
    sort_keys = xxhash64("id"), "id"
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1) & isnotnull(id_col))
        .groupBy(col(id_col).alias("id"))
        .agg(avg(label_col).alias("label"))
        .orderBy(*sort_keys)
        .limit(config.max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "id").groupBy("id", "label")
    return (
        labelled.agg(F.min("text").alias("text"))
        .orderBy(*sort_keys)
        .select("text", "label")
    )


def _iter_examples(
    sample_df: DataFrame, config: ClassifierConfig
) -> Iterator[_Example]:
    remaining_chars = config.max_sample_chars
    for text, label in sample_df.toLocalIterator():
        if len(text) > remaining_chars:
            continue
        remaining_chars -= len(text)
        words = _words(pa.array([text]))
        buckets, word_ids = _extract_features(words, config)
        buckets, inverse_indices = np.unique(buckets, return_inverse=True)
        counts = np.bincount(inverse_indices, np.bincount(words.codes)[word_ids])
        frequencies = counts / max(counts.sum(), 1)
        yield _Example(buckets.astype(np.int32), frequencies.astype(np.float32), label)


def _words(texts: pa.Array) -> Words:
    words = split_words(texts)
    if not words.stutters.any():
        return words
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_REPEAT_MARKER], words.vocabulary.type)]
    )
    codes = np.where(words.stutters, len(words.vocabulary), words.codes)
    return Words(vocabulary, codes, words.bounds, words.starts)


def _extract_features(
    words: Words, config: ClassifierConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and vocabulary index for every feature of the distinct words.

    A word's features are the word itself and its character n-grams, after padding it with a space
    on each side.
    """
    data, _ = utf8_bytes(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    pad_positions = np.repeat(lengths_to_bounds(lengths), 2)[1:-1]
    padded = np.insert(code_points, pad_positions, ord(" ")).astype(np.uint64)
    char_word_ids = bounds_to_segment_ids(lengths_to_bounds(lengths + 2))
    hashes = [words.vocabulary_hashes]
    word_ids = [np.arange(len(lengths))]
    for size in config.ngram_sizes:
        ngram_hashes, starts = window_hashes(padded, char_word_ids, size)
        hashes.append(ngram_hashes)
        word_ids.append(char_word_ids[starts])
    buckets = (np.concatenate(hashes) >> 32) * config.n_buckets >> 32
    return buckets.view(np.int64), np.concatenate(word_ids)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
