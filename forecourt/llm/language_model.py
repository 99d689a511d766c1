"""Score texts with a log-bilinear language model trained on the corpus itself.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are
identified by a 64-bit hash, and their exact counts are stored in a table that grows with the
corpus. A fixed-size network scales each unigram frequency by a context-dependent factor. Frequent
tokens have dedicated embeddings, while the rest share one embedding per word shape.

Training uses all texts: each task runs gradient descent over its partition, and the parameters are
averaged across tasks after each shard of the corpus. Scoring looks up frequent tokens in a bounded
broadcast table and joins only the rare tokens against the full counts table.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
)

from forecourt.llm.batches import (
    Chunk,
    Columns,
    build_list_array,
    map_chunks,
    partial_sums,
    with_computed_columns,
)
from forecourt.llm.log_bilinear import CONTEXT_WORDS, Network, Normalised
from forecourt.llm.tables import text_or_empty, materialize
from forecourt.llm.words import (
    Words,
    find_sorted_indices,
    mix64,
    segment_sums,
    split_words,
    utf8_bytes,
)

# Pseudocount added to every token count and to the single bucket for all unknown tokens.
SMOOTHING = 0.1

_END_TOKEN = "\n"
_START_VECTOR_INDEX = 0
_N_SHAPES = 2**12
_PARAMETER_BLOCKS = 256


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training settings.

    Attributes:
        n_word_vectors: Number of most frequent tokens that get dedicated embeddings.
        n_classes: Number of output vectors shared by all tokens in the final model.
        n_parts: Number of shards per epoch. Parameters are averaged after each shard.
        n_broadcast_counts: Maximum number of token counts to broadcast. Does not affect scores.
    """

    n_word_vectors: int = 2**14
    n_classes: int = 64
    epochs: int = 1
    n_parts: int = 3
    n_broadcast_counts: int = 2**20
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the tokens with dedicated embeddings, in ascending order."""

    hashes: np.ndarray

    def vectors(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices for the contexts, shaped (position, token), and the targets."""
        indices = find_sorted_indices(self.hashes, _get_token_hashes(tokens))
        targets = np.where(
            indices < 0, _compute_shape_ids(tokens), _N_SHAPES + indices
        )[tokens.codes]
        position = np.arange(len(targets)) - tokens.bounds[tokens.owners]
        contexts = [
            np.where(position < lag, _START_VECTOR_INDEX, np.roll(targets, lag))
            for lag in range(1, CONTEXT_WORDS + 1)
        ]
        return np.stack(contexts), targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its table of ``count`` per ``token``, and the corpus totals."""

    settings: LanguageModelConfig
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    network: Normalised

    @cached_property
    def log10_total(self) -> float:
        """The base-10 logarithm of the sum of all smoothed counts."""
        return float(np.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1)))


def train_language_model(
    docs: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    text_col: str = "text",
) -> LanguageModel:
    """Count tokens and train the network on the full text of every document.

    Null texts are treated as empty, and rows are not deduplicated. The network depends slightly on
    how ``docs`` is partitioned; the counts do not. With an empty corpus, every token is unknown.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    partial_counts = map_chunks(
        texts, _count_tokens, "token bigint, shape int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))
    )

    by_shape = counts.groupBy("shape").agg(F.sum("count"), F.count("*")).toArrow()
    shapes, shape_tokens, shape_distinct = (
        column.to_numpy() for column in by_shape.columns
    )
    hashes, top_counts, top_shapes = _collect_top_tokens(counts, config.n_word_vectors)
    shape_weights = np.bincount(
        shapes, shape_tokens + SMOOTHING * shape_distinct, _N_SHAPES
    )
    shape_weights -= np.bincount(top_shapes, top_counts + SMOOTHING, _N_SHAPES)
    weights = np.concatenate([shape_weights.clip(min=0), top_counts + SMOOTHING])
    weights[_START_VECTOR_INDEX] = not weights.any()
    frequencies = weights / weights.sum()

    vocabulary = Vocabulary(hashes)
    network = Network.untrained(len(frequencies), config.seed)
    for step in range(config.epochs * config.n_parts):
        shard = texts.filter(
            pmod(F.hash("text"), config.n_parts) == step % config.n_parts
        )
        network = _train_and_average(
            shard, network, vocabulary, frequencies, (config.seed, step)
        )
    normalized = Normalised.of(network, frequencies, config.n_classes, config.seed)
    totals = int(shape_tokens.sum()), int(shape_distinct.sum())
    return LanguageModel(config, counts, *totals, vocabulary, normalized)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` and two log10 probabilities of its full text.

    ``unigram_score`` uses only the smoothed counts, while ``score`` also uses the network. In every
    context, the probabilities of the known tokens and the unknown token sum to 1; the unknown token
    keeps its unigram probability. A null or empty text is scored as a single end token. Ids may be
    null or duplicated, other columns are not read, and empty input returns no rows.
    """
    scored = materialize(
        _score_frequent_tokens(
            docs.select(col(id_col).alias("id"), text_col), model, text_col
        )
    )
    count = coalesce("count", lit(0))
    rare_scores = (
        scored.select("row", inline("rare"))
        .join(model.counts, "token", "left")
        .select(
            "row",
            (count > 0).cast("bigint").alias("n_known"),
            log10(count + SMOOTHING).alias("log_counts"),
            when(count > 0, col("lift")).alias("lift"),
        )
    )
    partial_scores = scored.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    sum_cols = ("n_tokens", "n_known", "log_counts", "lift")
    totals = partial_scores.groupBy("row").agg(
        F.max("id").alias("id"), *(F.sum(c).alias(c) for c in sum_cols)
    )
    unigram_score = col("log_counts") - col("n_tokens") * model.log10_total
    return totals.select(
        col("id").alias(id_col),
        "n_tokens",
        "n_known",
        unigram_score.alias("unigram_score"),
        (unigram_score + col("lift")).alias("score"),
    )


def _score_frequent_tokens(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> DataFrame:
    """Compute per-text sums from the broadcast counts, listing the other tokens in ``rare``."""
    top_tokens = _collect_top_tokens(model.counts, model.settings.n_broadcast_counts)[
        :2
    ]
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (*top_tokens, model.vocabulary, model.network)
    )

    def score_batch(texts: pa.Array) -> Columns:
        hashes, counts, vocabulary, network = model_bc.value
        tokens = _tokens(texts)
        lifts = network.log10_lifts(*vocabulary.vectors(tokens)).astype(np.float32)
        indices = find_sorted_indices(hashes, _get_token_hashes(tokens))
        is_frequent = indices >= 0
        log_counts = np.zeros(len(indices))
        log_counts[is_frequent] = np.log10(counts[indices[is_frequent]] + SMOOTHING)
        rare_indices = np.flatnonzero(~is_frequent[tokens.codes])
        rare_tokens = {
            "token": _get_token_hashes(tokens)[tokens.codes[rare_indices]],
            "lift": lifts[rare_indices],
        }
        lifts[rare_indices] = 0
        return {
            "n_tokens": tokens.counts,
            "n_known": tokens.total(is_frequent),
            "log_counts": tokens.total(log_counts),
            "lift": segment_sums(lifts, tokens.bounds),
            "rare": build_list_array(
                np.searchsorted(rare_indices, tokens.bounds), rare_tokens
            ),
        }

    schema = """
        n_tokens bigint, n_known bigint, log_counts double, lift double,
        rare array<struct<token: bigint, lift: float>>
    """
    scored = with_computed_columns(
        docs, score_batch, schema, text_or_empty(text_col)
    ).drop(text_col)
    return scored.withColumn("row", monotonically_increasing_id())


def _train_and_average(
    texts: DataFrame,
    network: Network,
    vocabulary: Vocabulary,
    frequencies: np.ndarray,
    seed: tuple[int, ...],
) -> Network:
    """Train a copy of ``network`` per partition and average the copies, weighted by token count.

    Parameters are summed block by block on the executors, so the driver collects only one network.
    """
    state_bc = texts.sparkSession.sparkContext.broadcast(
        (network.parameters, frequencies)
    )

    def train_partition(chunks: Iterator[Chunk]) -> Iterator[Columns]:
        parameters, noise_frequencies = state_bc.value
        local_network = Network(parameters.copy())
        n_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for (chunk,) in chunks:
            contexts, targets = vocabulary.vectors(_tokens(chunk))
            local_network.learn(contexts, targets, noise_frequencies, rng)
            n_tokens += len(targets)
        if n_tokens:
            yield {
                "values": np.array_split(local_network.parameters, _PARAMETER_BLOCKS),
                "block": np.arange(_PARAMETER_BLOCKS),
                "weight": np.full(_PARAMETER_BLOCKS, n_tokens),
            }

    schema = "values array<float>, block int, weight double"
    trained = map_chunks(texts, train_partition, schema).repartition("block")
    blocks = map_chunks(trained, _average_blocks, schema).toArrow().sort_by("block")
    return (
        Network(pc.list_flatten(blocks["values"]).to_numpy())
        if len(blocks)
        else network
    )


def _average_blocks(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    sums = defaultdict(float)
    weights = defaultdict(float)
    for chunk in chunks:
        for values, block, weight in zip(*chunk, strict=True):
            sums[block.as_py()] += weight.as_py() * values.values.to_numpy().astype(
                np.float64
            )
            weights[block.as_py()] += weight.as_py()
    for block, weight in weights.items():
        mean = (sums[block] / weight).astype(np.float32)
        yield {"values": [mean], "block": [block], "weight": [weight]}


def _count_tokens(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    counts = (
        {
            "token": _get_token_hashes(tokens),
            "shape": _compute_shape_ids(tokens),
            "count": np.bincount(tokens.codes),
        }
        for tokens in starmap(_tokens, chunks)
    )
    return partial_sums(counts, "token", "count")


def _collect_top_tokens(counts: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect the hashes, counts and shapes of up to ``limit`` top tokens, sorted by hash.

    All tokens above a count threshold are selected. Deriving the threshold from a histogram avoids
    a single-task top-k. The histogram is small: N tokens have fewer than sqrt(2N) distinct counts.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("n")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n"].to_numpy()) > limit
    ]
    top_tokens = (
        counts.filter(col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .sort_by("token")
    )
    return [top_tokens[name].to_numpy() for name in ("token", "count", "shape")]


def _tokens(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    ends = words.bounds[1:]
    return Words(
        pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, ends, len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
        np.insert(words.starts, ends, utf8_bytes(texts)[1][1:]),
    )


def _get_token_hashes(tokens: Words) -> np.ndarray:
    return tokens.vocabulary_hashes.view(np.int64)


def _compute_shape_ids(tokens: Words) -> np.ndarray:
    """Hash each distinct token's first two bytes and last byte to a shared embedding index.

    These bytes are good indicators of language and punctuation. No token maps to
    ``_START_VECTOR_INDEX``.
    """
    data, offsets = utf8_bytes(tokens.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shape = data[first] + 2**8 * data[np.minimum(first + 1, last)].astype(np.uint64)
    shape += 2**16 * data[last].astype(np.uint64)
    return (mix64(shape) % (_N_SHAPES - 1) + 1).view(np.int64)
