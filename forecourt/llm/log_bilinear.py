"""NumPy implementation of a log-bilinear language model.

The predicted vector is the sum of the context word embeddings, each scaled by position-specific
weights. Its dot product with a word's output embedding scores how much more likely the word is in
this context than in the corpus overall. Training uses noise-contrastive estimation (NCE) with the
corpus frequencies as the noise distribution, following Mnih and Teh, "A Fast and Simple Algorithm
for Training Neural Probabilistic Language Models" (2012).
"""

from dataclasses import dataclass

import numpy as np

CONTEXT_WORDS = 3
EMBEDDING_DIM = 16

_BATCH_TOKENS = 1024
_N_NOISE_SAMPLES = 8
_TOKENS_PER_NOISE_DRAW = 16
_LEARNING_RATE = 0.3
_CLUSTERING_STEPS = 10


class Network:
    """Model weights, stored as views into one flat parameter array that tasks exchange and average.

    The first component of a predicted vector is fixed at 1, so the first component of an output
    embedding acts as a bias.
    """

    def __init__(self, parameters: np.ndarray) -> None:
        # An unpickled array has its own copy of the dtype, which makes np.add.at many times slower.
        self.parameters = parameters = parameters.view(np.float32)
        n_vectors = len(parameters) // (EMBEDDING_DIM + 1)
        self._squared_gradients = parameters[:n_vectors]
        self._vectors = parameters[n_vectors:].reshape(n_vectors, EMBEDDING_DIM)
        self._n_words = (n_vectors - CONTEXT_WORDS) // 2
        self.inputs, self.outputs, self.positions = np.split(
            self._vectors, [self._n_words, 2 * self._n_words]
        )

    @classmethod
    def untrained(cls, n_words: int, seed: int) -> "Network":
        """Initialise a network that predicts the corpus frequencies in every context."""
        network = cls(
            np.zeros((2 * n_words + CONTEXT_WORDS) * (EMBEDDING_DIM + 1), np.float32)
        )
        network.inputs[:] = np.random.default_rng(seed).normal(
            0, 0.1, network.inputs.shape
        )
        network.positions[:] = 1
        network._squared_gradients[:] = 1
        return network

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return predicted vectors and input embeddings for (position, token) ``contexts``."""
        inputs = self.inputs.take(contexts, axis=0)
        predicted = np.einsum("ptd,pd->td", inputs, self.positions)
        predicted[:, 0] = 1
        return predicted, inputs

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        frequencies: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one epoch of NCE training over the tokens in random order."""
        n_draws = -(-len(targets) // _TOKENS_PER_NOISE_DRAW)
        groups = np.resize(
            rng.permutation(len(targets)), (n_draws, _TOKENS_PER_NOISE_DRAW)
        )
        noise = rng.choice(len(frequencies), (n_draws, _N_NOISE_SAMPLES), p=frequencies)
        draws_per_batch = _BATCH_TOKENS // _TOKENS_PER_NOISE_DRAW
        for start in range(0, n_draws, draws_per_batch):
            batch = slice(start, start + draws_per_batch)
            token_indices = groups[batch].ravel()
            self._step(
                contexts.take(token_indices, axis=1),
                targets[token_indices],
                noise[batch],
            )

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> None:
        predicted, inputs = self.predict(contexts)
        grouped = predicted.reshape(len(noise), -1, EMBEDDING_DIM)
        target_emb = self.outputs.take(targets, axis=0)
        noise_emb = self.outputs.take(noise, axis=0)
        target_grad = (
            1 - _nce_posterior(np.einsum("td,td->t", predicted, target_emb))[:, None]
        )
        noise_grad = -_nce_posterior(grouped @ noise_emb.mT)
        predicted_grad = target_grad * target_emb + (noise_grad @ noise_emb).reshape(
            -1, EMBEDDING_DIM
        )
        predicted_grad[:, 0] = 0
        position_grad = np.einsum("ptd,td->pd", inputs, predicted_grad) / _BATCH_TOKENS
        self._ascend(contexts, predicted_grad * self.positions[:, None])
        self._ascend(self._n_words + targets, target_grad * predicted)
        self._ascend(self._n_words + noise, noise_grad.mT @ grouped)
        self._ascend(2 * self._n_words + np.arange(CONTEXT_WORDS), position_grad)

    def _ascend(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply an AdaGrad ascent step with per-vector learning rates. ``indices`` may repeat."""
        indices = indices.ravel()
        gradients = gradients.reshape(-1, EMBEDDING_DIM)
        np.add.at(
            self._squared_gradients,
            indices,
            np.einsum("vd,vd->v", gradients, gradients),
        )
        updates = (
            gradients
            * (_LEARNING_RATE / np.sqrt(self._squared_gradients[indices]))[:, None]
        )
        flat_indices = indices[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        np.add.at(self._vectors.ravel(), flat_indices.ravel(), updates.ravel())


@dataclass(frozen=True)
class Normalised:
    """A network whose words are clustered into a few classes, each with one output embedding.

    The full-vocabulary softmax normaliser reduces to a sum over classes, each weighted by the total
    frequency of its words, and can be computed exactly with one small matrix product.
    """

    network: Network
    class_of_word: np.ndarray
    class_vectors: np.ndarray
    class_frequencies: np.ndarray

    @classmethod
    def of(
        cls, network: Network, frequencies: np.ndarray, n_classes: int, seed: int
    ) -> "Normalised":
        """Cluster the output embeddings with k-means, weighting each word by its frequency."""
        n_classes = min(n_classes, np.count_nonzero(frequencies))
        rng = np.random.default_rng(seed)
        centroids = network.outputs[
            rng.choice(len(frequencies), n_classes, False, frequencies)
        ]
        for _ in range(_CLUSTERING_STEPS):
            classes = (
                2 * network.outputs @ centroids.T - (centroids**2).sum(axis=1)
            ).argmax(axis=1)
            weights = np.bincount(classes, frequencies, n_classes)
            sums = np.zeros(centroids.shape)
            np.add.at(sums, classes, frequencies[:, None] * network.outputs)
            centroids[weights > 0] = sums[weights > 0] / weights[weights > 0, None]
        return cls(network, classes, centroids, weights.astype(np.float32))

    def log10_lifts(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return log10(P(token | context) / corpus frequency) for each token."""
        log_lifts = np.empty(len(targets))
        log_frequencies = np.log(
            np.maximum(self.class_frequencies, np.finfo(np.float32).tiny)
        )
        weighted_vectors = self.class_vectors.copy()
        weighted_vectors[:, 0] += log_frequencies
        for start in range(0, len(targets), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes = self.class_of_word[targets[batch]]
            logits = weighted_vectors @ self.network.predict(contexts[:, batch])[0].T
            logits -= logits.max(axis=0)
            target_logits = (
                logits[classes, np.arange(len(classes))] - log_frequencies[classes]
            )
            log_lifts[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_lifts / np.log(10)


def _nce_posterior(log_lifts: np.ndarray) -> np.ndarray:
    """Return the posterior probability that a word came from the data rather than the noise."""
    return 1 / (1 + _N_NOISE_SAMPLES * np.exp(-log_lifts.clip(-30, 30)))
