"""A hashed maximum-entropy model of the next symbol, with a class-factored softmax.

Each class is a contiguous range of ``class_size`` symbol ids. The model predicts the class and then
the symbol within it (Goodman, 2001). Each of the two softmax layers sums one weight row per context
feature, selected by feature hashing (Mikolov et al., 2011), and adds the log priors. With all
weights zero it therefore reduces to the unigram model.

When several words share a symbol, pass their hashes as ``words`` to build the contexts from them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from abasto.llm.arrays import GOLDEN_GAMMA, assign_buckets, mix64, concat_ranges


class Feature(NamedTuple):
    """A context feature: the words, or just their classes, at ``distances`` before the target."""

    distances: tuple[int, ...]
    of_classes: bool = False


BIGRAM = Feature((1,))
TRIGRAM = Feature((1, 2))
SKIP_BIGRAM = Feature((2,))
CLASS_TRIGRAM = Feature((1, 2), True)
SKIP_CLASS_TRIGRAM = Feature((3, 4), True)

_BATCH_SYMBOLS = 2048
# After n examples, a weight row's learning rate is _LEARNING_RATE / (n + _LEARNING_RATE_DECAY_SCALE).
_LEARNING_RATE = 6.0
_LEARNING_RATE_DECAY_SCALE = 60.0
# Logits are clipped to this magnitude to keep their exponentials within float32 range.
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and features. The number of weights is independent of the corpus."""

    classes: int = 16
    class_size: int = 32
    rows_per_feature: int = 2**15
    class_features: tuple[Feature, ...] = (
        BIGRAM,
        CLASS_TRIGRAM,
        SKIP_BIGRAM,
        SKIP_CLASS_TRIGRAM,
    )
    symbol_features: tuple[Feature, ...] = (BIGRAM, TRIGRAM)

    def __post_init__(self) -> None:
        if self.classes % 2 or self.class_size % 2:
            raise ValueError("classes and class_size must be even")

    @property
    def symbols(self) -> int:
        """The number of distinct symbols."""
        return self.classes * self.class_size

    @property
    def table_shapes(self) -> list[tuple[int, int]]:
        """The (rows, outcomes) shape of each layer's weight matrix."""
        return [
            (len(self.class_features) * self.rows_per_feature, self.classes),
            (len(self.symbol_features) * self.rows_per_feature, self.class_size),
        ]


class _Examples(NamedTuple):
    """Indices for each example: one weight row per feature, the log prior row, and the target."""

    rows: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray

    def batch(self, batch_slice: slice) -> "_Examples":
        return _Examples(
            *(array[..., batch_slice].astype(np.intp, order="C") for array in self)
        )


@dataclass(frozen=True)
class _SoftmaxLayer:
    """One softmax layer. ``used`` counts the training examples seen by each weight row."""

    log_priors: np.ndarray
    weights: np.ndarray
    used: np.ndarray

    def log10_chances(self, batch: _Examples) -> np.ndarray:
        scores, totals = self._odds(batch)
        return np.log10(
            scores[np.arange(len(scores)), batch.outcomes] / totals.astype(float)
        )

    def descend(self, batch: _Examples) -> None:
        gradients, totals = self._odds(batch)
        gradients *= (1 / totals)[:, None]
        gradients[np.arange(len(gradients)), batch.outcomes] -= 1
        # View the weights as complex numbers to update two at a time.
        pairs = self.weights.view(np.complex64).ravel()
        width = self.weights.shape[1] // 2
        columns = np.tile(np.arange(width), len(gradients))
        for rows in batch.rows:
            np.add.at(self.used, rows, 1.0)
            rates = (
                -_LEARNING_RATE / (self.used.take(rows) + _LEARNING_RATE_DECAY_SCALE)
            ).astype(np.float32)
            flat_indices = (rows * width).repeat(width)
            flat_indices += columns
            np.add.at(
                pairs,
                flat_indices,
                (gradients * rates[:, None]).view(np.complex64).ravel(),
            )

    def _odds(self, batch: _Examples) -> tuple[np.ndarray, np.ndarray]:
        logits = self.log_priors.take(batch.priors, axis=0)
        for rows in batch.rows:
            logits += self.weights.take(rows, axis=0)
        scores = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        return scores, scores @ np.ones(scores.shape[1], np.float32)


@dataclass(frozen=True)
class MaxEnt:
    """A model config and two softmax layers: one for the class, one for the symbol within it."""

    design: ModelConfig
    steps: tuple[_SoftmaxLayer, ...]

    @classmethod
    def unigram(cls, config: ModelConfig, frequencies: np.ndarray) -> "MaxEnt":
        """Create a model that predicts symbols in proportion to ``frequencies`` in any context."""
        by_class = frequencies.reshape(config.classes, config.class_size) + 1e-30
        layers = []
        for counts, shape in zip(
            (by_class.sum(axis=1)[None], by_class), config.table_shapes, strict=True
        ):
            log_priors = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
            layers.append(
                _SoftmaxLayer(
                    log_priors, np.zeros(shape, np.float32), np.zeros(shape[0])
                )
            )
        return cls(config, tuple(layers))

    def copy(self) -> "MaxEnt":
        """Return a copy that can be trained without modifying this model."""
        # An unpickled array has its own dtype object, which makes ``add.at`` much slower.
        layers = (
            _SoftmaxLayer(
                layer.log_priors, layer.weights.copy(), layer.used.astype(float)
            )
            for layer in self.steps
        )
        return MaxEnt(self.design, tuple(layers))

    def log10_chances(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None
    ) -> np.ndarray:
        """Return log10 P(symbol | context) for concatenated sequences of the given ``lengths``."""
        log_probs = np.zeros(len(symbols))
        for layer, examples in zip(
            self.steps, self._examples(symbols, lengths, words), strict=True
        ):
            for start in range(0, len(symbols), _BATCH_SYMBOLS):
                batch_slice = slice(start, start + _BATCH_SYMBOLS)
                log_probs[batch_slice] += layer.log10_chances(
                    examples.batch(batch_slice)
                )
        return log_probs

    def learn(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None
    ) -> None:
        """Run one epoch of gradient descent, in mini-batches strided across the sequences."""
        n_batches = -(-len(symbols) // _BATCH_SYMBOLS)
        for layer, examples in zip(
            self.steps, self._examples(symbols, lengths, words), strict=True
        ):
            for offset in range(n_batches):
                layer.descend(examples.batch(slice(offset, None, n_batches)))

    @property
    def update_length(self) -> int:
        """The length of the vector returned by ``update_since``."""
        return sum(layer.weights.size + layer.used.size for layer in self.steps)

    def update_since(self, initial: "MaxEnt") -> np.ndarray:
        """Return the change since ``initial`` as a vector that can be summed across copies."""
        parts = []
        for new, old in zip(self.steps, initial.steps, strict=True):
            # Rows with more examples have a lower learning rate, so weight their deltas more.
            scale = (new.used + _LEARNING_RATE_DECAY_SCALE).astype(np.float32)[:, None]
            parts += [
                new.used - old.used,
                ((new.weights - old.weights) * scale).ravel(),
            ]
        return np.concatenate(parts, dtype=np.float32)

    def updated(self, update: np.ndarray) -> "MaxEnt":
        """Return a model with the summed updates applied, weighting rows by example count."""
        layers = []
        for layer in self.steps:
            counts, deltas, update = np.split(
                update, np.cumsum([layer.used.size, layer.weights.size])
            )
            totals = layer.used + counts
            deltas = (
                deltas.reshape(layer.weights.shape)
                / (totals + _LEARNING_RATE_DECAY_SCALE)[:, None]
            )
            layers.append(
                _SoftmaxLayer(
                    layer.log_priors, layer.weights + deltas.astype(np.float32), totals
                )
            )
        return MaxEnt(self.design, tuple(layers))

    def _examples(
        self, symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray | None
    ) -> list[_Examples]:
        config, positions, symbols = (
            self.design,
            concat_ranges(0, lengths),
            symbols.astype(np.uint32),
        )
        classes = symbols // config.class_size
        words = mix64(symbols) if words is None else words.view(np.uint64)

        def hash_features(
            features: tuple[Feature, ...], seeds: np.ndarray
        ) -> np.ndarray:
            """Map each context to a weight row with a polynomial hash, using 0 as start padding.

            A class feature with fewer contexts than rows therefore has no collisions. Each word
            feature uses a different base, so words that collide in one differ in the others.
            """
            size = config.rows_per_feature
            row_indices = np.empty((len(features), len(symbols)), np.uint32)
            for index, feature in enumerate(features):
                values = classes + 1 if feature.of_classes else words
                base = (
                    config.classes + 1
                    if feature.of_classes
                    else GOLDEN_GAMMA + np.uint64(2 * index)
                )
                context = seeds
                for distance in feature.distances:
                    context = context * base + np.roll(values, distance) * (
                        positions >= distance
                    )
                row = (
                    context % size
                    if feature.of_classes
                    else assign_buckets(context * base, size)
                )
                row_indices[index] = row + index * size
            return row_indices

        zeros = np.zeros_like(classes)
        within_class = symbols - classes * config.class_size
        return [
            _Examples(hash_features(config.class_features, zeros), zeros, classes),
            _Examples(
                hash_features(config.symbol_features, classes), classes, within_class
            ),
        ]


def order_by_context_similarity(
    bigram_counts: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Order the symbols so that those in each block of ``class_size`` have similar contexts.

    ``bigram_counts`` is the symbol-by-symbol count matrix. Symbols are embedded with correspondence
    analysis, then recursively bisected along the principal axis until each group is one class.
    """
    bigram_counts = bigram_counts + bigram_counts.T + 1e-3
    totals = bigram_counts.sum(axis=1)
    expected = np.outer(totals, totals) / totals.sum()
    eigenvalues, eigenvectors = np.linalg.eigh(
        (bigram_counts - expected) / np.sqrt(expected)
    )
    top_components = np.argsort(-np.abs(eigenvalues))[: config.classes.bit_length()]
    embeddings = eigenvectors[:, top_components] * eigenvalues[top_components]
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-12

    def bisect_symbols(symbols: np.ndarray) -> np.ndarray:
        if len(symbols) == config.class_size:
            return symbols
        centred = embeddings[symbols] - embeddings[symbols].mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        symbols = symbols[np.argsort(centred @ principal_axis, kind="stable")]
        mid = len(symbols) // config.class_size // 2 * config.class_size
        return np.concatenate(
            [bisect_symbols(symbols[:mid]), bisect_symbols(symbols[mid:])]
        )

    return bisect_symbols(np.arange(config.symbols))
