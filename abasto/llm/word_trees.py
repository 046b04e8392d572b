"""The lower levels of a hierarchical softmax: binary trees with one word per leaf.

Each internal node is a logistic model (Morin and Bengio, 2005). It adds hashed bigram, trigram and
skip-bigram weights to the prior log odds of its branches. Branches have roughly equal probability
mass, so a word with relative frequency ``p`` takes about ``log2(1 / p)`` decisions, regardless of
vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from abasto.llm.arrays import mix64, concat_ranges, run_start_mask

_BATCH_WORDS = 16_384
# The step size of a weight used n times is _LEARNING_RATE / (n + _LEARNING_RATE_DECAY_SCALE).
_LEARNING_RATE = 2.0
_LEARNING_RATE_DECAY_SCALE = 30.0


def compute_context_hashes(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word, pack the low 32 hash bits of each of the two preceding words in its text."""
    positions = concat_ranges(0, lengths)
    low_bits = hashes & 0xFFFFFFFF
    return np.roll(low_bits, 2) * (positions >= 2) << 32 | np.roll(low_bits, 1) * (
        positions >= 1
    )


@dataclass(frozen=True)
class WordTrees:
    """Binary trees over contiguous leaf ranges. Node ``n`` splits leaves ``< n`` from the rest.

    ``tops`` holds each leaf's root node and ``children`` two entries per node; 0 means no node.
    """

    tops: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray
    weights: np.ndarray
    used: np.ndarray

    @classmethod
    def unigram(
        cls, groups: np.ndarray, masses: np.ndarray, min_weights: int
    ) -> "WordTrees":
        """Build one tree per run of equal ``groups``, sharing at least ``min_weights`` weights."""
        cum_mass = np.concatenate([[0], np.cumsum(masses)])

        def find_splits(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            midpoints = np.searchsorted(
                cum_mass, (cum_mass[starts] + cum_mass[ends]) / 2
            )
            return midpoints.clip(starts + 1, ends - 1) * (ends - starts > 1)

        boundaries = np.append(np.flatnonzero(run_start_mask(groups)), len(groups))
        starts, ends = boundaries[:-1], boundaries[1:]
        nodes = find_splits(starts, ends)
        roots = nodes.repeat(ends - starts).astype(np.int32)
        children = np.zeros((len(masses), 2), np.int32)
        log_odds = np.zeros(len(masses), np.float32)
        while nodes.any():
            starts, nodes, ends = (array[nodes > 0] for array in (starts, nodes, ends))
            log_odds[nodes] = np.log(
                (cum_mass[ends] - cum_mass[nodes])
                / (cum_mass[nodes] - cum_mass[starts])
            )
            starts, ends = np.concatenate([starts, nodes]), np.concatenate(
                [nodes, ends]
            )
            parents, nodes = nodes, find_splits(starts, ends)
            children[parents] = nodes.reshape(2, -1).T
        table_size = 1 << (min_weights - 1).bit_length()
        return cls(
            roots, children.ravel(), log_odds, *np.zeros((2, table_size), np.float32)
        )

    def copy(self) -> "WordTrees":
        """Return an independently trainable copy with double-precision usage counts."""
        return replace(
            self, weights=self.weights.astype(np.float32), used=self.used.astype(float)
        )

    def gains(self, leaves: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each leaf's probability in context to its unigram prior."""
        ratios = np.ones(len(leaves))
        for examples, branches, priors, buckets in self._choices(leaves, contexts):
            signs = 1 - 2 * branches.astype(np.float32)
            logits = priors + self.weights.take(buckets).sum(axis=0)
            ratios[examples] *= (1 + np.exp(signs * priors)) / (
                1 + np.exp(signs * logits)
            )
        return np.log10(ratios)

    def learn(self, leaves: np.ndarray, contexts: np.ndarray) -> None:
        """Run one pass of gradient updates over the decisions on the path to each leaf."""
        for _, branches, priors, buckets in self._choices(leaves, contexts):
            logits = priors + self.weights.take(buckets).sum(axis=0)
            errors = _LEARNING_RATE * (branches - 1 / (1 + np.exp(-logits)))
            np.add.at(self.used, buckets.ravel(), self.used.dtype.type(1))
            deltas = errors / (
                self.used.take(buckets).astype(np.float32) + _LEARNING_RATE_DECAY_SCALE
            )
            np.add.at(self.weights, buckets.ravel(), deltas.ravel().view(np.float32))

    def update_since(self, baseline: "WordTrees") -> np.ndarray:
        """Return this copy's changes since ``baseline``, in a form that sums across copies."""
        scaled_deltas = (self.weights - baseline.weights) * (
            self.used + _LEARNING_RATE_DECAY_SCALE
        )
        return np.concatenate(
            [self.used - baseline.used, scaled_deltas], dtype=np.float32
        )

    def updated(self, update: np.ndarray) -> "WordTrees":
        """Return new trees with a sum of updates applied, each weighted by its example counts."""
        usage_deltas, scaled_deltas = np.split(update, 2)
        usage_counts = self.used + usage_deltas
        weights = self.weights + (
            scaled_deltas / (usage_counts + _LEARNING_RATE_DECAY_SCALE)
        ).astype(np.float32)
        return replace(self, weights=weights, used=usage_counts)

    def _choices(self, leaves: np.ndarray, contexts: np.ndarray) -> Iterator[tuple]:
        """Yield example indices, branches, prior log odds and hash buckets per batch and level."""
        n_batches = -(-len(leaves) // _BATCH_WORDS)
        for batch_index in range(n_batches):
            examples = np.arange(batch_index, len(leaves), n_batches)
            targets, context = leaves[examples], contexts[examples]
            features = np.stack(
                [context & 0xFFFFFFFF | 1 << 32, context, context | 0xFFFFFFFF]
            )
            hashes, nodes = mix64(features).view(np.int64), self.tops.take(targets)
            while len(active := np.flatnonzero(nodes > 0)):
                if len(active) < len(nodes):
                    examples, targets, hashes, nodes = (
                        array.take(active, axis=-1)
                        for array in (examples, targets, hashes, nodes)
                    )
                nodes = nodes.astype(np.intp)
                branches = targets >= nodes
                buckets = hashes + nodes
                buckets &= len(self.weights) - 1
                yield examples, branches, self.log_odds.take(nodes), buckets
                nodes = self.children.take(2 * nodes + branches)
