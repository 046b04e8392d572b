"""An exact Jaccard join of two small collections of sets that uses set relations to skip work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). A set is represented by its size and its *shared* tokens, those that also occur in another
set. Shared tokens follow one global order, rarest first, and a set's unshared tokens implicitly
precede them.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from abasto.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)


def prefix_length(size, num_shared, threshold_pct: int):
    """Return the length of the shared-token prefix that any similar set must overlap; may be < 0."""
    return num_shared - (size * threshold_pct + 99) // 100 + 1


def min_overlap(size, other_size, threshold_pct: int):
    """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
    return -(-(size + other_size) * threshold_pct // (100 + threshold_pct))


@dataclass(frozen=True)
class TokenSets:
    """Set ``i`` has size ``sizes[i]`` and shared tokens ``tokens[offsets[i]:offsets[i + 1]]``."""

    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class _OverlapBounds:
    """A probe's overlap with each indexed set: exact where ``is_exact``, otherwise an upper bound."""

    tokens: np.ndarray
    overlaps: np.ndarray
    is_exact: np.ndarray


class SkipIndex:
    """An inverted index over set prefixes, with integer token ids below ``vocab_size``.

    Each posting list is split into blocks by set size, and each block is sorted by the token's
    position in the set. Once an entry's position is too late to reach the required overlap, the
    same holds for the rest of its block, which is skipped.
    """

    def __init__(self, sets: TokenSets, vocab_size: int, threshold_pct: int) -> None:
        self._sets, self._percent = sets, threshold_pct
        self._shared = np.diff(sets.offsets)
        self._marks = np.zeros(vocab_size, bool)

        prefix_lengths = prefix_length(sets.sizes, self._shared, threshold_pct).clip(0)
        set_ids = list_parent_indices(prefix_lengths)
        tokens = sets.tokens[concat_ranges(sets.offsets[:-1], prefix_lengths)]
        sizes = sets.sizes[set_ids]
        positions = concat_ranges(sets.sizes - self._shared, prefix_lengths)
        order = np.lexsort((positions, sizes, tokens))
        is_block_start = run_start_mask(tokens[order], sizes[order])
        first_entries = order[is_block_start]

        self._entry_sets = set_ids[order]
        self._entry_keys = (np.cumsum(is_block_start) - 1 << 32) + positions[order]
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_sizes = sizes[first_entries]
        self._first_blocks = lengths_to_offsets(
            np.bincount(tokens[first_entries], minlength=vocab_size)
        )

    def join(self, probes: TokenSets) -> np.ndarray:
        """Return a boolean matrix indicating which probes are similar to which indexed sets.

        A probe that differs little from the last one looked up (the reference) skips the lookup.
        Its overlaps are derived from the reference's, adjusted for the tokens that differ.
        """
        matches = np.zeros((len(probes.sizes), len(self._sets.sizes)), bool)
        reference = None
        for probe_id in np.argsort(probes.sizes, kind="stable"):
            size = probes.sizes[probe_id]
            tokens = probes.tokens[
                probes.offsets[probe_id] : probes.offsets[probe_id + 1]
            ]
            min_overlaps = min_overlap(size, self._sets.sizes, self._percent)
            overlaps = (
                self._derive(reference, tokens, min_overlaps) if reference else None
            )
            if overlaps is None:
                reference = _OverlapBounds(
                    tokens, min_overlaps - 1, np.zeros(len(min_overlaps), bool)
                )
                self._verify(reference, self.candidates(tokens, size))
                overlaps = reference.overlaps
            matches[probe_id] = overlaps >= min_overlaps
        return matches

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the ids of the indexed sets that pass the prefix and positional filters."""
        prefix = tokens[: max(prefix_length(size, len(tokens), self._percent), 0)]
        block_counts = self._first_blocks[prefix + 1] - self._first_blocks[prefix]
        blocks = concat_ranges(self._first_blocks[prefix], block_counts)
        min_overlaps = min_overlap(size, self._block_sizes[blocks], self._percent)
        max_positions = self._block_sizes[blocks] - min_overlaps
        can_match = (
            len(tokens) - list_parent_indices(block_counts) >= min_overlaps
        ) & (max_positions >= 0)
        blocks = blocks[can_match]
        max_positions = max_positions[can_match]

        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, (blocks << 32) + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._entry_sets[concat_ranges(starts, ends - starts)])
        )

    def _derive(
        self, reference: _OverlapBounds, tokens: np.ndarray, min_overlaps: np.ndarray
    ) -> np.ndarray | None:
        """Derive a probe's overlaps from ``reference``, or return None if they differ too much.

        Overlaps are exact wherever they reach ``min_overlaps``.
        """
        added = tokens[~self._are_among(tokens, reference.tokens)]
        removed = reference.tokens[~self._are_among(reference.tokens, tokens)]
        if len(added) + len(removed) > len(tokens):
            return None
        delta = self._count_holders(added) - self._count_holders(removed)
        needs_verification = ~reference.is_exact & (
            reference.overlaps + delta >= min_overlaps
        )
        self._verify(reference, np.flatnonzero(needs_verification))
        return reference.overlaps + delta

    def _verify(self, bounds: _OverlapBounds, set_ids: np.ndarray) -> None:
        """Update ``bounds`` in place with the exact overlaps for ``set_ids``."""
        if len(set_ids):
            lengths = self._shared[set_ids]
            candidate_tokens = self._sets.tokens[
                concat_ranges(self._sets.offsets[set_ids], lengths)
            ]
            in_probe = self._are_among(candidate_tokens, bounds.tokens)
            bounds.overlaps[set_ids] = list_sums(in_probe, lengths_to_offsets(lengths))
            bounds.is_exact[set_ids] = True

    def _are_among(self, tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        self._marks[other_tokens] = True
        is_member = self._marks[tokens]
        self._marks[other_tokens] = False
        return is_member

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        postings, offsets = self._full_lists
        indices = concat_ranges(offsets[tokens], offsets[tokens + 1] - offsets[tokens])
        return np.bincount(postings[indices], minlength=len(self._shared))

    @cached_property
    def _full_lists(self) -> tuple[np.ndarray, np.ndarray]:
        entries = np.sort((self._sets.tokens << 32) + list_parent_indices(self._shared))
        lengths = np.bincount(self._sets.tokens, minlength=len(self._marks))
        return entries & 0xFFFFFFFF, lengths_to_offsets(lengths)
