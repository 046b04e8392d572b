"""Vectorized word splitting and hashing, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from abasto.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [256**length - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets.

    Each text is padded with one space on each side. Nulls are treated as empty strings.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(
        empty, filled, empty, space
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, delimited by ASCII whitespace (space and tab through CR).

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a column of texts into words."""
        data, text_offsets = encode_texts(texts)
        is_space = (data == ord(" ")) | is_between(data, "\t", "\r")
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, after lowercasing A-Z."""
        lowercased = np.zeros(len(self.data) + _CHUNK_BYTES, np.uint8)
        is_upper = is_between(self.data, "A", "Z")
        lowercased[: len(self.data)] = self.data + is_upper.view(np.uint8) * np.uint8(
            32
        )
        chunks = np.ndarray(len(self.data), "<u8", lowercased, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return chunks[starts] & _CHUNK_MASKS.take(ends - starts, mode="clip")

        lengths = self.ends - self.starts
        hashes = (
            read_chunks(self.starts, self.ends) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        word_index = np.repeat(long_words, n_extra_chunks)
        chunk_index = concat_ranges(1, n_extra_chunks)
        extra_chunks = read_chunks(
            self.starts[word_index] + chunk_index * _CHUNK_BYTES, self.ends[word_index]
        )
        hashes[long_words] += list_sums(
            mix64(extra_chunks + chunk_index.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_chunks),
        )
        return mix64(hashes)


def shingle_hashes(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and their per-text offsets.

    A shorter text produces a single hash of all its words, and a text with no words produces none.
    """
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes
    windows = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        windows *= GOLDEN_GAMMA
        windows += padded[step : step + len(windows)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(
        windows[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
