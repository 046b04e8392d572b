"""Feature extraction for the quality classifier: text statistics and hashed features."""

import string

import numpy as np
import pyarrow as pa

from abasto.llm.arrays import (
    assign_buckets,
    distinct_per_list,
    list_sums,
    mix64,
    list_parent_indices,
    run_start_mask,
)
from abasto.llm.words import Words, shingle_hashes

STATISTICS = (
    "n_words",
    "plain_words",
    "short_words",
    "symbol_words",
    "shouted_words",
    "letterless_words",
    "sentence_ends",
    "stutters",
    "distinct_words",
    "repeated_trigrams",
)
# Number of hash buckets for each feature group: words, word shapes and binned statistics.
_HASH_BUCKETS = 256
NUM_FEATURES = 3 * _HASH_BUCKETS
# Features lie in [0, 1] and are quantized to int8 with this scale.
FEATURE_SCALE = 127

_LOWER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _NON_ASCII = (
    1 << bit for bit in range(7)
)
_LETTER = _LOWER | _CAPITAL | _NON_ASCII


def _build_byte_class_table() -> np.ndarray:
    table = np.where(np.arange(256) < 128, _SYMBOL, _NON_ASCII).astype(np.uint8)
    for byte_class, characters in (
        (_LOWER, string.ascii_lowercase),
        (_CAPITAL, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_STOP, ".?!"),
        (_PAUSE, ",;:'\"()-"),
    ):
        table[list(characters.encode())] = byte_class
    return table


_BYTE_CLASS_TABLE = _build_byte_class_table()


def featurize_texts(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Compute the ``STATISTICS`` and hashed features of each text.

    All statistics except ``n_words`` are fractions of the word count. ``shouted_words`` are
    all-caps words longer than two bytes. ``plain_words`` contain letters but no digits or symbols,
    and exclude ``shouted_words``. ``stutters`` are words that repeat the previous word.
    """
    words = Words.of(texts)
    word_counts = words.counts
    hashes = words.hashes()
    text_indices = list_parent_indices(words.counts)
    lengths = words.ends - words.starts
    byte_classes = _BYTE_CLASS_TABLE.take(words.data)
    bounds = np.column_stack([words.starts, words.ends]).ravel()
    word_classes = np.bitwise_or.reduceat(byte_classes, bounds)[::2]
    first_classes = byte_classes[words.starts]
    last_classes = byte_classes[words.ends - 1]

    def normalize(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(word_counts, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return normalize(list_sums(mask, words.offsets))

    is_all_caps = (word_classes & (_LOWER | _CAPITAL) == _CAPITAL) & (lengths > 2)
    is_plain = (
        (word_classes & _LETTER > 0)
        & (word_classes & (_DIGIT | _SYMBOL) == 0)
        & ~is_all_caps
    )
    repeats_previous = ~run_start_mask(hashes, text_indices)
    trigrams, trigram_offsets = shingle_hashes(hashes, word_counts, 3)
    distinct_offsets = distinct_per_list(trigrams, trigram_offsets)[1]
    statistics = {
        "n_words": word_counts.astype(float),
        "plain_words": word_fraction(is_plain),
        "short_words": word_fraction(is_plain & (lengths <= 4)),
        "symbol_words": word_fraction(word_classes & _SYMBOL > 0),
        "shouted_words": word_fraction(is_all_caps),
        "letterless_words": word_fraction(word_classes & _LETTER == 0),
        "sentence_ends": word_fraction(last_classes == _STOP),
        "stutters": word_fraction(repeats_previous),
        "distinct_words": normalize(
            np.diff(distinct_per_list(hashes, words.offsets)[1])
        ),
        "repeated_trigrams": normalize(
            np.diff(trigram_offsets) - np.diff(distinct_offsets)
        ),
    }

    def count_by_bucket(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        flat_indices = row_indices * _HASH_BUCKETS + assign_buckets(
            values, _HASH_BUCKETS
        )
        return np.bincount(
            flat_indices.ravel(), minlength=len(texts) * _HASH_BUCKETS
        ).reshape(-1, _HASH_BUCKETS)

    shape_components = [
        word_classes,
        first_classes,
        last_classes,
        repeats_previous.view(np.uint8),
    ]
    word_shapes = np.column_stack(shape_components).view(np.uint32).ravel()
    bins = np.column_stack(
        [np.log2(word_counts + 1), *(8 * statistics[name] for name in STATISTICS[1:])]
    )
    bin_ids = bins.astype(np.int64) * len(STATISTICS) + np.arange(len(STATISTICS))
    features = np.hstack(
        [
            np.sqrt(normalize(count_by_bucket(text_indices, hashes).T).T),
            np.sqrt(normalize(count_by_bucket(text_indices, mix64(word_shapes)).T).T),
            count_by_bucket(np.arange(len(texts))[:, None], mix64(bin_ids)) > 0,
        ]
    )
    return statistics, np.rint(features * FEATURE_SCALE).astype(np.int8)
