"""Tests for vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from abasto.llm.arrays import distinct_per_list, list_sums, lengths_to_offsets
from abasto.llm.batches import sum_over_tasks, iter_text_slices
from abasto.llm.words import Words, shingle_hashes
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbZ@[`{éÉ\x00\x1f\xa0 \t\n\v\f\r", max_size=40), min_size=1
)


@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["ignored", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in words_of(text)]
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    variants += ["a" * 100, "a" * 101, "a" * 100 + "\x00"]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_distinct_shingle_counts_match_word_ngrams(texts, width):
    words = Words.of(pa.array(texts, pa.string()))
    _, offsets = distinct_per_list(*shingle_hashes(words.hashes(), words.counts, width))
    expected = [
        len(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width, 0) + bool(tokens))
            }
        )
        for tokens in map(words_of, texts)
    ]
    assert list(np.diff(offsets)) == expected


def test_empty_lists_sum_to_zero():
    sums = list_sums(np.array([1, 2, 4]), lengths_to_offsets(np.array([0, 2, 0, 1, 0])))
    assert list(sums) == [0, 3, 0, 4, 0]


def test_text_slices_preserve_rows_and_order():
    texts = ["x" * 300_000, None, "y" * 2_000_000, "", "z" * 300_000]
    batches = list(iter_text_slices([pa.record_batch({"text": texts})]))
    assert len(batches) > 1
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_sums_arrays_across_tasks(spark):
    def update_counts(counts, batches):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % len(counts), 1)

    counts = sum_over_tasks(
        spark.range(150_000, numPartitions=7), update_counts, (50_000,), np.int64
    )
    assert set(counts) == {3}
