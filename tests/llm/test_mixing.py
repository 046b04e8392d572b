"""Tests for source mixing: proportions in every prefix, and document sampling and splitting."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from abasto.errors import InputError
from abasto.llm import queries
from abasto.llm.mixing import mix_sources, compute_temperature_weights
from abasto.llm.scheduling import (
    extend_lows,
    find_range_minima,
    schedule_range,
    to_integer_shares,
)
from tests.llm.corpus import with_duplicate_and_null_ids
from tests.support import get_data_dir, frame, collect_sorted_tuples


def make_sources_df(spark, **counts):
    names = [name for name, count in counts.items() for _ in range(count)]
    return frame(spark, enumerate(names), "doc_id bigint, source string")


def assert_mixture_is_balanced(mixture_df, block_size: int) -> list:
    """Assert that chunks are contiguous and balanced, and return them sorted by position.

    In every prefix, each source must deviate from its target by less than one block.
    """
    chunks = sorted(mixture_df.collect(), key=lambda chunk: chunk.position)
    targets = {chunk.source: chunk.target_weight for chunk in chunks}
    source_totals, offset = Counter(), 0
    for chunk in chunks:
        assert chunk.position == offset
        assert (
            chunk.release <= chunk.slot == chunk.position // block_size < chunk.deadline
        )
        offset += chunk.length
        source_totals[chunk.source] += chunk.length
        assert all(
            abs(source_totals[name] - offset * share) < block_size
            for name, share in targets.items()
        )
    assert offset % block_size == 0
    return chunks


@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_blocks_are_scheduled_between_release_and_deadline(shares):
    period = sum(shares)
    slots_by_source = [[] for _ in shares]
    for source, *_, slot in schedule_range(shares, 0, period, []):
        slots_by_source[source].append(slot)
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for share, slots in zip(shares, slots_by_source, strict=True):
        assert len(slots) == share
        for block, slot in enumerate(slots):
            assert block * period // share <= slot < -(-(block + 1) * period // share)


@given(st.lists(st.floats(1e-3, 1), min_size=1, max_size=12), st.integers(1, 70))
def test_schedule_is_independent_of_range_size(weights, step):
    shares = to_integer_shares([weight**3 for weight in weights])
    minima = []
    schedule = []
    for start in range(0, 300, step):
        schedule += schedule_range(shares, start, start + step, minima)
        minima = extend_lows(minima, find_range_minima(shares, start, start + step))
    assert schedule == list(schedule_range(shares, 0, len(schedule), []))


def test_integer_shares_preserve_exact_weight_ratios():
    assert to_integer_shares([0.5, 1 / 3, 1 / 6]) == [3, 2, 1]
    shares = to_integer_shares([2**0.5, 3**0.5, 1e-9])
    assert shares[0] / shares[1] == 2**0.5 / 3**0.5
    assert shares[2] / shares[0] == 1e-9 / 2**0.5


def test_large_mixture_does_not_drift_from_target_weights(spark):
    weights = {"a": 2**0.5, "b": 3**0.5, "c": 4e-6}
    total = 1_000_000
    mixture_df = mix_sources(
        make_sources_df(spark, a=50, b=50, c=1), weights, total_size=total
    )
    source_counts = mixture_df.groupBy("source", "target_weight").count().collect()
    assert sum(count for *_, count in source_counts) == total
    for source, target_weight, count in source_counts:
        expected_weight = weights[source] / sum(weights.values())
        assert abs(count - expected_weight * total) < 1
        assert target_weight == pytest.approx(expected_weight, rel=1e-12)


def test_temperature_weights_upsample_small_sources_up_to_cap():
    assert compute_temperature_weights({"a": 900, "b": 100}) == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert compute_temperature_weights({"a": 9999, "b": 1}) == pytest.approx(
        {"a": 0.9996, "b": 0.0004}
    )


def test_schedules_earliest_deadline_first(spark):
    mixture_df = mix_sources(
        make_sources_df(spark, a=30, b=3, c=3), {"a": 3, "b": 2, "c": 1}, total_size=12
    )
    chunks = assert_mixture_is_balanced(mixture_df, 1)
    assert "".join(chunk.source for chunk in chunks) == "ababacababac"
    assert [chunk.epoch for chunk in chunks if chunk.source == "b"] == [0, 0, 0, 1]
    assert len({(chunk.doc_id, chunk.epoch) for chunk in chunks}) == 12


def test_splits_at_block_boundaries_and_skips_invalid_or_zero_weight_documents(
    spark, any_size
):
    rows = [(n, "hot" if n % 3 else None, "x" * (n * 7 % 23 + 1)) for n in range(90)]
    rows += [
        (90, "long", "x" * 700),
        (91, "hot", ""),
        (92, "hot", None),
        (93, "unweighted", "x"),
    ]
    docs = with_duplicate_and_null_ids(
        frame(spark, rows, "doc_id bigint, source string, text string")
    )
    weights = {"hot": 0.2, None: 0.37, "long": 0.43, "unweighted": 0}
    chunks = assert_mixture_is_balanced(
        mix_sources(docs, weights, F.length("text"), 16, total_size=2000), 16
    )

    offsets = defaultdict(int)
    for chunk in chunks:
        assert chunk.start == offsets[chunk.doc_id, chunk.epoch]
        offsets[chunk.doc_id, chunk.epoch] += chunk.length
    truncated_ids = [
        doc_id
        for (doc_id, _), length in offsets.items()
        if length != len(rows[doc_id][2])
    ]
    assert len(truncated_ids) <= 3
    assert {doc_id for doc_id, _ in offsets} >= set(range(0, 91, 3))
    assert max(offsets)[0] == 90


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    docs = make_sources_df(spark, a=40, b=10)
    expected = collect_sorted_tuples(mix_sources(docs))
    assert collect_sorted_tuples(mix_sources(docs.repartition(5))) == expected
    assert collect_sorted_tuples(mix_sources(docs, seed=1)) != expected


def test_empty_input_returns_no_rows_and_missing_source_raises(spark):
    assert mix_sources(make_sources_df(spark)).isEmpty()
    with pytest.raises(InputError, match="absent"):
        mix_sources(make_sources_df(spark, a=2), {"a": 1, "absent": 1})


def test_shared_dataset_mixture_is_balanced(spark):
    assert_mixture_is_balanced(
        queries.source_mixture(spark, get_data_dir("sf0.01")), queries.BLOCK_CHARS
    )
