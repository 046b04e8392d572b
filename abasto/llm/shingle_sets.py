"""Build each document's set of word shingles, ordered by document frequency in the corpus."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from abasto.llm.arrays import (
    assign_buckets,
    distinct_per_list,
    list_sums,
    mix64,
    lengths_to_offsets,
    pack_lists,
    run_start_mask,
    unpack_lists,
)
from abasto.llm.batches import iter_text_slices
from abasto.llm.skip_index import prefix_length
from abasto.llm.words import Words, shingle_hashes
from abasto.session import get_shuffle_partitions

_BLOCK_BYTES = 16 * 1024**2
_ROW_BYTES = 64
_BLOCK_BUCKET_SCHEMA = "block int, bucket int"
_SET_SCHEMA = "id long, size long, fingerprint binary, family long, prefix int, shared array<long>"


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return the ``id`` and shingle set ``size`` for each row of ``docs`` (``doc_id``, ``text``).

    The remaining columns are null if the set shares too few shingles with the rest of the corpus
    to reach a similarity of ``threshold_pct`` percent with any other set:

    - ``shared``: hashes of the shingles that also occur in other documents, rarest first;
    - ``prefix``: length of the prefix of ``shared`` that any similar set must overlap;
    - ``family``: the most frequent shingle in the prefix, usually the same for near-duplicates;
    - ``fingerprint``: a 128-bit hash of the set.

    Documents are hash-partitioned into blocks, and shingles into the same number of buckets. Each
    block sends each bucket one packed row of counts and receives the aggregated frequencies, so a
    shingle is shuffled once per block regardless of how many documents contain it.
    """
    total_bytes = docs.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_blocks = num_partitions * (
        (total_bytes or 0) // (num_partitions * _BLOCK_BYTES) + 1
    )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(num_partitions, key).groupBy(key)

    def group_docs_by_block() -> GroupedData:
        """Group documents by block. Both calls build the same plan, so the text is shuffled once."""
        block_id = pmod(xxhash64("doc_id"), lit(num_blocks)).cast("int")
        return repartition_and_group(
            docs.select(block_id, "doc_id", "text").toDF("block", "doc_id", "text"),
            "block",
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, shingle_size, num_blocks)

    def order_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _order_sets_by_frequency(block, frequencies, shingle_size, threshold_pct)

    partial_counts = group_docs_by_block().applyInArrow(
        count_shingles, f"{_BLOCK_BUCKET_SCHEMA}, keys binary, counts binary"
    )
    corpus_frequencies = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _aggregate_bucket_frequencies, f"{_BLOCK_BUCKET_SCHEMA}, commonness binary"
    )
    return (
        group_docs_by_block()
        .cogroup(repartition_and_group(corpus_frequencies, "block"))
        .applyInArrow(order_sets, _SET_SCHEMA)
    )


def _distinct_shingle_hashes(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each document, and their list offsets."""
    shingles, sizes = [], []
    for batch in iter_text_slices(block.to_batches()):
        words = Words.of(batch["text"])
        distinct_hashes, offsets = distinct_per_list(
            *shingle_hashes(words.hashes(), words.counts, shingle_size)
        )
        shingles.append(distinct_hashes)
        sizes.append(np.diff(offsets))
    return np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    """Count each shingle's document frequency within the block, packed into one row per bucket.

    Within a bucket, shingles are keyed by 32 bits of their hash. Colliding shingles are counted
    together, which can overestimate a frequency but never changes the join result.
    """
    shingles, counts = np.unique(
        _distinct_shingle_hashes(block, shingle_size)[0], return_counts=True
    )
    bucket_ids, lengths = np.unique(
        assign_buckets(shingles, num_buckets), return_counts=True
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int32),
            "keys": pack_lists(shingles.astype(np.int32), lengths_to_offsets(lengths)),
            "counts": pack_lists(counts.astype(np.int32), lengths_to_offsets(lengths)),
        }
    )


def _aggregate_bucket_frequencies(bucket: pa.Table) -> pa.Table:
    """Sum counts across blocks and return ``floor(log2(total))`` for each row's shingles."""
    keys, offsets = unpack_lists(bucket["keys"], np.int32)
    order = np.sort((keys.astype(np.int64) << 32) + np.arange(len(keys))) & 0xFFFFFFFF
    run_offsets = np.append(np.flatnonzero(run_start_mask(keys[order])), len(keys))
    totals = list_sums(
        unpack_lists(bucket["counts"], np.int32)[0][order].astype(np.int64), run_offsets
    )
    log_freqs = np.empty(len(keys), np.int8)
    log_freqs[order] = np.repeat(np.log2(totals).astype(np.int8), np.diff(run_offsets))
    packed_log_freqs = pack_lists(log_freqs, offsets)
    return bucket.select(["block", "bucket"]).append_column(
        "commonness", packed_log_freqs
    )


def _order_sets_by_frequency(
    block: pa.Table, frequencies: pa.Table, shingle_size: int, threshold_pct: int
) -> pa.Table:
    shingles, offsets = _distinct_shingle_hashes(block, shingle_size)
    log_freqs = _lookup_log_frequencies(shingles, frequencies)
    sizes = np.diff(offsets)
    prefix_lengths = prefix_length(
        sizes, list_sums(log_freqs > 0, offsets), threshold_pct
    )
    is_pruned = (prefix_lengths <= 0) | (sizes == 0)

    fingerprints, families, shared = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero(~is_pruned):
        doc_slice = slice(offsets[row], offsets[row + 1])
        hashes = shingles[doc_slice]
        doc_log_freqs = log_freqs[doc_slice]
        order = np.argsort(doc_log_freqs, kind="stable")[
            np.count_nonzero(doc_log_freqs == 0) :
        ]
        shared[row] = hashes[order].view(np.int64)
        families[row] = shared[row][
            doc_log_freqs[order[: prefix_lengths[row]]].argmax()
        ]
        fingerprints[row] = hashes.sum().tobytes() + mix64(hashes).sum().tobytes()
    return pa.table(
        {
            "id": block["doc_id"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "prefix": pa.array(prefix_lengths, pa.int32(), mask=is_pruned),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _lookup_log_frequencies(shingles: np.ndarray, frequencies: pa.Table) -> np.ndarray:
    """Look up each shingle's log frequency. Bucket results follow the block's sorted hash order."""
    sorted_hashes = np.sort(shingles)
    sorted_hashes = sorted_hashes[run_start_mask(sorted_hashes)]
    log_freqs = unpack_lists(frequencies.sort_by("bucket")["commonness"], np.int8)[0]
    is_shared = log_freqs > 0
    indices = pd.Index(sorted_hashes[is_shared]).get_indexer(shingles)
    return np.append(log_freqs[is_shared], np.int8(0))[indices]
