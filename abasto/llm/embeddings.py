"""Near-duplicate vector detection by collision counting over sorted one-dimensional projections.

Collision counting follows query-aware LSH (Huang et al., 2015). Over a whole table each window
would contain a fixed fraction of all vectors, so counting runs per bucket: random hyperplanes split
the data into buckets of a few hundred vectors, once for each of several hash tables (*layouts*).

Only a vector's *sketch* (its projections, quantized to one byte each) is stored and shuffled to its
buckets. The full vector is joined back only for candidate pairs that meet the collision threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    forall,
    hypot,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from abasto.llm.arrays import (
    list_array_to_matrix,
    pack_rows,
    matrix_to_list_array,
    unpack_rows,
)
from abasto.llm.linking import (
    PairComparator,
    summarize_clique_links,
    group_exact_duplicates,
    prefilter_probes,
    tile_findings,
    with_duplicate_groups,
)
from abasto.llm.tables import deduplicate_by_key
from abasto.operators.frames import checkpoint_and_measure
from abasto.operators.skew import join_lookup
from abasto.session import checkpoint

_NO_HUB = -1
# Maximum number of hot buckets that get a hub (centroid). The rest are compared tile by tile.
_MAX_HUBS = 256
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_STDDEVS = 1.7
# Quantization step. Projections are standard normal, so int8 covers +/- 4 standard deviations.
_SKETCH_STEP = 1 / 32


@dataclass(frozen=True)
class LshConfig:
    """LSH settings, calibrated to find pairs at the similarity threshold with the given ``recall``.

    The false negative budget is split evenly between pairs that share no bucket and pairs with too
    few collisions. Pairs with higher similarity are missed far less often.
    """

    threshold: float = 0.95
    recall: float = 0.99
    projections: int = 32
    bucket_rows: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")

    @property
    def cell_rows(self) -> int:
        """The row count above which a bucket is considered hot and is split into cells."""
        return 8 * self.bucket_rows

    @property
    def reach(self) -> int:
        """The half-width of a query's window, in quantization steps."""
        return math.ceil(
            _WINDOW_STDDEVS * math.sqrt(2 - 2 * self.threshold) / _SKETCH_STEP
        )

    @property
    def least_collisions(self) -> int:
        """The minimum collision count for a candidate pair, set as high as ``recall`` allows."""
        prob = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        trials = self.projections
        binomial_pmf = [
            math.comb(trials, hits) * prob**hits * (1 - prob) ** (trials - hits)
            for hits in range(trials + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2))

    def layouts_and_planes(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of layouts and hyperplanes per layout needed for ``num_vectors``."""
        planes = max(1, math.ceil(math.log2(max(num_vectors, 1) / self.bucket_rows)))
        same_bucket_prob = (1 - math.acos(self.threshold) / math.pi) ** planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_bucket_prob)),
            planes,
        )

    def directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        """Return Gaussian random directions as columns, seeded to be identical in every task."""
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors and quantize each projection to one byte."""
        projections = unit_vectors @ self.directions(
            0, unit_vectors.shape[1], self.projections
        )
        return np.rint(projections / _SKETCH_STEP).clip(-128, 127).astype(np.int8)

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count, per pair of sketches, the projections where the target is in the query's window."""
        # Offset each projection so that windows cannot cross into the next, then sort all at once.
        projection_ids = np.arange(self.projections)[:, None]
        values, centres = (
            sketch.T + projection_ids * (256 + self.reach)
            for sketch in (targets, queries)
        )
        sorted_values = np.sort(values, axis=None)

        def rank(bounds: np.ndarray) -> np.ndarray:
            ranks = np.searchsorted(sorted_values, bounds) - projection_ids * len(
                targets
            )
            return ranks.astype(np.min_scalar_type(len(targets)))

        starts = rank(centres - self.reach)[:, :, None]
        widths = rank(centres + self.reach + 1)[:, :, None] - starts
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        for ranks, start, width in zip(rank(values), starts, widths, strict=True):
            # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
            counts += (ranks - start < width).view(np.uint8)
        return counts


def find_near_duplicate_vectors(
    vectors: DataFrame, search: LshConfig | None = None
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) by linking pairs with high cosine similarity.

    Returns one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). Pairs are verified in double precision, so none below the threshold is linked; pairs above
    it are found with the configured recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Rows with a null id are dropped, ids are deduplicated,
    and empty input gives an empty result.

    ``vectors`` is read more than once, so it should be a stored table or a checkpoint.
    """
    search = search or LshConfig()
    fingerprinted = _fingerprint_vectors(vectors)
    fingerprints = checkpoint(fingerprinted.select("id", "fingerprint"))
    exact_groups = group_exact_duplicates(fingerprints)
    layouts, planes = search.layouts_and_planes(exact_groups.count())
    valid_vectors = fingerprinted.dropna(subset=["fingerprint"]).select("id", "vector")
    bucketed = _sketch_vectors(valid_vectors, search, layouts, planes).join(
        exact_groups.select("id", "copies"), "id"
    )
    bucketed = _with_hubs(checkpoint(bucketed), valid_vectors, search)

    find_candidates = partial(_find_candidate_pairs, search, planes)
    sketches = bucketed.select("id", "copies", "sketch", "packed_buckets")
    probes = prefilter_probes(
        sketches.drop("copies"), _build_probes(bucketed, search), find_candidates
    )
    probes = checkpoint(probes)
    candidate_vectors = _with_vectors(
        sketches.join(probes, "id", "semi"), valid_vectors
    )
    findings = tile_findings(
        candidate_vectors,
        probes,
        partial(_verify_candidate_pairs, search, find_candidates),
    )
    hub_members = bucketed.filter(col("hub") != _NO_HUB).withColumnRenamed(
        "hub", "clique"
    )
    findings = findings.unionByName(summarize_clique_links(hub_members))
    return with_duplicate_groups(fingerprints, exact_groups, findings).select(
        col("id").alias("vec_id"), "n_links", "component_id", "kept"
    )


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and a ``fingerprint`` that is null for zero or invalid vectors."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    hashes = [xxhash64(lit(half), vector).alias(half) for half in ("high", "low")]
    return deduplicate_by_key(vectors, "vec_id", "embedding").select(
        col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        when(is_valid, struct(*hashes)).alias("fingerprint"),
    )


def _with_vectors(df: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join ``vector`` onto ``df`` by ``id``, without shuffling the vectors if ``df`` is small."""
    return join_lookup(vectors, df, ["id"])


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled by powers of two so that squaring cannot overflow."""
    matrix = list_array_to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches by vector dimension, yielding each sub-batch with its unit vectors."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            sub_batch = batch.filter(lengths == length)
            yield sub_batch, np.divide(*_rescale_vectors(sub_batch["vector"]))


def _bucket_dtype(planes: int) -> np.dtype:
    return np.min_scalar_type(2**planes - 1)


def _sketch_vectors(
    vectors: DataFrame, search: LshConfig, layouts: int, planes: int
) -> DataFrame:
    """Replace each vector with its ``length``, ``sketch`` and ``buckets``.

    A bucket id encodes which side of each of a layout's hyperplanes the vector falls on.
    ``packed_buckets`` is a compact binary copy of those ids that is shuffled with the sketch.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _split_by_dimension(batches):
            sign_bits = (
                unit_vectors
                @ search.directions(1, unit_vectors.shape[1], layouts * planes)
                > 0
            )
            buckets = sign_bits.reshape(-1, layouts, planes) @ (1 << np.arange(planes))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "length": np.full(len(batch), unit_vectors.shape[1], np.int32),
                    "sketch": pack_rows(search.sketches(unit_vectors)),
                    "buckets": matrix_to_list_array(buckets),
                    "packed_buckets": pack_rows(buckets.astype(_bucket_dtype(planes))),
                }
            )

    schema = (
        "id long, length int, sketch binary, buckets array<long>, packed_buckets binary"
    )
    return vectors.mapInArrow(sketch_batches, schema)


def _with_hubs(bucketed: DataFrame, vectors: DataFrame, search: LshConfig) -> DataFrame:
    """Add ``hub``: the index of a hot bucket's centroid within half the threshold angle, if any.

    Vectors that share a hub form a clique, so they need no pairwise comparison and a large cluster
    of near-duplicates is processed in linear time.
    """
    centroids = _find_hot_bucket_centroids(bucketed, vectors, search)
    if not centroids:
        return bucketed.withColumn("hub", lit(_NO_HUB))
    min_cosine = math.cos(math.acos(search.threshold) / 2) + 1e-12

    def assign_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _split_by_dimension(batches):
            hub_ids = np.full(len(batch), _NO_HUB, np.int32)
            for hub_id, centroid in enumerate(centroids):
                if len(centroid) == unit_vectors.shape[1]:
                    hub_ids[
                        (hub_ids == _NO_HUB) & (unit_vectors @ centroid >= min_cosine)
                    ] = hub_id
            yield pa.record_batch({"id": batch["id"], "hub": hub_ids})

    return checkpoint(
        bucketed.join(vectors.mapInArrow(assign_hubs, "id long, hub int"), "id")
    )


def _find_hot_bucket_centroids(
    bucketed: DataFrame, vectors: DataFrame, search: LshConfig
) -> list[np.ndarray]:
    """Return the normalized centroids of the first layout's hot buckets, largest bucket first."""
    bucket = struct("length", col("buckets")[0].alias("sides"))
    members = bucketed.select("id", bucket.alias("bucket"))
    sizes = members.groupBy("bucket").count().filter(col("count") > search.cell_rows)
    hot_buckets = checkpoint_and_measure(
        sizes.orderBy(desc("count"), "bucket").limit(_MAX_HUBS)
    )
    if not hot_buckets.rows:
        return []
    norm = aggregate("vector", lit(0.0), hypot)
    # Integer sums are order-independent, so the centroids do not depend on partitioning.
    component = F.round(col("col") / col("norm") * 2**20).cast("long")
    centroid_rows = (
        _with_vectors(members.join(broadcast(hot_buckets.frame), "bucket"), vectors)
        .withColumn("norm", norm)
        .select("bucket", "count", "norm", posexplode("vector"))
        .groupBy("bucket", "count", "pos")
        .agg(F.sum(component).alias("total"))
        .groupBy("bucket", "count")
        .agg(
            array_sort(collect_list(struct("pos", "total")))
            .getField("total")
            .alias("sums")
        )
        .collect()
    )
    centroid_rows.sort(key=lambda row: (-row["count"], row["bucket"]))
    sums = [np.array(row["sums"], float) for row in centroid_rows]
    return [total / np.linalg.norm(total) for total in sums if total.any()]


def _build_probes(bucketed: DataFrame, search: LshConfig) -> DataFrame:
    """Pair each vector with the groups in its bucket in every layout, skipping its own hub."""
    bucket = struct("layout", "length", "sides").alias("bucket")
    memberships = bucketed.select(
        "*", posexplode("buckets").alias("layout", "sides")
    ).select("id", bucket, "hub")
    group_sizes = memberships.groupBy("bucket", col("hub").alias("other_hub")).count()
    needs_self_join = (col("hub") == _NO_HUB) & (col("count") > 1)
    return (
        join_lookup(memberships, group_sizes, ["bucket"])
        .filter((col("hub") != col("other_hub")) | needs_self_join)
        .select(
            "id",
            struct("bucket.*", "hub").alias("group"),
            struct("bucket.*", col("other_hub").alias("hub")).alias("other"),
            lit(1 / search.cell_rows).alias("load"),
        )
    )


def _find_candidate_pairs(
    search: LshConfig, planes: int, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of pairs with enough collisions that share no bucket in an earlier layout."""
    sketches = (unpack_rows(side["sketch"], np.int8) for side in (left, right))
    is_candidate = search.collisions(*sketches) >= search.least_collisions
    if left is right:
        np.fill_diagonal(is_candidate, False)
    if is_candidate.any():
        packed = left["packed_buckets"], right["packed_buckets"]
        left_buckets, right_buckets = (
            unpack_rows(buckets, _bucket_dtype(planes)) for buckets in packed
        )
        for earlier_layout in range(left["group"][0]["layout"].as_py()):
            is_candidate &= (
                left_buckets[:, earlier_layout, None]
                != right_buckets[:, earlier_layout]
            )
    return is_candidate


def _verify_candidate_pairs(
    search: LshConfig, candidates: PairComparator, left: pa.Table, right: pa.Table
) -> np.ndarray:
    (queries, query_norms), (targets, target_norms) = _rescale_vectors(
        left["vector"]
    ), _rescale_vectors(right["vector"])
    cosines = queries @ targets.T / (query_norms * target_norms.T)
    return candidates(left, right) & (cosines >= search.threshold)
