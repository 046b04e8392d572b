"""Interleave sources to target weights with proportionate-fair scheduling (Baruah et al., 1996).

The mixture is a sequence of slots, each holding one block from one source. Block ``k`` (zero-based)
of a source with weight ``w`` is released at slot ``floor(k / w)`` and due before
``ceil((k + 1) / w)``. Earliest-deadline-first scheduling meets every deadline, so in any prefix of
the mixture each source deviates from its target by less than one block.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from abasto.errors import InputError
from abasto.llm.scheduling import (
    extend_lows,
    find_range_minima,
    schedule_range,
    count_served_before,
    to_integer_shares,
)
from abasto.llm.tables import deduplicate_by_key
from abasto.operators.frames import create_empty_df
from abasto.operators.ordering import add_running_total
from abasto.session import ROWS_PER_TASK, checkpoint, limit, get_shuffle_partitions

Weights = Mapping[str | None, float]

MAX_SOURCES = 10_000
_SCHEDULE_COLUMNS = ("number", "block", "release", "deadline", "slot")

MIXTURE_SCHEMA = (
    "doc_id long, source string, target_weight double, epoch long, start long, length long, "
    "block long, release long, deadline long, slot long, position long"
)


def compute_temperature_weights(
    sizes: Weights, exponent: float = 0.5, max_epochs: float = 4
) -> Weights:
    """Return weights proportional to ``size ** exponent``, which upsamples small sources.

    Each weight is capped at ``max_epochs`` times the source's share of the corpus, and the excess
    is redistributed among the other sources.
    """
    total_size, weights = sum(sizes.values()), {}
    remaining_weight = 1.0
    remaining_mass = sum(size**exponent for size in sizes.values())
    for source, size in sorted(sizes.items(), key=lambda item: item[1]):
        mass = size**exponent
        weights[source] = min(
            remaining_weight * mass / remaining_mass, max_epochs * size / total_size
        )
        remaining_weight -= weights[source]
        remaining_mass -= mass
    return weights


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    size: Column | None = None,
    block_size: int = 1,
    total_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents (``doc_id``, ``source``) into one stream according to source ``weights``.

    ``size`` is the size of a document, e.g. in tokens or characters, and defaults to 1. Every block
    has exactly ``block_size`` units, and the stream length is ``total_size`` (the corpus size by
    default) rounded up to whole blocks. Each source is shuffled using ``seed``, then truncated if
    it exceeds its quota or repeated for several epochs if it falls short. ``weights`` need not sum
    to 1, and default to the result of ``compute_temperature_weights``.

    Returns one row per document segment within a block: ``doc_id``, ``source``, ``target_weight``,
    ``epoch``, the segment's ``start`` and ``length`` in the document, the source's ``block`` with
    its ``release``, ``deadline`` and ``slot``, and the segment's ``position`` in the stream.

    Null is treated as a regular source. Sources without a positive weight and documents without a
    positive size or an id are excluded, and documents are deduplicated by id. Empty input gives an
    empty result. Otherwise, a weighted source with no documents raises ``InputError``, since its
    target cannot be met.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    size = lit(1) if size is None else size
    doc_sizes = deduplicate_by_key(
        docs, "doc_id", "source", size.cast("long").alias("size")
    )
    doc_sizes = checkpoint(doc_sizes.filter("size > 0"))
    source_sizes = _collect_source_sizes(doc_sizes)
    if not source_sizes:
        return create_empty_df(docs.sparkSession, MIXTURE_SCHEMA)

    weights = compute_temperature_weights(source_sizes) if weights is None else weights
    num_slots = -(
        -(sum(source_sizes.values()) if total_size is None else total_size)
        // block_size
    )
    sources, schedule = _build_schedule(
        docs.sparkSession, weights, source_sizes, num_slots
    )
    shuffled_docs = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).select("doc_id", "size", "number", xxhash64("doc_id", lit(seed)).alias("draw"))
    doc_offsets = add_running_total(
        shuffled_docs, ["number"], ["draw", "doc_id"], col("size"), "end"
    )
    segments = _split_into_blocks(
        doc_offsets.join(broadcast(sources), "number"), block_size
    )

    return segments.join(schedule, ["number", "block"]).select(
        col("doc_id").cast("long"),
        col("name").alias("source"),
        "target_weight",
        "epoch",
        "start",
        "length",
        "block",
        "release",
        "deadline",
        "slot",
        (col("slot") * block_size + col("offset")).alias("position"),
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise InputError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(source_sizes)


def _build_schedule(
    spark: SparkSession,
    weights: Weights,
    source_sizes: Mapping[str | None, int],
    num_slots: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted sources and the per-slot schedule, computed in parallel by slot range."""
    missing_sources = [
        name
        for name, weight in weights.items()
        if weight > 0 and name not in source_sizes
    ]
    source_names = [name for name in source_sizes if weights.get(name, 0) > 0]
    if missing_sources or not source_names:
        raise InputError(
            f"There are no documents of the weighted source(s) {missing_sources}"
        )

    shares = to_integer_shares([weights[name] for name in source_names])
    period = sum(shares)
    range_size = limit(spark, ROWS_PER_TASK)
    num_tasks = min(
        -(-num_slots // range_size),
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    range_starts = spark.range(0, num_slots, range_size, max(1, num_tasks))

    def iter_slot_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        for batch in batches:
            yield from (
                (start, min(start + range_size, num_slots))
                for start in batch["id"].to_pylist()
            )

    def compute_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, end in iter_slot_ranges(batches):
            yield pa.record_batch(
                {"start": [start], "lows": [find_range_minima(shares, start, end)]}
            )

    range_minima = range_starts.mapInArrow(
        compute_minima, "start long, lows array<array<long>>"
    ).collect()
    cumulative_minima = list(
        accumulate((row.lows for row in sorted(range_minima)), extend_lows, initial=[])
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, end in iter_slot_ranges(batches):
            columns = zip(
                *schedule_range(
                    shares, start, end, cumulative_minima[start // range_size]
                ),
                strict=True,
            )
            yield pa.record_batch(dict(zip(_SCHEDULE_COLUMNS, columns, strict=True)))

    sources = {
        "number": range(len(source_names)),
        "name": pa.array(source_names, pa.string()),
        "source_size": [source_sizes[name] for name in source_names],
        "target_weight": [share / period for share in shares],
        "blocks": count_served_before(shares, max(num_slots, 0), cumulative_minima[-1]),
    }
    schedule = range_starts.mapInArrow(
        assign_slots, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )
    # Force a sort-merge join: Spark estimates the schedule's size from the few range_starts rows
    # and would otherwise broadcast the whole schedule.
    return spark.createDataFrame(pa.table(sources)), schedule.hint("merge")


def _split_into_blocks(doc_offsets: DataFrame, block_size: int) -> DataFrame:
    """Repeat each source's documents until its quota is met, and split them at block boundaries."""
    blocks = expr(f"sequence(begin div {block_size}, (end - 1) div {block_size})")
    segment_begin = greatest("begin", col("block") * block_size)
    segment_end = least("end", (col("block") + 1) * block_size)
    return (
        doc_offsets.withColumns(
            {"begin": expr("end - size"), "quota": col("blocks") * block_size}
        )
        .filter("begin < quota")
        .withColumn(
            "epoch", expr("explode(sequence(0, (quota - begin - 1) div source_size))")
        )
        .withColumn("begin", expr("begin + epoch * source_size"))
        .withColumn("end", expr("least(begin + size, quota)"))
        .withColumn("block", explode(blocks))
        .withColumns(
            {
                "start": segment_begin - col("begin"),
                "length": segment_end - segment_begin,
                "offset": segment_begin % block_size,
            }
        )
    )
