"""Helpers to run NumPy code in Spark tasks with bounded memory and aggregate the results."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from abasto.llm.arrays import run_start_mask

# Sized so that the working arrays for one slice roughly fit in the CPU cache.
_SLICE_BYTES = 512 * 1024
# Per-row overhead, so that a slice of empty strings is also bounded.
_ROW_BYTES = 256
_CHUNK_LENGTH = 16_384
_TASKS_PER_PARTIAL_SUM = 512
_CHUNK_SCHEMA = "start int, values binary"


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about 512 KiB of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            run_start_mask(np.cumsum(sizes + _ROW_BYTES) // _SLICE_BYTES)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, length)


def map_text_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func`` over ``iter_text_slices``; it must return the columns of ``schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(text_slice))
            for text_slice in iter_text_slices(batches)
        )

    return df.mapInArrow(map_partition, schema)


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate each partition into a zero-initialized array and return the element-wise sum.

    The arrays are split into chunks and summed in parallel with a two-level tree aggregation, so
    the driver receives one array regardless of the number of tasks.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        accumulate(total, batches)
        for start in range(0, total.size, _CHUNK_LENGTH):
            chunk = total.ravel()[start : start + _CHUNK_LENGTH]
            if chunk.any():
                yield pa.record_batch(_encode_chunk(start, chunk))

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer(), dtype) for values in chunks["values"]
        )
        return pa.table(_encode_chunk(chunks["start"][0].as_py(), total))

    chunk_sums = (
        df.mapInArrow(aggregate_partition, _CHUNK_SCHEMA)
        .withColumn("tasks", floor(spark_partition_id() / _TASKS_PER_PARTIAL_SUM))
        .groupBy("start", "tasks")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    total = np.zeros(shape, dtype)
    for start, values in chunk_sums.collect():
        total.ravel()[start : start + _CHUNK_LENGTH] = np.frombuffer(values, dtype)
    return total


def _encode_chunk(start: int, values: np.ndarray) -> dict[str, pa.Array]:
    return {
        "start": pa.array([start], pa.int32()),
        "values": pa.array([values.tobytes()]),
    }
