"""Exactly-once delivery of a stream into stored tables.

Spark replays an unfinished micro-batch on restart. Commits are keyed by batch ID, which makes
replays idempotent. The checkpoint is stored in the same directory as the tables because neither
is valid without the other.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from abasto.sources.stored_tables import StoredTables, Table

BatchHandler = Callable[[DataFrame, StoredTables], Mapping[Table, DataFrame]]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_micro_batch_query(
    stream_df: DataFrame, path: str, handler: BatchHandler, interval: str | None = None
) -> StreamingQuery:
    """Start a query that commits the output of ``handler`` for each micro-batch.

    The handler receives the batch and the stored tables as of the previous commit. With a trigger
    ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    return start(
        stream_df.writeStream.foreachBatch(_make_idempotent_writer(path, handler)),
        path,
        interval,
    )


def start_update_mode_query(
    aggregated_df: DataFrame,
    path: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode.

    Works like ``start_micro_batch_query``, but each batch contains only the updated groups.
    """
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        _make_idempotent_writer(path, handler)
    )
    with _default_to_rocksdb_state_store(aggregated_df.sparkSession):
        return start(writer, path, interval)


def start(
    writer: DataStreamWriter, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that checkpoints under ``path`` and resumes from there on restart."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{path}/_progress")
        .trigger(**trigger)
        .start()
    )


def _make_idempotent_writer(
    path: str, handler: BatchHandler
) -> Callable[[DataFrame, int], None]:
    store = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        store, label = (
            store or StoredTables(batch_df.sparkSession, path),
            f"batch-{batch_id}",
        )
        if label in store.labels:
            # A replayed batch must still be computed, or its aggregation state is never saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(label, handler(batch_df, store))

    return commit_batch


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily select the RocksDB state store unless a provider is already configured.

    State never expires without a watermark, so it is kept off heap by default.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
