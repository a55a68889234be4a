"""Helpers for running streaming queries with exactly-once semantics across restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfpulse.session import get_shuffle_partitions
from shelfpulse.sources.store import Store

SMALL_STATE_PARTITIONS = 4

_STREAM_LOAD_NAME = "stream"


def build_checkpointed_writer(
    stream: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under ``path``, alongside its output.

    ``interval`` is the processing-time trigger, such as ``5 minutes``. Without one, the query
    processes all available files and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{path}/progress")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def with_small_state(stream: DataFrame) -> DataFrame:
    """Rebind the stream to a copy of its session that caps the number of state partitions."""
    spark = stream.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    stream_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if stream_session.conf.isModifiable(name):
            stream_session.conf.set(name, value)
    num_partitions = min(get_shuffle_partitions(spark), SMALL_STATE_PARTITIONS)
    stream_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    stream.createGlobalTempView(view)
    try:
        return stream_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def write_stream_to_store(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[Store, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Update the store at ``path`` using ``process_batch``, committing once per micro-batch."""
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, path)
        if store.has_load(_STREAM_LOAD_NAME, batch_id):
            # This replayed batch is already committed, but Spark's state store may still need it.
            batch.write.format("noop").mode("overwrite").save()
        else:
            process_batch(store, batch)
            store.commit(_STREAM_LOAD_NAME, batch_id)

    writer = build_checkpointed_writer(stream, path, interval).outputMode(output_mode)
    return writer.foreachBatch(commit_batch).start()
