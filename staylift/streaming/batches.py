"""Helpers for starting streaming queries and committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylift.sources.stored_table import StoredTable

# Per-member state outgrows the JVM heap. RocksDB stores it on the executors' disks and writes
# only each batch's changes to the checkpoint.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, output_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``trigger_interval``, e.g. ``"5 minutes"``.

    If the interval is None, the query processes all available data and stops.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def commit_batches(
    stream: DataFrame,
    output_mode: str,
    table: StoredTable,
    commit: Callable[[str, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls ``commit(label, batch_df)`` for each batch not yet in ``table``.

    On restart Spark can replay the last batch, even if its table commit succeeded.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if table.has(label):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(label, batch_df)

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
