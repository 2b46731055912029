"""Idempotent streaming sinks and helpers for running queries until all available data is processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from newsloom.session import default_settings
from newsloom.sources.outputs import KeyedTable

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted and must be kept off-heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config when it starts, so the settings only need to apply during startup.
_start_lock = threading.Lock()


def deduplicate_stream(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, which may be skewed.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task. Deduplicating locally
    in each task first removes almost all rows of a hot key before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(keys)
                .append_column("row", pa.array(np.arange(len(batch))))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(keys))


def append_files(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Return a writer for the Parquet file sink, whose metadata log commits each batch exactly once."""
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )


def foreach_batch_writer(
    rows: DataFrame, process_batch: Callable[[DataFrame, int], object], checkpoint: str
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``process_batch``. The last batch may be replayed after a restart."""
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )


def upsert_changes(
    rows: DataFrame, table: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table``."""
    return foreach_batch_writer(
        rows, lambda batch_df, _: table.upsert(batch_df), checkpoint
    )


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available data is processed. Stop all of them if one fails."""
    with ExitStack() as cleanup:
        queries = []
        with _start_lock, default_settings(spark, _ROCKSDB_STATE_CONFIG):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                cleanup.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
