"""Run streaming jobs, either once over the available data or on a recurring trigger."""

import json
import math
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dailybars.errors import CheckpointMismatchError
from dailybars.session import copy_session, rebind_to_session, unless_configured
from dailybars.sources.storage import Storage, escape_glob

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_START_LOCK = threading.Lock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Upper estimates of a bar's compressed size.
_FILE_BYTES_PER_ROW = 32
_SHUFFLE_BYTES_PER_ROW = 64


class StreamingJob(Protocol):
    """One or more streaming queries, where later queries may read the output of earlier ones."""

    def writers(self) -> list[DataStreamWriter]:
        """Return the configured stream writers in start order."""

    def result(self) -> DataFrame:
        """Return the output the job has written so far."""


def catch_up(spark: SparkSession, writers: Iterable[DataStreamWriter]) -> None:
    """Process all data available since each query's last checkpoint, then stop."""
    for writer in writers:
        query = _start_query(spark, writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()


def start_queries(
    spark: SparkSession, writers: Iterable[DataStreamWriter], every: str = "1 minute"
) -> list[StreamingQuery]:
    """Start the queries with a processing-time trigger and leave them running."""
    return [
        _start_query(spark, writer.trigger(processingTime=every)) for writer in writers
    ]


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, **options
) -> DataFrame:
    """Read a folder of Parquet files as a stream with small input partitions."""
    # A source splits files using the config of the session that created it, not that of its query.
    reader = copy_session(spark, _small_task_settings(spark)).readStream.options(
        **options
    )
    return rebind_to_session(reader.schema(schema).parquet(escape_glob(folder)), spark)


def append_to_table(rows: DataFrame, folder: str, table: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to a Parquet table under ``folder``."""
    writer = rows.writeStream.format("parquet").outputMode("append")
    return writer.options(
        path=f"{folder}/{table}", checkpointLocation=f"{folder}/progress/{table}"
    )


def for_each_batch(
    rows: DataFrame, folder: str, batch_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` with each micro-batch and a retry-stable name.

    A micro-batch holds all available data, so the shuffle partition count is scaled to its size.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with shuffles_for(batch_df.sparkSession, batch_df.count()):
            batch_fn(batch_df, f"batch-{batch_id}")

    return for_each_numbered_batch(rows, folder, process_batch)


def for_each_numbered_batch(
    rows: DataFrame, folder: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``batch_fn`` with each micro-batch and its batch ID.

    ``batch_fn`` writes under ``folder``. A new checkpoint restarts batch IDs at 0, so its batches
    would be mistaken for retries. The first checkpoint's query ID is therefore recorded in the
    folder, and any other checkpoint is rejected.
    """
    storage = Storage(rows.sparkSession, folder)
    checkpoint = f"{folder}/progress/batches"
    stream_id_path = f"{folder}/stream-id"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
        if not storage.exists(stream_id_path):
            storage.publish_text(stream_id_path, stream_id)
        elif storage.read_text(stream_id_path) != stream_id:
            raise CheckpointMismatchError(
                f"{folder} was written under another checkpoint"
            )
        batch_fn(batch_df, batch_id)

    return rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the approximate number of rows a streaming task should hold in memory."""
    return int(spark.conf.get("dailybars.streaming.rowsPerTask", "250000"))


@contextmanager
def shuffles_for(batch_session: SparkSession, n_rows: int) -> Iterator[int]:
    """Temporarily configure enough shuffle partitions for ``n_rows`` and yield their count.

    The session must be a micro-batch's session, which is private to its query.
    """
    original_value = batch_session.conf.get(_SHUFFLE_PARTITIONS_KEY)
    n_partitions = max(
        int(original_value), math.ceil(n_rows / rows_per_task(batch_session))
    )
    batch_session.conf.set(_SHUFFLE_PARTITIONS_KEY, n_partitions)
    try:
        yield n_partitions
    finally:
        batch_session.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


def _small_task_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for smaller tasks, as Spark's defaults fit millions of compressed bars."""
    n_rows = rows_per_task(spark)
    return {
        "spark.sql.files.maxPartitionBytes": str(n_rows * _FILE_BYTES_PER_ROW),
        "spark.sql.files.openCostInBytes": str(n_rows),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            n_rows * _SHUFFLE_BYTES_PER_ROW
        ),
    }


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with off-heap state. The query keeps its own copy of the session config."""
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        **_small_task_settings(spark),
    }
    with _START_LOCK, unless_configured(spark, defaults):
        return writer.start()
