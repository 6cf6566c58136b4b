"""Materialize intermediate results so they are computed once and survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from dailybars.errors import ConfigError
from dailybars.session import unless_configured
from dailybars.sources.storage import Storage, escape_glob

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 16 << 20

Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="dailybars-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage and gives Spark accurate size statistics, so a downstream join
    broadcasts the result only if it fits within ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _parquet_round_trip(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that writes to a temporary folder, deleted on exit.

    Inside the context, Spark cleans up each query's shuffle files when the query finishes, so a
    multi-step job only needs enough disk space for its largest step.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with Storage(spark, checkpoint_dir).temporary_folder(checkpoint_dir) as folder:
        with unless_configured(spark, shuffle_cleanup_conf):
            yield lambda rows: _parquet_round_trip(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit. Intended for long-running jobs."""
    checkpoint_dir = _get_checkpoint_dir(rows.sparkSession)
    with Storage(rows.sparkSession, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as folder:
        yield _parquet_round_trip(rows, f"{folder}/rows")


def _parquet_round_trip(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the side of a join that is expected to be small.

    The result is broadcast if it fits within the row and byte limits. Otherwise it is
    materialized and Spark chooses the join strategy.
    """
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= MAX_BROADCAST_ROWS and head.nbytes <= MAX_BROADCAST_BYTES:
        return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))
    return materialize(rows)
