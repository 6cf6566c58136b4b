"""A partitioned Parquet table that applies each change ID exactly once.

The table uses Hive-style ``name=value`` partitions, so any Parquet reader can open it. Spark's
dynamic partition overwrite is not sufficient: a crash during its commit can lose a partition, and
a retry would double-count a delivery's volume. Instead, each change is fully staged under
``_pending`` and then committed by moving its files. The next writer completes an interrupted
commit, and reads fail until it does. Concurrent writers are not supported.

Replaced partitions are backed up. A writer deletes backups of the partitions it wrote itself, which
keeps a running stream's storage bounded. Data written by earlier runs is never deleted.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from dailybars.errors import IncompleteCommitError
from dailybars.functions.bars import all_of, any_of
from dailybars.functions.dates import date_partition_value
from dailybars.operators.frames import empty_frame, join_skewed
from dailybars.scratch import cached, broadcast_if_small
from dailybars.sources.files import read_parquet, save
from dailybars.sources.storage import Storage, escape_glob

# These markers indicate that a change is fully staged and record which commit step remains.
_REPLACE = "_REPLACE"
_APPEND = "_APPEND"


class Partitioning(NamedTuple):
    """A partition column's name and its value, a string expression of bounded cardinality."""

    name: str
    value: Column


def partition_by_day(date: Column) -> Partitioning:
    """Partition by calendar day, with a single partition for all malformed dates."""
    return Partitioning("day", date_partition_value(date))


def partition_by_trade_date() -> Partitioning:
    """Apply ``partition_by_day`` to the ``trade_date`` column."""
    return partition_by_day(col("trade_date"))


def partition_by_security(buckets: int = 8) -> Partitioning:
    """Hash-partition by ``isin`` into a fixed number of buckets."""
    return Partitioning("bucket", pmod(xxhash64("isin"), lit(buckets)).cast("string"))


class StoredTable:
    """A partitioned Parquet table in ``folder`` with the given DDL ``schema``.

    Every write accepts a ``change`` ID as an idempotency key and is a no-op if that change has
    already been applied. Writes without a change ID are always applied.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partitioning: Partitioning
    ):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partitioning = partitioning
        self._storage = Storage(spark, folder)
        self._own_files: dict[str, set[str]] = {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self._read(self._spark, partitions)

    def _read(self, spark: SparkSession, partitions: Iterable[str] | None) -> DataFrame:
        if self._unfinished():
            raise IncompleteCommitError(
                f"a change to {self._folder} is only partly in place"
            )
        if partitions is None:
            return read_parquet(spark, self._folder, self._schema).select(
                *self._columns
            )
        candidates = (
            f"{self._folder}/{self._partitioning.name}={value}" for value in partitions
        )
        paths = [escape_glob(path) for path in candidates if self._storage.exists(path)]
        if not paths:
            return empty_frame(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*paths)

    def read_near(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Read stored rows within the per-partition min/max ranges of ``columns`` in ``rows``.

        The range predicates are pushed down to the scan, which skips files outside the ranges.
        The scan uses the configuration of the session that ``rows`` belongs to.
        """
        min_max_exprs = [array(F.min(column), F.max(column)) for column in columns]
        ranges_df = rows.groupBy(self._partitioning.value).agg(*min_max_exprs)
        ranges_by_partition = {
            partition: ranges for partition, *ranges in ranges_df.collect()
        }
        predicates = [
            all_of(
                col(column).between(*bounds) for column, bounds in zip(columns, ranges)
            )
            for ranges in ranges_by_partition.values()
        ]
        while len(predicates) > 2:
            predicates = [
                any_of(predicates[i : i + 2]) for i in range(0, len(predicates), 2)
            ]
        return self._read(rows.sparkSession, ranges_by_partition).filter(
            any_of(predicates)
        )

    def partitions(self) -> list[str]:
        """List the table's existing partition values."""
        folders = self._storage.names(self._folder, f"{self._partitioning.name}=*")
        return [folder.partition("=")[2] for folder in folders]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [
            value
            for (value,) in rows.select(self._partitioning.value).distinct().collect()
        ]

    def recover(self) -> None:
        """Complete any interrupted commit of a fully staged change."""
        for pending in self._unfinished():
            self._move_into_place(pending)

    def has_applied(self, change: str | None) -> bool:
        """Run recovery, then return whether the change has been committed."""
        self.recover()
        return change is not None and self._storage.exists(
            self._receipt(_change_file_name(change))
        )

    def append(self, rows: DataFrame, change: str | None = None) -> None:
        """Append ``rows`` to the table."""
        if not self.has_applied(change):
            self._write(rows, change, _APPEND)

    def replace_partitions(
        self, rows: DataFrame, change: str | None = None, cleared: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``cleared``."""
        if not self.has_applied(change):
            self._write(rows, change, _REPLACE, cleared)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change: str | None = None,
    ) -> None:
        """Overwrite the partitions in ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        if self.has_applied(change):
            return
        if not self._storage.has_match(
            f"{escape_glob(self._folder)}/{self._partitioning.name}=*"
        ):
            self._write(merge_fn(self.read([]), updates_df), change, _REPLACE)
            return
        with cached(updates_df):
            partitions = self.partitions_of(updates_df)
            self._write(
                merge_fn(self.read(partitions), updates_df),
                change,
                _REPLACE,
                partitions,
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], change: str | None = None
    ) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            unchanged_df = join_skewed(
                existing_df, updates_df.select(*keys), keys, "left_anti"
            )
            return unchanged_df.unionByName(updates_df)

        self.merge(rows.select(*self._columns), merge_by_key, change)

    def _unfinished(self) -> set[str]:
        marker_glob = f"{escape_glob(self._folder)}/_pending/*/{{{_REPLACE},{_APPEND}}}"
        return set(map(posixpath.dirname, self._storage.glob(marker_glob)))

    def _write(
        self,
        rows: DataFrame,
        change: str | None,
        action: str,
        cleared: Iterable[str] = (),
    ) -> None:
        column, value = self._partitioning
        attempt_id = uuid.uuid4().hex
        pending = f"{self._folder}/_pending/{_change_file_name(change or attempt_id)}.{attempt_id}"
        # Rebalance to write one file per small partition and split large partitions across tasks.
        output_df = rows.select(*self._columns, value.alias(column)).hint(
            "rebalance", column
        )
        save(output_df, pending, partition_by=[column])
        # An append-only writer has no backups to clean up, so it need not track its files.
        if action == _REPLACE or self._own_files:
            for path in self._storage.glob(f"{escape_glob(pending)}/{column}=*/part-*"):
                *_, partition, file_name = path.split("/")
                self._own_files.setdefault(partition, set()).add(file_name)
        for partition in cleared:
            self._storage.make_folder(f"{pending}/{column}={partition}")
        self._storage.write_text(f"{pending}/{action}")
        self._move_into_place(pending)

    def _move_into_place(self, pending: str) -> None:
        """Commit a staged change. Safe to retry at any point, even with non-atomic folder moves."""
        storage = self._storage
        partitions = storage.names(pending, f"{self._partitioning.name}=*")
        if storage.exists(f"{pending}/{_REPLACE}"):
            for partition in partitions:
                if backup_path := storage.set_aside(f"{self._folder}/{partition}"):
                    storage.remove_own(
                        backup_path, self._own_files.get(partition, set())
                    )
            storage.replace(f"{pending}/{_REPLACE}", f"{pending}/{_APPEND}")
        for partition in partitions:
            source = f"{pending}/{partition}"
            target = f"{self._folder}/{partition}"
            if storage.exists(target):
                for file_name in storage.names(source, "part-*"):
                    storage.replace(f"{source}/{file_name}", f"{target}/{file_name}")
            elif storage.has_match(f"{escape_glob(source)}/part-*"):
                storage.move(source, target)
        storage.replace(
            pending, self._receipt(posixpath.basename(pending).rpartition(".")[0])
        )

    def _receipt(self, file_name: str) -> str:
        return f"{self._folder}/_applied/{file_name}"


class SecurityTable:
    """A merge-on-read table with one current row per ``isin``, suited to sparse updates.

    Each change appends its rows as a new version without rewriting existing data. Once the table
    has ``max_versions`` versions, the next change compacts them into one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, max_versions: int = 16
    ):
        partitioning = Partitioning("change", col("version").cast("string"))
        self._table = StoredTable(
            spark, folder, f"{schema}, version bigint", partitioning
        )
        self._columns = StructType.fromDDL(schema).names
        self._max_versions = max_versions

    def recover(self) -> None:
        """Complete any interrupted commit."""
        self._table.recover()

    def has_applied(self, change: str) -> bool:
        """Run recovery, then return whether the change has been committed."""
        return self._table.has_applied(change)

    def read(self, securities: DataFrame | None = None) -> DataFrame:
        """Read the latest row per ``isin``, optionally limited to those in ``securities``."""
        rows = self._table.read()
        n_versions = len(self._table.partitions())
        if securities is not None and n_versions:
            isins_df = broadcast_if_small(securities.select("isin").distinct())
            rows = rows.join(isins_df, "isin", "left_semi")
        return (self._newest(rows) if n_versions > 1 else rows).select(*self._columns)

    def put(self, rows: DataFrame, change: str) -> None:
        """Upsert ``rows`` by ``isin``."""
        if self.has_applied(change):
            return
        versions = self._table.partitions()
        if 0 < len(versions) < self._max_versions:
            self._table.append(self._as_next(rows, versions), change)
        else:
            combined_df = self._table.read().union(self._as_next(rows, versions))
            self.replace(self._newest(combined_df) if versions else rows, change)

    def replace(self, rows: DataFrame, change: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._table.recover()
        versions = self._table.partitions()
        self._table.replace_partitions(
            self._as_next(rows, versions), change, cleared=versions
        )

    def _as_next(self, rows: DataFrame, versions: Sequence[str]) -> DataFrame:
        next_version = lit(max(map(int, versions), default=0) + 1).cast("bigint")
        return rows.select(*self._columns, next_version.alias("version"))

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*rows.columns), "version").alias("row")
        return rows.groupBy("isin").agg(latest_row).select("row.*")


def _change_file_name(change: str) -> str:
    return "change-" + quote(change, safe="")
