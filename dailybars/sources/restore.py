"""Restore captured tables to their source files so that jobs can run on historical data.

Spark writes the file contents. Only the file names are handled on the driver.
"""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, md5, row_number

from dailybars.config import TargetConfig
from dailybars.errors import UnsafeKeyError
from dailybars.schema import REPORT_COLUMNS
from dailybars.scratch import broadcast_if_small
from dailybars.sources.files import stage_files
from dailybars.sources.storage import Storage, escape_glob, staging_path, encode_key


class FeedReplay:
    """Stage captured feed files and deliver them to ``folder`` in delivery order.

    Each file is a single byte stream, so one task writes it, sorting its lines on disk and
    streaming them out. Files are assigned to cores round-robin. Reads are split across tasks.
    """

    def __init__(self, files: DataFrame, lines: DataFrame, folder: str):
        self._folder = folder
        self._storage = Storage(files.sparkSession, folder)
        file_id = row_number().over(Window.orderBy("file_key"))
        files = broadcast_if_small(files.withColumn("slot", file_id))
        file_rows = files.select("delivered_at", "file_key", "slot").collect()
        part_files = self._write(files, lines)
        self._waiting = sorted(
            (ts, part_files[file_id], _key_to_path(key, folder))
            for ts, key, file_id in file_rows
        )
        self._storage.make_folder(folder)

    def delivery_times(self) -> list[datetime]:
        """Return the delivery times of the pending files in ascending order."""
        return [ts for ts, _, _ in self._waiting]

    def deliver(self, until: datetime = datetime.max) -> None:
        """Move pending files with a delivery time at or before ``until`` into the folder."""
        due_files = [file for file in self._waiting if file[0] <= until]
        self._waiting = self._waiting[len(due_files) :]
        for _, part_file, target_path in due_files:
            self._storage.move(part_file, target_path)

    def _write(self, files: DataFrame, lines: DataFrame) -> dict[int, str]:
        header_df = files.select("slot", col("header_line").alias("line_text"))
        body_df = lines.join(files, "file_key").select("slot", "line_text", "line_id")
        sorted_df = (
            header_df.unionByName(body_df, allowMissingColumns=True)
            .repartitionById(files.sparkSession.sparkContext.defaultParallelism, "slot")
            .sortWithinPartitions("slot", col("line_id").asc_nulls_first())
        )
        staged = staging_path(self._folder)
        sorted_df.select("slot", "line_text").write.partitionBy("slot").text(
            staged, lineSep="\n"
        )
        part_files = self._storage.glob(f"{escape_glob(staged)}/slot=*/part-*")
        return {
            int(posixpath.dirname(path).rpartition("=")[2]): path for path in part_files
        }


def restore_reports(reports: DataFrame, target: TargetConfig) -> list[str]:
    """Write one Parquet report per ``report_key`` to the target folder and return the keys."""
    hashed_df = reports.withColumn("slot", md5("report_key"))
    key_hashes = dict(hashed_df.select("report_key", "slot").distinct().collect())
    output_df = hashed_df.select(*REPORT_COLUMNS, "slot").hint("rebalance", "slot")
    staged = stage_files(output_df, target.folder, "parquet", ["slot"])
    storage = Storage(reports.sparkSession, target.folder)
    for key, key_hash in key_hashes.items():
        storage.move(
            f"{staged}/slot={key_hash}", _key_to_path(key, target.folder, visible=True)
        )
    return sorted(key_hashes)


def _key_to_path(key: str, folder: str, visible: bool = False) -> str:
    if "" in key.split("/"):
        raise UnsafeKeyError(f"the key {key!r} has an empty file or folder name")
    return f"{folder}/{encode_key(key, visible)}"
