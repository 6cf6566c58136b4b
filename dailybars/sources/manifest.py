"""Manifest of the data files in a source folder, including hidden and empty files.

Spark's readers skip empty files and names that start with ``_`` or ``.``. Source folders are
managed externally and each date is marked as processed after one read, so files are listed through
Hadoop to avoid missing any. Like Spark's own file index, a manifest holds one small record per
file on the driver.
"""

import posixpath
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from dailybars.errors import MissingSourceError
from dailybars.scratch import broadcast_if_small, scratch_folder
from dailybars.sources.storage import (
    MARKER_NAME_PATTERN,
    FileInfo,
    Storage,
    escape_glob,
    is_hidden,
    decode_key,
    encode_key,
)

# Marker files, checksums and incomplete uploads.
_NON_DATA_FILE_PATTERN = re.compile(rf"(/(?:{MARKER_NAME_PATTERN})|\._COPYING_)\Z")


@dataclass(frozen=True)
class Manifest:
    """Files in ``folder`` indexed by key, and the minimal ``paths`` Spark needs to read them."""

    spark: SparkSession
    folder: str
    files: dict[str, FileInfo]
    paths: list[str]

    @classmethod
    def by_prefix(
        cls, spark: SparkSession, folder: str, prefixes: Iterable[str]
    ) -> "Manifest":
        """Recursively list the files whose keys start with any of the raw prefixes.

        A missing folder raises an error so a mistyped path is not mistaken for non-trading days.
        """
        storage = Storage(spark, folder)
        if not storage.exists(folder):
            raise MissingSourceError(f"the source folder {folder} does not exist")
        root_prefixes: list[str] = []
        for prefix in sorted(set(prefixes)):
            if not (root_prefixes and prefix.startswith(root_prefixes[-1])):
                root_prefixes.append(prefix)
        prefix_globs = ",".join(
            f"{escape_glob(encode_key(prefix))}*" for prefix in root_prefixes
        )
        pattern = f"{escape_glob(folder.rstrip('/'))}/{{{prefix_globs}}}"
        return cls.of_paths(
            spark, folder, storage.glob(pattern) if root_prefixes else []
        )

    @classmethod
    def of_paths(
        cls, spark: SparkSession, folder: str, full_paths: Iterable[str]
    ) -> "Manifest":
        """List the data files at or under the given paths within ``folder``."""
        storage = Storage(spark, folder)
        prefix_len = len(storage.full_path(folder).rstrip("/")) + 1
        files, paths = {}, []
        for path in full_paths:
            all_files = storage.walk(path)
            data_files = [
                file
                for file in all_files
                if not _NON_DATA_FILE_PATTERN.search(file.path)
            ]
            files |= {decode_key(file.path[prefix_len:]): file for file in data_files}
            can_scan_path = data_files and data_files == [
                f for f in all_files if not is_hidden(f.path[prefix_len:])
            ]
            paths += [path] if can_scan_path else [file.path for file in data_files]
        return cls(spark, folder, files, paths)

    def scan(
        self, reader: DataFrameReader, headers: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return DataFrames of file metadata and file contents. The manifest must not be empty.

        Both have the join key ``file_id``. The metadata also has ``file_key``, ``modified_at``
        and, if ``headers`` is true, ``header_line``. Hidden files are read from a copy in the
        checkpoint directory, because Spark skips them even when given an explicit path.
        """
        storage = Storage(self.spark, self.folder)
        copies = {}
        for path in self.paths:
            if is_hidden(name := posixpath.basename(path)):
                copy_path = f"{scratch_folder(self.spark, 'source')}/copy{name}"
                storage.copy(path, copy_path)
                copies[path] = Storage(self.spark, copy_path).full_path(copy_path)
        patterns = [escape_glob(copies.get(path, path)) for path in self.paths]
        contents_df = reader.option("recursiveFileLookup", True).load(patterns)

        files = self.files.values()
        columns = {
            "file_id": [
                storage.scan_id(copies.get(file.path, file.path)) for file in files
            ],
            "file_key": list(self.files),
            "modified_at": [
                datetime.fromtimestamp(file.modified / 1000, UTC) for file in files
            ],
        }
        if headers:
            first_lines = storage.first_lines([file.path for file in files])
            columns["header_line"] = pa.array(first_lines, pa.string())
        metadata_df = broadcast_if_small(self.spark.createDataFrame(pa.table(columns)))
        return metadata_df, contents_df.withColumn(
            "file_id", col("_metadata.file_path")
        )
