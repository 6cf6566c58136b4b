"""List, read and write CSV and Parquet files with arbitrary schemas."""

import csv
import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from dailybars.errors import MissingSourceError, UnsupportedFormatError
from dailybars.functions.csv_text import inferred_type, null_if_missing
from dailybars.functions.names import column
from dailybars.operators.frames import empty_frame, union_by_name
from dailybars.session import copy_session, rebind_to_session, unless_configured
from dailybars.sources.manifest import Manifest
from dailybars.sources.storage import Storage, escape_glob, is_hidden, staging_path

FORMATS = ("csv", "parquet")

# RFC 4180 with LF line endings. By default, Spark escapes with backslashes and trims values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_BALANCED_QUOTES_PATTERN = r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z'
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(inity)?\z"
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# Per-file overhead dominates for small partitions, so keep AQE from coalescing them into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
_MAX_OPEN_FILES = 16


def check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise UnsupportedFormatError(f"expected csv or parquet, got {file_format!r}")


def list_files(spark: SparkSession, folder: str, prefixes: Sequence[str]) -> DataFrame:
    """List the files matching each key prefix as ``key_prefix``, ``file_key`` and ``size_bytes``.

    A prefix need not end at a folder boundary and matches at any depth. No file is opened.
    """
    files = Manifest.by_prefix(spark, folder, prefixes).files
    sizes = pa.array([file.size for file in files.values()], pa.int64())
    table = pa.table(
        {"file_key": pa.array(list(files), pa.string()), "size_bytes": sizes}
    )
    key_prefix = explode(lit(sorted(set(prefixes))).cast("array<string>")).alias(
        "key_prefix"
    )
    files_df = spark.createDataFrame(table).select(key_prefix, "*")
    return files_df.filter(col("file_key").startswith(col("key_prefix")))


def read_csv_text(
    spark: SparkSession,
    patterns: Sequence[str],
    names: Sequence[str],
    line_end: str = "\n",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files sharing the header ``names`` as strings, converting null tokens to null.

    ``multiline`` allows line breaks in values but makes the files non-splittable. Duplicates of
    a column name ``a`` (case-insensitive) are renamed to ``a.1``, ``a.2`` and so on.
    """
    unique_names = _deduplicate_column_names(names)
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in unique_names])
    )
    options = {
        "lineSep": line_end,
        "multiLine": multiline,
        "enforceSchema": unique_names != list(names),
    }
    raw_df = reader.options(recursiveFileLookup=True, **CSV_OPTIONS | options).csv(
        list(patterns)
    )
    return raw_df.select(*(null_if_missing(name).alias(name) for name in unique_names))


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    input_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}.{suffix}" for suffix in itertools.count(1))
            name = next(
                c
                for c in candidates
                if c.lower() not in input_names | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return list(unique_names.values())


def read_csv_layouts(
    spark: SparkSession, path: str, multiline: bool = True
) -> list[DataFrame]:
    """Read the non-hidden CSV files at ``path`` as strings, one DataFrame per distinct header."""
    storage = Storage(spark, path)
    prefix_len = len(storage.full_path(path))
    files = [
        file.path
        for file in storage.walk(path)
        if not is_hidden(file.path[prefix_len:])
    ]
    files_by_header: dict[str, list[str]] = {}
    for header, file in zip(storage.first_lines(files), files):
        if header is not None:
            files_by_header.setdefault(header, []).append(escape_glob(file))
    return [
        read_csv_text(
            spark,
            files if len(files_by_header) > 1 else [escape_glob(path)],
            names=next(csv.reader([header])),
            line_end="\r\n" if header.endswith("\r") else "\n",
            multiline=multiline,
        )
        for header, files in sorted(files_by_header.items())
    ]


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    blank_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file, or all files in a folder, into one DataFrame.

    Parquet uses its stored schema. CSV files are unioned by column name, and a column is inferred
    as ``bigint`` or ``double`` if all its values parse as that type. Dates and times remain
    strings, as do all-null columns unless ``blank_types`` specifies their type.
    """
    check_format(file_format)
    if file_format == "parquet":
        return spark.read.parquet(escape_glob(path))
    lines = spark.read.options(**TEXT_OPTIONS).text(escape_glob(path))
    unbalanced_quote_lines = lines.filter(~col("value").rlike(_BALANCED_QUOTES_PATTERN))
    layouts = read_csv_layouts(
        spark, path, multiline=not unbalanced_quote_lines.isEmpty()
    )
    if not layouts:
        raise MissingSourceError(f"there is no CSV file with a header at {path}")
    raw_df = union_by_name(layouts)
    normalized_cols = {
        name: regexp_replace(column(name), _INFINITY_PATTERN, "1e999")
        for name in raw_df.columns
    }
    inferred_types = (
        raw_df.withColumns(normalized_cols)
        .agg(*map(inferred_type, raw_df.columns))
        .first()
    )
    return raw_df.select(
        *(
            column(name).cast(
                (blank_types or {}).get(name, "string") if dtype == "empty" else dtype
            )
            for name, dtype in zip(raw_df.columns, inferred_types)
        )
    )


def with_concurrent_writers(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Rebind ``rows`` to a session that uses concurrent file writers for partitioned writes.

    By default, a task loads all its rows into memory to sort them by partition. Open writers also
    need buffer memory, so their number is capped; at the cap, a task sorts its remaining rows.
    """
    # Use a separate session: changing the limit would fail another thread's in-progress write.
    write_session = copy_session(rows.sparkSession)
    # Add 1 because Spark falls back to sorting when the limit is reached, not when it is exceeded.
    write_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters",
        min(n_partitions, _MAX_OPEN_FILES) + 1,
    )
    return rebind_to_session(rows, write_session)


def save(
    rows: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` without a ``_SUCCESS`` marker. The folder must not already exist."""
    check_format(file_format)
    options = {
        **_NO_SUCCESS_MARKER_OPTIONS,
        **(CSV_OPTIONS if file_format == "csv" else {}),
    }
    with unless_configured(
        rows.sparkSession, _PARALLEL_WRITE_SETTINGS if partition_by else {}
    ):
        rows.write.save(
            folder, file_format, partitionBy=list(partition_by) or None, **options
        )


def stage_files(
    rows: DataFrame,
    target: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Stage ``rows`` in a hidden sibling of ``target``; return its path for ``Storage.promote``."""
    staging_dir = staging_path(target)
    save(rows, staging_dir, file_format, partition_by)
    return staging_dir


def replace_files(
    rows: DataFrame,
    target: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the ``target`` folder, keeping existing data until the staged write succeeds."""
    staging_dir = stage_files(rows, target, file_format, partition_by)
    Storage(rows.sparkSession, target).promote(staging_dir, target)


def write_files(rows: DataFrame, target: str, file_format: str) -> bool:
    """Overwrite ``target`` unless ``rows`` is empty. Return whether anything was written."""
    if rows.isEmpty():
        return False
    replace_files(rows, target, file_format)
    return True


def replace_subfolders(
    rows: DataFrame, target: str, file_format: str, partition_column: str
) -> None:
    """Overwrite ``target`` with one subfolder per partition, named by partition value alone."""
    storage = Storage(rows.sparkSession, target)
    staging_dir = stage_files(rows, target, file_format, [partition_column])
    for name in storage.names(staging_dir, f"{partition_column}=*"):
        storage.move(f"{staging_dir}/{name}", f"{staging_dir}/{name.partition('=')[2]}")
    storage.promote(staging_dir, target)


def read_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema; return an empty DataFrame if it doesn't exist."""
    if not Storage(spark, folder).exists(folder):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(escape_glob(folder))
