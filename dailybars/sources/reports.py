"""Read the reports published by the report job."""

from collections.abc import Sequence
from dataclasses import astuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from dailybars.config import TargetConfig
from dailybars.errors import MissingColumnError
from dailybars.functions.names import column
from dailybars.operators.frames import empty_frame, union_by_name
from dailybars.schema import REPORT_COLUMNS, REPORT_SCHEMA, REPORT_TYPES
from dailybars.sources.files import CSV_OPTIONS, check_format
from dailybars.sources.storage import SUCCESS_MARKER, Storage, escape_glob, encode_key


def list_reports(spark: SparkSession, target: TargetConfig) -> list[str]:
    """List the keys of completed reports, one per run. A report is a folder or a single file."""
    storage = Storage(spark, target.folder)
    timestamp_glob = "/".join("*" for _ in target.stamp_format.split("/"))
    pattern = f"{escape_glob(target.report_prefix)}{timestamp_glob}.{escape_glob(target.report_format)}"
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:])
        for path in storage.glob(f"{escape_glob(target.folder)}/{pattern}")
        if storage.is_file(path) or storage.exists(f"{path}/{SUCCESS_MARKER}")
    )


def read_reports(
    spark: SparkSession, target: TargetConfig, keys: Sequence[str] | None = None
) -> DataFrame:
    """Read the reports with the given keys, or all completed reports by default.

    The result has ``report_key`` and the eight report columns, normalized to their standard
    names. Published columns are matched by standard or configured name, and any remaining ones
    by position. Reports that share a schema are read in a single scan.
    """
    keys = list_reports(spark, target) if keys is None else keys
    if not keys:
        return empty_frame(spark, f"report_key string, {REPORT_SCHEMA}")
    raw_df = _try_single_scan(spark, target, keys)
    if raw_df is None:
        halves = (keys[: len(keys) // 2], keys[len(keys) // 2 :])
        return union_by_name(read_reports(spark, target, half) for half in halves)
    storage = Storage(spark, target.folder)
    file_key = storage.relative_key(target.folder, col("_metadata.file_path"))
    column_specs = zip(
        _resolve_column_order(raw_df.columns, target), REPORT_COLUMNS, REPORT_TYPES
    )
    return raw_df.select(
        regexp_replace(file_key, r"/part-[^/]*\z", "").alias("report_key"),
        *(
            column(source_col).cast(dtype).alias(name)
            for source_col, name, dtype in column_specs
        ),
    )


def _resolve_column_order(
    source_cols: Sequence[str], target: TargetConfig
) -> list[str]:
    if len(source_cols) != len(REPORT_COLUMNS):
        raise MissingColumnError(
            f"a report has eight columns, not {', '.join(source_cols)}"
        )
    aliases = zip(REPORT_COLUMNS, ("ISIN", "Date", *astuple(target.names)))
    matched = [
        next((name for name in names[::-1] if name in source_cols), None)
        for names in aliases
    ]
    unmatched = (name for name in source_cols if name not in matched)
    return [name or next(unmatched) for name in matched]


def _try_single_scan(
    spark: SparkSession, target: TargetConfig, keys: Sequence[str]
) -> DataFrame | None:
    """Read the reports in one scan, or return None if their column names or types differ."""
    check_format(target.report_format)
    paths = [
        escape_glob(f"{target.folder}/{encode_key(key, visible=True)}") for key in keys
    ]
    if target.report_format == "csv":
        storage = Storage(spark, target.folder)
        files_per_report = (
            storage.walk(path) for pattern in paths for path in storage.glob(pattern)
        )
        largest_files = [
            max(files, key=lambda file: file.size).path for files in files_per_report
        ]
        headers_match = len(set(storage.first_lines(largest_files))) == 1
        return spark.read.options(**CSV_OPTIONS).csv(paths) if headers_match else None
    if len(paths) == 1:
        return spark.read.parquet(*paths)
    try:
        merged_df = spark.read.parquet(*paths, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise
    return merged_df if len(merged_df.columns) == len(REPORT_COLUMNS) else None
