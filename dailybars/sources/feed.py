"""Reader for the exchange's CSV feed, where columns and column order vary between files.

All files are scanned as splittable text. Each line is joined to the column positions from its
file's header, so the query plan is independent of the number of files and layouts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    row_number,
    size,
    spark_partition_id,
    when,
)

from dailybars.functions import csv_text
from dailybars.functions.bars import any_of
from dailybars.functions.names import column
from dailybars.operators.frames import with_columns_evaluated_once, empty_frame
from dailybars.schema import BAR_FIELDS, BAR_SCHEMA, Field
from dailybars.scratch import broadcast_if_small
from dailybars.sources.files import check_format
from dailybars.sources.manifest import Manifest

EMPTY_LINE = "empty_line"
_FILES_SCHEMA = "file_key string, header_line string, delivered_at timestamp_ntz"
_LINES_SCHEMA = "file_key string, line_text string"


@dataclass(frozen=True)
class Feed:
    """CSV file metadata and raw lines.

    ``files`` has one row per file with ``file_id``, ``file_key``, ``header_line`` and
    ``delivered_at``. ``lines`` has ``file_id`` and ``line_text``, and includes the header lines
    if ``has_headers`` is true.
    """

    files: DataFrame
    lines: DataFrame
    has_headers: bool

    @classmethod
    def from_tables(cls, files: DataFrame, lines: DataFrame) -> "Feed":
        """Build a feed from captured tables. Lines with an unknown ``file_key`` are ignored."""
        files = broadcast_if_small(files.withColumn("file_id", col("file_key")))
        lines = lines.select(col("file_key").alias("file_id"), "line_text")
        return cls(files, lines, has_headers=False)

    @classmethod
    def from_manifest(cls, manifest: Manifest) -> "Feed":
        """Build a feed from a manifest, skipping files that have no header line.

        ``delivered_at`` is the file's modification time in the session time zone.
        """
        spark = manifest.spark
        if not manifest.files:
            return cls.from_tables(
                empty_frame(spark, _FILES_SCHEMA), empty_frame(spark, _LINES_SCHEMA)
            )
        files, raw_df = manifest.scan(
            spark.read.format("text").option("lineSep", "\n"), headers=True
        )
        files = files.withColumn(
            "delivered_at", col("modified_at").cast("timestamp_ntz")
        )
        lines = raw_df.select("file_id", col("value").alias("line_text"))
        return cls(
            files.dropna(subset="header_line").drop("modified_at"),
            lines,
            has_headers=True,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, prefixes: Iterable[str] = ("",)
    ) -> "Feed":
        """Build a feed from the files matching any key prefix. No other file is opened."""
        return cls.from_manifest(Manifest.by_prefix(spark, folder, prefixes))

    def narrowed_to(self, files: DataFrame) -> "Feed":
        """Restrict the feed to a subset of its files. Lines from other files are not parsed."""
        return replace(self, files=broadcast_if_small(files))

    def layouts(self) -> DataFrame:
        """Return the files with their ``column_names`` and a ``crlf`` flag for CRLF headers."""
        header = col("header_line")
        files = self.files.withColumns(
            {
                "crlf": header.endswith("\r"),
                "header_line": _strip_carriage_return(header),
            }
        )
        return files.withColumn("column_names", csv_text.parse_header(header))

    def split_lines(self, layouts: DataFrame) -> DataFrame:
        """Join each line to its file's layout and add the ``cells`` and ``is_header`` columns."""
        line_text = col("line_text")
        lines = self.lines.join(layouts, "file_id").withColumn(
            "line_text",
            when(col("crlf"), _strip_carriage_return(line_text)).otherwise(line_text),
        )
        lines = lines.withColumn("is_header", line_text == col("header_line"))
        return with_columns_evaluated_once(
            lines, {"cells": csv_text.split_cells(line_text)}
        )

    def parsed_lines(self, fields: Sequence[Field] = BAR_FIELDS) -> DataFrame:
        """Parse each line into typed ``fields``, with any rejection reason in ``problem``.

        A value is null if the file lacks the column, the line has too few fields, or the cell is
        a null token. The rejection reasons are ``empty_line``, ``repeated_header``,
        ``bad_quoting``, ``too_many_fields`` and ``bad_number``.
        """
        positions = [
            array_position("column_names", field.csv_name) - 1 for field in fields
        ]
        layouts = self.layouts().withColumns(
            {
                "width": size("column_names"),
                "indexes": array(*positions).cast("array<int>"),
            }
        )
        cells, indexes = col("cells"), col("indexes")
        raw_cols = {field: f"_cell_{i}" for i, field in enumerate(fields)}
        raw_df = self.split_lines(layouts).withColumns(
            {
                name: csv_text.cell_at(cells, indexes[i])
                for i, name in enumerate(raw_cols.values())
            }
        )
        typed_cols = {
            field.name: csv_text.parse_cell(raw_cols[field], field.data_type)
            for field in fields
        }
        lines = with_columns_evaluated_once(raw_df, typed_cols)
        has_bad_number = any_of(
            isnull(column(field.name))
            & isnotnull(csv_text.null_if_missing(raw_cols[field]))
            for field in fields
            if field.data_type != "string"
        )
        rejection_reason = (
            when(col("line_text") == "", EMPTY_LINE)
            .when(col("is_header"), "repeated_header")
            .when(~csv_text.has_valid_quoting(cells), "bad_quoting")
            .when(csv_text.cell_count(cells) > col("width"), "too_many_fields")
            .when(has_bad_number, "bad_number")
        )
        return lines.select(
            "file_key",
            *(column(field.name) for field in fields),
            "delivered_at",
            "line_text",
            "is_header",
            rejection_reason.alias("problem"),
        )

    def below_headers(self, lines: DataFrame) -> DataFrame:
        """Drop one header row per file from split or parsed lines, keeping repeated headers."""
        if not self.has_headers:
            return lines
        # Count headers per scan partition to avoid skew when a file is mostly repeated headers.
        headers = lines.filter("is_header").withColumn("task", spark_partition_id())
        is_first_partition = (
            row_number().over(Window.partitionBy("file_key").orderBy("task")) == 1
        )
        repeated_headers = (
            headers.groupBy(*headers.columns)
            .count()
            .withColumn(
                "repeats", (col("count") - is_first_partition.cast("int")).cast("int")
            )
            .withColumn("repeat", explode(array_repeat(lit(0), "repeats")))
        )
        return lines.filter(~col("is_header")).union(
            repeated_headers.select(*lines.columns)
        )

    def bars(self, fields: Sequence[Field] = BAR_FIELDS) -> DataFrame:
        """Return one typed row per parseable line, including duplicate and incomplete bars."""
        valid_lines = self.parsed_lines(fields).filter(col("problem").isNull())
        return valid_lines.drop("line_text", "is_header", "problem")


def extract_dates(
    spark: SparkSession, folder: str, dates: Iterable[str], file_format: str = "csv"
) -> DataFrame:
    """Read bars, with their ``file_key``, from all files whose key starts with one of ``dates``."""
    check_format(file_format)
    if file_format == "csv":
        return Feed.from_folder(spark, folder, dates).bars().drop("delivered_at")
    manifest = Manifest.by_prefix(spark, folder, dates)
    if not manifest.files:
        return empty_frame(spark, f"file_key string, {BAR_SCHEMA}")
    schema = ", ".join(f"{field.csv_name} {field.data_type}" for field in BAR_FIELDS)
    files, raw_df = manifest.scan(spark.read.format("parquet").schema(schema))
    return raw_df.join(files, "file_id").select(
        "file_key", *(col(field.csv_name).alias(field.name) for field in BAR_FIELDS)
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
