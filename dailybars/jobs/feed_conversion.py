"""Convert a folder of CSV files to Parquet, with line count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from dailybars.functions.bars import is_valid_bar
from dailybars.operators.frames import union_by_name
from dailybars.schema import BAR_COLUMNS, BAR_SCHEMA
from dailybars.scratch import temporary_table
from dailybars.sources.feed import EMPTY_LINE, Feed
from dailybars.sources.files import read_parquet, save
from dailybars.sources.storage import Storage, staging_path

INVALID_BAR = "unsound_bar"


class ConvertedFeed:
    """The ``bars``, ``quarantine`` and ``files`` tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(self, source_folder: str) -> None:
        """Convert every file in the source folder, parsing each line once.

        All three tables are overwritten together, so loading is idempotent.
        """
        feed = Feed.from_folder(self._spark, source_folder)
        reason = col("reason")
        validated = feed.parsed_lines().withColumn(
            "reason", coalesce("problem", when(~is_valid_bar(), INVALID_BAR))
        )
        rejected_text = when(reason.isNotNull(), col("line_text"))
        parsed = validated.withColumn("line_text", rejected_text).drop("problem")
        with temporary_table(parsed) as lines:
            self._store(feed, feed.below_headers(lines))

    def _store(self, feed: Feed, lines: DataFrame) -> None:
        staging_dir = staging_path(self._folder)
        reason = col("reason")
        valid = lines.filter(reason.isNull()).select("file_key", *BAR_COLUMNS)
        save(
            valid.hint("rebalance", "trade_date"),
            f"{staging_dir}/bars",
            partition_by=["trade_date"],
        )
        rejected = lines.filter(reason != EMPTY_LINE).select(
            "file_key", "line_text", reason
        )
        save(rejected, f"{staging_dir}/quarantine")
        counts = lines.groupBy("file_key").agg(
            count("*").alias("total_lines"),
            count_if(reason == EMPTY_LINE).alias("empty_lines"),
        )
        file_stats = (
            feed.files.select("file_key").join(counts, "file_key", "left").fillna(0)
        )
        save(file_stats, f"{staging_dir}/files")
        Storage(self._spark, self._folder).promote(staging_dir, self._folder)

    def bars(self) -> DataFrame:
        """Return the valid bars with their ``file_key``, partitioned by ``trade_date``."""
        return self._read("bars", BAR_SCHEMA).select("file_key", *BAR_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the raw text and rejection reason of each rejected line."""
        return self._read("quarantine", "line_text string, reason string")

    def balance(self) -> DataFrame:
        """Return per-file reconciliation counts by outcome, computed from the stored tables."""
        is_invalid_bar = col("reason") == INVALID_BAR
        metric_dfs = [
            self._read("files", "total_lines bigint, empty_lines bigint"),
            self.quarantine().select(
                "file_key",
                (~is_invalid_bar).cast("int").alias("bad_lines"),
                is_invalid_bar.cast("int").alias("unsound_bars"),
            ),
            self.bars().select(
                "file_key",
                lit(1).alias("stored_bars"),
                col("traded_volume").alias("stored_volume"),
            ),
        ]
        metrics = union_by_name(metric_dfs)
        sums = [
            zeroifnull(F.sum(name)).alias(name)
            for name in metrics.drop("file_key").columns
        ]
        return metrics.groupBy("file_key").agg(*sums)

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_parquet(
            self._spark, f"{self._folder}/{table}", f"file_key string, {schema}"
        )
