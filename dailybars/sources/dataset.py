"""Loaders for the Parquet tables of the historical exchange dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dailybars.functions.dates import extract_date_prefix
from dailybars.sources.feed import Feed
from dailybars.sources.storage import escape_glob


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name, such as ``bars`` or ``load_ledger``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived minute bars, which are typed but not cleaned."""
    return load_table(spark, data_dir, "bars")


def load_feed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the feed's file metadata and raw line tables."""
    return load_table(spark, data_dir, "feed_files"), load_table(
        spark, data_dir, "feed_lines"
    )


def load_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Load the full feed from its tables without recreating the CSV files."""
    return Feed.from_tables(*load_feed_tables(spark, data_dir))


def load_dated_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars from the feed files whose key has a date prefix."""
    files, lines = load_feed_tables(spark, data_dir)
    return Feed.from_tables(
        files.filter(extract_date_prefix(col("file_key")).isNotNull()), lines
    ).bars()
