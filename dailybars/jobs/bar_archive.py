"""Deduplication, validation and export of the bar archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from dailybars.functions.bars import first_failed_rule, is_complete
from dailybars.functions.dates import date_partition_value
from dailybars.functions.numbers import finite_or_null
from dailybars.operators.frames import empty_frame
from dailybars.operators.reports import deduplicate_bars
from dailybars.schema import (
    BAR_FIELDS,
    BAR_SCHEMA,
    DELIVERED_BAR_SCHEMA,
    REQUIRED_COLUMNS,
    build_ddl,
)
from dailybars.sources import files
from dailybars.sources.storage import Storage, escape_glob
from dailybars.sources.table import StoredTable, partition_by_trade_date

_ARCHIVE_COLUMNS = (*REQUIRED_COLUMNS, "security_id", "delivered_at")


class BarArchive:
    """The latest bar per order book and minute, stored in ``folder`` and partitioned by date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(
            spark, folder, build_ddl(_ARCHIVE_COLUMNS), partition_by_trade_date()
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, bars: DataFrame) -> None:
        """Upsert ``bars``, keeping the latest versions and rewriting only the affected partitions.

        Merging is idempotent and order-independent.
        """
        incoming = bars.filter(is_complete()).select(*_ARCHIVE_COLUMNS)
        self._table.merge(
            incoming, lambda old, new: deduplicate_bars(old.unionByName(new))
        )


class ValidatedBars:
    """Bars split into ``clean`` and ``quarantine`` tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def load(self, bars: DataFrame) -> None:
        """Overwrite both tables in a single pass, so their union always equals the input."""
        validated = bars.withColumn("reason", first_failed_rule()).withColumn(
            "verdict", when(col("reason").isNull(), "clean").otherwise("quarantine")
        )
        unsorted = files.with_concurrent_writers(validated, n_partitions=2)
        files.replace_subfolders(unsorted, self._folder, "parquet", "verdict")

    def clean(self) -> DataFrame:
        return files.read_parquet(
            self._spark, f"{self._folder}/clean", DELIVERED_BAR_SCHEMA
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected bars, each with its first failed rule as ``reason``."""
        schema = f"{DELIVERED_BAR_SCHEMA}, reason string"
        return files.read_parquet(self._spark, f"{self._folder}/quarantine", schema)


def export_bars(bars: DataFrame, folder: str, file_format: str = "csv") -> bool:
    """Overwrite ``folder`` with the bars, partitioned by date, using the exchange's column names.

    Bars without a valid date go to ``undated``. NaN and infinite prices are written as null.
    Return False without writing anything if the input is empty.
    """
    if bars.isEmpty():
        return False
    columns = [
        (finite_or_null(col(name)) if data_type == "double" else col(name)).alias(
            csv_name
        )
        for name, csv_name, data_type in BAR_FIELDS
    ]
    export_df = bars.select(
        *columns, date_partition_value(col("trade_date")).alias("folder")
    )
    files.replace_subfolders(
        export_df.hint("rebalance", "folder"), folder, file_format, "folder"
    )
    return True


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export as typed bars, with each row's date partition in the ``folder`` column."""
    if not Storage(spark, folder).exists(folder):
        return empty_frame(spark, f"folder string, {BAR_SCHEMA}")
    raw_df = files.read_csv_text(
        spark, [escape_glob(folder)], [f.csv_name for f in BAR_FIELDS]
    )
    file_key = substring_index("_metadata.file_path", "/", -2)
    return raw_df.select(
        substring_index(file_key, "/", 1).alias("folder"),
        *(
            col(csv_name).cast(data_type).alias(name)
            for name, csv_name, data_type in BAR_FIELDS
        ),
    )
