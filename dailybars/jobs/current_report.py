"""Consolidate overlapping reports from multiple runs into one current row per security and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    size,
    struct,
    when,
)

from dailybars.functions.numbers import is_finite
from dailybars.schema import (
    REPORT_CHANGE_COLUMN,
    REPORT_COLUMNS,
    REPORT_BASE_MEASURES,
    REPORT_SCHEMA,
    SECURITY_DAY_KEYS,
)
from dailybars.sources.table import StoredTable, partition_by_trade_date

_SCHEMA = (
    f"{REPORT_SCHEMA}, report_key string, change_key string, merged_keys array<string>"
)


class CurrentReport:
    """The consolidated reports in ``folder``, partitioned by date.

    Prices and volume come from the latest run. The percent change is the latest finite value,
    because each run re-emits its look-back day without one. Each row tracks the distinct runs
    that reported it, which makes merging idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, _SCHEMA, partition_by_trade_date())

    def read(self) -> DataFrame:
        """Return the current rows with the latest ``report_key`` and the number of ``versions``."""
        versions = size("merged_keys").cast("bigint").alias("versions")
        return self._table.read().select(*REPORT_COLUMNS, "report_key", versions)

    def merge(self, reports: DataFrame) -> None:
        """Upsert report rows from any runs. Each row must include its ``report_key``."""
        has_change = is_finite(col(REPORT_CHANGE_COLUMN))
        incoming = reports.select(
            *SECURITY_DAY_KEYS,
            *REPORT_BASE_MEASURES,
            when(has_change, col(REPORT_CHANGE_COLUMN)).alias(REPORT_CHANGE_COLUMN),
            "report_key",
            when(has_change, col("report_key")).alias("change_key"),
            array("report_key").alias("merged_keys"),
        )
        self._table.merge(incoming, _merge_reports)


def _merge_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    merged = (
        stored.unionByName(incoming)
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.max(struct("report_key", *REPORT_BASE_MEASURES)).alias("figures"),
            F.max(struct("change_key", REPORT_CHANGE_COLUMN)).alias("change"),
            array_distinct(flatten(collect_list("merged_keys"))).alias("merged_keys"),
        )
    )
    return merged.select(*SECURITY_DAY_KEYS, "figures.*", "change.*", "merged_keys")
