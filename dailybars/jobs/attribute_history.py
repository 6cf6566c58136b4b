"""SCD Type 2 history of each security's ticker and name, for point-in-time report labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct

from dailybars.functions.bars import is_valid_bar
from dailybars.operators.daily import traded_days
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import cached, broadcast_if_small
from dailybars.sources.table import StoredTable, partition_by_security

_DAY_SCHEMA = (
    "isin string, trade_date string, "
    "last_bar struct<bar_time: string, mnemonic: string, security_desc: string>"
)
_VERSION_SCHEMA = (
    "isin string, version_number int, mnemonic string, security_desc string, "
    "valid_from string, valid_to string, traded_days bigint"
)


class AttributeHistory:
    """Attribute versions in ``folder/versions``. ``num_buckets`` must not change after creation.

    Each day's attributes come from its last valid bar and are stored in ``folder/days``. A version
    covers consecutive traded days with identical attributes. Its ``valid_to`` is exclusive and
    equals the next version's ``valid_from``.
    """

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 8):
        partitioning = partition_by_security(num_buckets)
        self._days = StoredTable(spark, f"{folder}/days", _DAY_SCHEMA, partitioning)
        self._versions = StoredTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, partitioning
        )

    def read(self) -> DataFrame:
        return self._versions.read()

    def merge(self, bars: DataFrame) -> None:
        """Merge bars from any dates and rebuild the versions of the affected securities.

        Merging is idempotent and independent of how the bars are batched or ordered.
        To recover from a failure, retry the merge.
        """
        valid_bars = bars.filter(is_valid_bar() & col("security_desc").isNotNull())
        last_bar = struct("bar_time", "mnemonic", "security_desc")
        self._versions.recover()
        with cached(
            _get_last_bar_per_day(valid_bars.withColumn("last_bar", last_bar))
        ) as days:
            self._days.append(days)
            buckets = self._days.partitions_of(days)
            affected_isins = broadcast_if_small(days.select("isin").distinct())
        rebuilt = _versions(
            self._days.read(buckets).join(affected_isins, "isin", "left_semi")
        )
        unchanged = self._versions.read(buckets).join(
            affected_isins, "isin", "left_anti"
        )
        self._versions.replace_partitions(unchanged.unionByName(rebuilt))


def _get_last_bar_per_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*SECURITY_DAY_KEYS).agg(F.max("last_bar").alias("last_bar"))


def _versions(days: DataFrame) -> DataFrame:
    attributes = struct("mnemonic", "security_desc")
    starts_version = ~attributes.eqNullSafe(lag(attributes).over(traded_days()))
    version_window = Window.partitionBy("isin").orderBy("version_number")
    return (
        _get_last_bar_per_day(days.repartition("isin"))
        .select(*SECURITY_DAY_KEYS, "last_bar.mnemonic", "last_bar.security_desc")
        .withColumn("starts_version", starts_version.cast("int"))
        .withColumn(
            "version_number", F.sum("starts_version").over(traded_days()).cast("int")
        )
        .groupBy("isin", "version_number", "mnemonic", "security_desc")
        .agg(F.min("trade_date").alias("valid_from"), count("*").alias("traded_days"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )
