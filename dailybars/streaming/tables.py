"""Streaming jobs that incrementally update a stored table and accept arbitrarily late bars."""

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    lead,
    row_number,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from dailybars.functions.bars import (
    bar_epoch_minute,
    is_complete,
    is_valid_bar,
    turnover,
)
from dailybars.functions.dates import extract_date_prefix, epoch_minute_to_timestamp
from dailybars.jobs.report_table import ReportTable
from dailybars.operators.daily import sound_days
from dailybars.operators.frames import join_skewed
from dailybars.schema import (
    BAR_DEDUP_KEYS,
    BAR_SCHEMA,
    REQUIRED_COLUMNS,
    SECURITY_DAY_KEYS,
    build_ddl,
)
from dailybars.scratch import cached, broadcast_if_small
from dailybars.sources.feed import Feed
from dailybars.sources.manifest import Manifest
from dailybars.sources.storage import Storage, escape_glob, is_hidden
from dailybars.sources.table import (
    SecurityTable,
    StoredTable,
    partition_by_day,
    partition_by_trade_date,
)
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.runner import for_each_batch, rows_per_task, shuffles_for

_DATE_PREFIX_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]*"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FeedIngest:
    """Ingests the complete bars of each dated CSV file exactly once, partitioned by file date.

    Spark's file source skips hidden files, whose name or folder starts with ``_`` or ``.``. A
    second query polls for those on every trigger and loads each in a separate commit.
    """

    def __init__(self, spark: SparkSession, source_folder: str, folder: str):
        self._spark = spark
        self._source = Storage(spark, source_folder)
        self._source_folder = self._source.full_path(source_folder)
        self._dated_paths = f"{escape_glob(self._source_folder)}/{_DATE_PREFIX_GLOB}"
        self._one_writer = threading.Lock()
        self._folder = folder
        self._file_date = extract_date_prefix(col("file_key"))
        schema = f"file_key string, {BAR_SCHEMA}"
        self._table = StoredTable(
            spark, f"{folder}/bars", schema, partition_by_day(self._file_date)
        )

    def writers(self) -> list[DataStreamWriter]:
        # By default Spark ignores files more than a week older than the newest it has seen.
        reader = self._spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        new_files = reader.load(self._dated_paths, "binaryFile", _FILE_SCHEMA).select(
            "path"
        )
        rate_stream = self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        hidden_file_writer = rate_stream.writeStream.foreachBatch(
            lambda *_: self._load_hidden()
        )
        return [
            for_each_batch(new_files, self._folder, self._load_arrivals),
            hidden_file_writer.option(
                "checkpointLocation", f"{self._folder}/progress/sweeps"
            ),
        ]

    def result(self) -> DataFrame:
        return self._table.read()

    def _load_arrivals(self, new_files: DataFrame, batch_id: str) -> None:
        paths = [path for (path,) in new_files.collect() if not self._is_hidden(path)]
        self._load(paths, batch_id)

    def _load_hidden(self) -> None:
        dated_paths = self._source.glob(self._dated_paths)
        for key, file in Manifest.of_paths(
            self._spark, self._source_folder, dated_paths
        ).files.items():
            if self._is_hidden(file.path):
                self._load(
                    [file.path], f"file-{hashlib.sha256(key.encode()).hexdigest()}"
                )

    def _is_hidden(self, path: str) -> bool:
        return is_hidden(path.removeprefix(self._source_folder))

    def _load(self, paths: list[str], commit_id: str) -> None:
        with self._one_writer:
            if not self._table.has_applied(commit_id):
                manifest = Manifest.of_paths(self._spark, self._source_folder, paths)
                bars = Feed.from_manifest(manifest).bars()
                self._table.append(
                    bars.filter(is_complete() & self._file_date.isNotNull()), commit_id
                )


class LiveDailyReport:
    """Incrementally updates the daily report after every micro-batch."""

    def __init__(self, inbox: BarInbox, folder: str, cutoff: str | None = None):
        self._inbox = inbox
        self._folder = folder
        self._table = ReportTable(inbox.spark, f"{folder}/report", cutoff)

    def writers(self) -> list[DataStreamWriter]:
        return [for_each_batch(self._inbox.bars(), self._folder, self._table.add_bars)]

    def result(self) -> DataFrame:
        return self._table.report()


class DistinctBars:
    """Deduplicates complete bars, checking each batch only against stored bars in its time range."""

    def __init__(self, inbox: BarInbox, folder: str):
        self._inbox = inbox
        self._folder = folder
        schema = f"{build_ddl(BAR_DEDUP_KEYS)}, first_delivered_at timestamp_ntz"
        self._table = StoredTable(
            inbox.spark, f"{folder}/bars", schema, partition_by_trade_date()
        )

    def writers(self) -> list[DataStreamWriter]:
        bars = (
            self._inbox.bars()
            .filter(is_complete())
            .select(*BAR_DEDUP_KEYS, "delivered_at")
        )
        return [for_each_batch(bars, self._folder, self._pass_on)]

    def result(self) -> DataFrame:
        return self._table.read()

    def _pass_on(self, bars: DataFrame, batch_id: str) -> None:
        if self._table.has_applied(batch_id):
            return
        first_delivered_at = F.min("delivered_at").alias("first_delivered_at")
        with cached(bars.groupBy(*BAR_DEDUP_KEYS).agg(first_delivered_at)) as deduped:
            existing_keys = self._table.read_near(
                deduped, "trade_date", "bar_time"
            ).select(*BAR_DEDUP_KEYS)
            # A few late bars can span far more stored rows than the batch contains.
            with shuffles_for(bars.sparkSession, existing_keys.count()):
                self._table.append(
                    join_skewed(deduped, existing_keys, BAR_DEDUP_KEYS, "left_anti"),
                    batch_id,
                )


class PriceBoard:
    """Tracks each security's latest price, volume for that day and previous close.

    The table stores the last bar of each security's two most recent trading days. Late bars for
    older days cannot affect the result, so the table does not grow over time.
    """

    _QUOTE = "struct<trade_date: string, bar_time: string, start_price: double, volume: bigint>"

    def __init__(self, inbox: BarInbox, folder: str):
        self._inbox = inbox
        self._folder = folder
        schema = f"isin string, latest {self._QUOTE}, previous {self._QUOTE}"
        self._table = SecurityTable(inbox.spark, f"{folder}/board", schema)

    def writers(self) -> list[DataStreamWriter]:
        bars = self._inbox.bars().select(*REQUIRED_COLUMNS)
        return [for_each_batch(bars, self._folder, self._update)]

    def result(self) -> DataFrame:
        return self._table.read().select(
            "isin",
            "latest.trade_date",
            "latest.bar_time",
            col("latest.start_price").alias("last_price"),
            col("latest.volume").alias("day_volume"),
            col("previous.start_price").alias("previous_close"),
        )

    def _update(self, bars: DataFrame, batch_id: str) -> None:
        if self._table.has_applied(batch_id):
            return
        volume = col("total_volume").alias("volume")
        with cached(
            sound_days(bars).select(*SECURITY_DAY_KEYS, "last_bar.*", volume)
        ) as new_quotes:
            self._table.put(
                self._two_latest_days(self._table.read(new_quotes), new_quotes),
                batch_id,
            )

    @staticmethod
    def _two_latest_days(board: DataFrame, new_quotes: DataFrame) -> DataFrame:
        stored_quotes = board.select(
            "isin", inline(array_compact(array("latest", "previous")))
        )
        last_bar = F.max(struct("trade_date", "bar_time", "start_price"))
        # A union uses its left side's session. Put the batch first, as its session is sized for it.
        quotes = (
            new_quotes.unionByName(stored_quotes)
            .repartition("isin")
            .groupBy(*SECURITY_DAY_KEYS)
            .agg(last_bar.withField("volume", F.sum("volume")).alias("latest"))
        )
        newest_first = Window.partitionBy("isin").orderBy(desc("trade_date"))
        return (
            quotes.withColumn("previous", lead("latest").over(newest_first))
            .withColumn("age", row_number().over(newest_first))
            .filter(col("age") == 1)
        )


class MarketActivity:
    """Computes EUR turnover and the exact count of active securities per type in sliding windows.

    Each batch is pre-aggregated to one row per security and step (the slide interval). Affected
    windows are recomputed from those rows, so no set of ISINs has to be collected in one place.
    """

    def __init__(
        self,
        inbox: BarInbox,
        folder: str,
        step_minutes: int = 15,
        steps_per_window: int = 4,
    ):
        self._inbox = inbox
        self._folder = folder
        self._step_minutes = step_minutes
        self._offsets = [step * step_minutes for step in range(steps_per_window)]
        self._steps = StoredTable(
            inbox.spark,
            f"{folder}/steps",
            "step bigint, security_type string, isin string, bar_count bigint, turnover double",
            partition_by_day(
                epoch_minute_to_timestamp(col("step")).cast("date").cast("string")
            ),
        )
        self._windows = StoredTable(
            inbox.spark,
            f"{folder}/windows",
            "window_start timestamp_ntz, security_type string, bar_count bigint, "
            "turnover_eur double, securities bigint",
            partition_by_day(col("window_start").cast("date").cast("string")),
        )

    def writers(self) -> list[DataStreamWriter]:
        euro_bars = self._inbox.bars().filter(
            is_valid_bar() & (col("currency") == "EUR")
        )
        step = floor(bar_epoch_minute() / self._step_minutes) * self._step_minutes
        bucketed_bars = euro_bars.select(
            step.alias("step"), "security_type", "isin", turnover().alias("turnover")
        )
        return [for_each_batch(bucketed_bars, self._folder, self._update)]

    def result(self) -> DataFrame:
        return self._windows.read()

    def _update(self, bars: DataFrame, batch_id: str) -> None:
        if self._windows.has_applied(batch_id):
            return
        step_totals = bars.groupBy("step", "security_type", "isin").agg(
            count("*").alias("bar_count"), F.sum("turnover").alias("turnover")
        )
        with cached(step_totals):
            self._steps.append(step_totals, batch_id)
            affected_windows = self._in_windows(step_totals.select("step").distinct())
            window_starts = broadcast_if_small(
                affected_windows.select("start").distinct()
            )
            steps = self._steps_near(window_starts)
            n_rows = steps.count() * len(self._offsets)
            with shuffles_for(bars.sparkSession, n_rows) as n_tasks:
                if n_rows > rows_per_task(bars.sparkSession):
                    # Partition by ISIN so each task can count its securities locally, without
                    # shuffling each step once per window. The time range bounds the steps per ISIN.
                    steps = steps.repartition(n_tasks, "isin")
                windows = self._count_windows(window_starts, steps)
                self._windows.upsert(
                    windows, ["window_start", "security_type"], batch_id
                )

    def _steps_near(self, window_starts: DataFrame) -> DataFrame:
        """Read the stored steps covered by the given windows. May also return other steps."""
        covered_step = explode(
            array(*(col("start") + offset for offset in self._offsets))
        )
        return self._steps.read_near(
            window_starts.select(covered_step.alias("step")), "step"
        )

    def _count_windows(self, window_starts: DataFrame, steps: DataFrame) -> DataFrame:
        """Aggregate steps into metrics per security type for the given windows."""
        return (
            self._in_windows(steps)
            .join(window_starts, "start")
            .groupBy("start", "security_type")
            .agg(
                F.sum("bar_count").alias("bar_count"),
                F.sum("turnover").alias("turnover_eur"),
                count_distinct("isin").alias("securities"),
            )
            .withColumn("window_start", epoch_minute_to_timestamp(col("start")))
        )

    def _in_windows(self, steps: DataFrame) -> DataFrame:
        window_starts = array(*(col("step") - offset for offset in self._offsets))
        return steps.withColumn("start", explode(window_starts))
