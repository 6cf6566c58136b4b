"""Streaming jobs replayed over the historical dataset, with a restart after each delivery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dailybars.plans.site import Site
from dailybars.plans.timeline import REPORT_CUTOFF
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import scratch_folder
from dailybars.sources.dataset import load_bars
from dailybars.streaming import tables, windows
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.replay import replay_bars, replay_feed
from dailybars.streaming.runner import StreamingJob


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each dated CSV file once on arrival, then aggregate by file, security and day."""
    site = Site(spark, data_dir)
    ingest = tables.FeedIngest(spark, site.source.folder, f"{site.folder}/ingest")
    replay_feed(spark, site.feed_replay(), ingest)
    return (
        ingest.result()
        .groupBy("file_key", *SECURITY_DAY_KEYS)
        .agg(
            count("*").alias("bar_count"),
            F.sum("traded_volume").alias("total_volume"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
        )
    )


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily report incrementally as bars arrive."""
    return _run_replay(
        spark, data_dir, partial(tables.LiveDailyReport, cutoff=REPORT_CUTOFF)
    )


def stream_dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars, keeping the first delivery time of each."""
    return _run_replay(spark, data_dir, tables.DistinctBars)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prices as of the final delivery."""
    return _run_replay(spark, data_dir, tables.PriceBoard)


def stream_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover and active securities per type in 1-hour windows sliding by 15 minutes."""
    return _run_replay(spark, data_dir, tables.MarketActivity)


def stream_intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build finalized five-minute candles from bars that arrive at most two hours late."""
    return _run_replay(spark, data_dir, windows.LiveCandles)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a security moves 5% from its last alert price."""
    return _run_replay(spark, data_dir, windows.PriceAlerts)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize bars into trading bursts separated by more than 30 minutes of inactivity."""
    return _run_replay(spark, data_dir, windows.TradingBursts)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[[BarInbox, str], StreamingJob],
) -> DataFrame:
    folder = scratch_folder(spark, "stream")
    inbox = BarInbox(spark, f"{folder}/inbox")
    job = make_job(inbox, f"{folder}/job")
    replay_bars(load_bars(spark, data_dir), inbox, job)
    return job.result()
