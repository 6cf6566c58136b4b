"""Replay historical data through streaming jobs, restarting the queries between deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, to_timestamp_ntz

from dailybars.sources.files import with_concurrent_writers
from dailybars.sources.restore import FeedReplay
from dailybars.sources.storage import Storage, staging_path
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.runner import StreamingJob, catch_up, rows_per_task

_MIN_BARS_PER_FILE = 10_000


def replay_bars(
    bars: DataFrame, inbox: BarInbox, job: StreamingJob, deliveries: int = 3
) -> None:
    """Replay all bars through the job in delivery order, in batches of roughly equal size."""
    staged = staging_path(inbox.bar_folder)
    _write_deliveries(bars, staged, deliveries)
    storage = Storage(inbox.spark, staged)
    writers = job.writers()
    for index in range(deliveries):
        if storage.exists(f"{staged}/delivery={index}"):
            storage.move(
                f"{staged}/delivery={index}", f"{inbox.bar_folder}/delivery-{index}"
            )
        if index == deliveries - 1:
            inbox.close()
        catch_up(inbox.spark, writers)


def replay_feed(
    spark: SparkSession, feed: FeedReplay, job: StreamingJob, deliveries: int = 3
) -> None:
    """Replay all files through the job in delivery order, in batches of similar file counts."""
    delivery_times = feed.delivery_times()
    writers = job.writers()
    for index in range(1, deliveries + 1):
        due_times = delivery_times[: len(delivery_times) * index // deliveries]
        if due_times:
            feed.deliver(until=due_times[-1])
        catch_up(spark, writers)


def _write_deliveries(bars: DataFrame, folder: str, deliveries: int) -> None:
    probs = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = percentile_approx("delivered_at", probs, 100).cast("array<string>")
    n_bars, bounds = bars.agg(count("*"), quantiles).first()
    is_after = (
        col("delivered_at") > to_timestamp_ntz(lit(ts)) for ts in (bounds or [])[:-1]
    )
    batched_df = bars.withColumn(
        "delivery", sum((flag.cast("int") for flag in is_after), lit(0))
    )
    # Aim for one file per core in each delivery, with no file too large for a single task.
    rows_per_core = n_bars // (
        deliveries * bars.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(
        max(rows_per_core, _MIN_BARS_PER_FILE), rows_per_task(bars.sparkSession)
    )
    writer = with_concurrent_writers(batched_df, deliveries).write.partitionBy(
        "delivery"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
