"""Admission control upstream of a watermarked query, ensuring that Spark never drops a bar.

By default, Spark silently drops rows older than the watermark and loads an entire backlog into
state before the watermark first advances. To avoid both, a stateless query runs first. It tracks
the delivery clock, routes bars that are late or behind that clock to a side table, and forwards
the rest in bounded-size chunks in event-time order. Each chunk is followed by a watermark marker
holding the minute up to which all bars have been forwarded. Only markers advance the watermark.
"""

import json
import math
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    percentile_approx,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from dailybars.functions.bars import bar_epoch_minute, is_valid_bar
from dailybars.functions.dates import (
    ceil_minute,
    floor_minute,
    epoch_minute_to_timestamp,
)
from dailybars.schema import DELIVERED_BAR_SCHEMA
from dailybars.sources.files import read_parquet, save, with_concurrent_writers
from dailybars.sources.storage import Storage, staging_path
from dailybars.streaming.inbox import END_OF_TIME, BarInbox
from dailybars.streaming.runner import (
    for_each_numbered_batch,
    read_parquet_stream,
    rows_per_task,
)

BATCH_BARS = 10_000_000
_BYTES_PER_BAR = 25
# Spark's initial watermark is 1970, so shift event times by whole days to put year 0 after it.
_SHIFT_MINUTES = 800_000 * 24 * 60
# Upper bound on any time zone's offset ahead of UTC.
_ZONE_MINUTES = 15 * 60
# The file system clock can lag the system clock by one tick.
_CLOCK_SLACK_MS = 10


def event_minute(event_time: Column) -> Column:
    """Convert a shifted ``event_time`` to an epoch minute in exchange local time."""
    return floor(unix_seconds(event_time) / 60) - _SHIFT_MINUTES


def from_event_time(event_time: Column) -> Column:
    """Convert a shifted ``event_time`` to a timezone-naive timestamp in exchange local time."""
    return epoch_minute_to_timestamp(event_minute(event_time))


def _to_event_time(minute: Column) -> Column:
    return timestamp_seconds((minute + _SHIFT_MINUTES) * 60).alias("event_time")


class AdmissionController:
    """Admission control for the job in ``folder``.

    Each chunk and each downstream micro-batch holds about ``batch_bars`` bars. The delivery clock
    advances with announcements and with the delivery times of valid, on-time bars. Delivery times
    in the future do not advance it.
    """

    def __init__(self, inbox: BarInbox, folder: str, batch_bars: int = BATCH_BARS):
        self._inbox = inbox
        self._folder = folder
        self._batch_bars = batch_bars
        self._storage = Storage(inbox.spark, folder)

    def writer(self) -> DataStreamWriter:
        """Build the admission query. Start it before the query that reads ``timely_bars``."""
        # List announcements first so that none is read without the bars that preceded it.
        announcements_df = self._inbox.announcements().toDF("announced")
        valid_df = (
            self._inbox.bars()
            .filter(is_valid_bar())
            .withColumn("minute", bar_epoch_minute())
        )
        rows = announcements_df.unionByName(valid_df, allowMissingColumns=True)
        return for_each_numbered_batch(rows, self._folder, self._admit)

    def timely_bars(self) -> DataFrame:
        """Stream the admitted bars, with each bar's timestamp as a watermarked ``event_time``."""
        self._storage.make_folder(f"{self._folder}/admitted")
        rows = read_parquet_stream(
            self._inbox.spark,
            f"{self._folder}/admitted",
            f"{DELIVERED_BAR_SCHEMA}, minute bigint, mark bigint",
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=self._batch_bars * _BYTES_PER_BAR,
        )
        markers_df = rows.filter("mark IS NOT NULL").select(_to_event_time(col("mark")))
        # Markers advance the watermark and are then filtered out. With a literal false, the
        # optimizer would prune this branch along with its watermark.
        always_false = col("event_time") > _to_event_time(lit(END_OF_TIME))
        watermark_df = markers_df.withWatermark("event_time", "1 minute").filter(
            always_false
        )
        bars = rows.filter("minute IS NOT NULL").select(
            "*", _to_event_time(col("minute"))
        )
        return watermark_df.unionByName(
            bars.drop("minute", "mark"), allowMissingColumns=True
        )

    def late_bars(self) -> DataFrame:
        """Read the valid bars that were rejected as late."""
        late_df = read_parquet(
            self._inbox.spark, f"{self._folder}/late_bars", DELIVERED_BAR_SCHEMA
        )
        return late_df.drop("batch")

    def _admit(self, rows: DataFrame, batch_id: int) -> None:
        """Admit a micro-batch idempotently by persisting its plan before publishing any output."""
        storage = self._storage
        plan_path = self._record(batch_id)
        if not storage.exists(plan_path):
            storage.publish_text(plan_path, json.dumps(self._stage(rows, batch_id)))
        plan = json.loads(storage.read_text(plan_path))
        if storage.exists(late_path := f"{plan['staged']}/part=-1"):
            self._move_files(late_path, f"{self._folder}/late_bars/batch={batch_id}")
        for chunk_id, marker_minute in enumerate(plan["marks"]):
            target = f"{self._folder}/admitted/{batch_id}-{chunk_id}"
            if storage.exists(staged := f"{plan['staged']}/part={chunk_id}"):
                self._move_files(staged, target)
            if not storage.exists(f"{target}/mark.parquet"):
                self._add_mark(target, marker_minute)

    def _stage(self, rows: DataFrame, batch_id: int) -> dict:
        """Stage the batch's chunks; return the staging path, marker minutes and updated clock."""
        grace = self._inbox.grace_minutes
        minute = col("minute")
        delivered = col("delivered_at")
        clock = grace + 2 - _SHIFT_MINUTES
        if batch_id:
            clock = json.loads(self._storage.read_text(self._record(batch_id - 1)))[
                "clock"
            ]
        on_time = (ceil_minute(delivered) - minute <= grace) & (minute >= clock - grace)
        not_in_future = (
            floor_minute(delivered) <= int(time.time()) // 60 + _ZONE_MINUTES
        )
        latest_delivery = F.max(when(on_time & not_in_future, floor_minute(delivered)))
        n_admitted, clock = rows.agg(
            count_if(on_time), greatest(lit(clock), F.max("announced"), latest_delivery)
        ).first()

        splits, n_chunks = [], math.ceil(n_admitted / self._batch_bars)
        if n_chunks > 1:
            probs = [i / n_chunks for i in range(1, n_chunks)]
            quantiles = rows.filter(on_time).agg(
                percentile_approx(minute, probs, 10 * n_chunks)
            )
            splits = sorted(set(quantiles.first()[0]))
        prior_splits = F.filter(
            lit(splits).cast("array<bigint>"), lambda split: split <= minute
        )
        chunk_id = when(on_time, size(prior_splits) if splits else 0).otherwise(-1)
        staged = staging_path(f"{self._folder}/admitted")
        bars = rows.filter(minute.isNotNull()).drop("announced")
        chunked_df = with_concurrent_writers(
            bars.withColumn("part", chunk_id), n_chunks + 1
        )
        # Parquet splits only at row group boundaries, so one task may have to load a whole file.
        write_session = chunked_df.sparkSession
        write_session.conf.set(
            "spark.sql.files.maxRecordsPerFile", rows_per_task(write_session)
        )
        save(chunked_df, staged, partition_by=["part"])
        marker_minutes = [min(split, clock - grace) for split in [*splits, clock]]
        return {"staged": staged, "marks": marker_minutes, "clock": clock}

    def _record(self, batch_id: int) -> str:
        return f"{self._folder}/admissions/{batch_id}.json"

    def _move_files(self, source: str, target: str) -> None:
        for file_name in self._storage.names(source, "part-*"):
            self._storage.touch(f"{source}/{file_name}")
            self._storage.replace(f"{source}/{file_name}", f"{target}/{file_name}")

    def _add_mark(self, chunk_folder: str, minute: int) -> None:
        """Write a watermark marker newer than every bar file, since Spark reads in mtime order."""
        buffer = pa.BufferOutputStream()
        staged = staging_path(f"{self._folder}/admitted")
        pq.write_table(pa.table({"mark": [minute]}), buffer)
        parquet_bytes = buffer.getvalue().to_pybytes()

        def write_and_get_mtime() -> int:
            self._storage.write_bytes(staged, parquet_bytes)
            return self._storage.walk(staged)[0].modified

        baseline_mtime = write_and_get_mtime()
        while write_and_get_mtime() <= baseline_mtime + _CLOCK_SLACK_MS:
            time.sleep(_CLOCK_SLACK_MS / 1000)
        self._storage.move(staged, f"{chunk_folder}/mark.parquet")
