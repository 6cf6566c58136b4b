"""Landing zone for incoming bars and announcements of delivery progress."""

import json
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dailybars.schema import DELIVERED_BAR_SCHEMA
from dailybars.sources.storage import Storage, escape_glob
from dailybars.streaming.runner import read_parquet_stream

_EPOCH = datetime(1970, 1, 1)
_MINUTE = timedelta(minutes=1)
END_OF_TIME = (datetime.max - _EPOCH + timedelta(days=366)) // _MINUTE


class BarInbox:
    """A streaming source of Parquet bar files landing in ``folder/bars`` in ``delivered_at`` order.

    A bar is late if it was delivered more than ``grace_minutes`` after its event time.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_minutes: int = 120):
        self.spark = spark
        self.bar_folder = f"{folder}/bars"
        self.grace_minutes = grace_minutes
        self._clock_folder = f"{folder}/clock"
        self._storage = Storage(spark, folder)
        self._storage.make_folder(self.bar_folder)
        self._storage.make_folder(self._clock_folder)

    def bars(self) -> DataFrame:
        """Read all bars as a stream."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        return read_parquet_stream(
            self.spark, self.bar_folder, DELIVERED_BAR_SCHEMA, **options
        )

    def announcements(self) -> DataFrame:
        """Read delivery progress announcements as a stream with an epoch ``minute`` column."""
        return self.spark.readStream.json(
            escape_glob(self._clock_folder), "minute bigint"
        )

    def advance_clock(self, now: datetime) -> None:
        """Announce that all bars delivered before ``now`` have landed, e.g. after market close."""
        self._announce((now - _EPOCH) // _MINUTE)

    def close(self) -> None:
        """Announce the end of the stream, which finalizes all open windows."""
        self._announce(END_OF_TIME)

    def _announce(self, minute: int) -> None:
        path = f"{self._clock_folder}/{uuid.uuid4().hex}.json"
        self._storage.publish_text(path, json.dumps({"minute": minute}))
