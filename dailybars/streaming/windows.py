"""Windowed streaming jobs whose results are final once the delivery-time watermark passes them."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dailybars.functions.dates import epoch_minute_to_timestamp
from dailybars.operators.daily import summarize_bars
from dailybars.operators.intraday import CANDLE_METRICS
from dailybars.sources.files import read_parquet
from dailybars.sources.storage import Storage
from dailybars.streaming.admission import (
    BATCH_BARS,
    AdmissionController,
    event_minute,
    from_event_time,
)
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.runner import append_to_table, read_parquet_stream

_CANDLE_SCHEMA = (
    "isin string, window_start timestamp_ntz, open_price double, close_price double, "
    "low_price double, high_price double, total_volume bigint, bar_count bigint"
)
_BURST_SCHEMA = (
    "isin string, burst_start timestamp_ntz, burst_end timestamp_ntz, bar_count bigint, "
    "total_volume bigint, low_price double, high_price double"
)
_PRICE_SCHEMA = "isin string, minute bigint, price double"
_ALERT_DETAILS_SCHEMA = "direction string, price double, reference_price double"
_SEARCH_BLOCK = 512
_PRICE_BYTES = 4


@dataclass(frozen=True)
class _WindowJob:
    """Base job over on-time bars. State holds the open windows and about ``batch_bars`` bars."""

    inbox: BarInbox
    folder: str
    batch_bars: int = field(default=BATCH_BARS, kw_only=True)

    def late_bars(self) -> DataFrame:
        """Return the side output of all valid bars excluded from the result."""
        return self._gate.late_bars()

    @cached_property
    def _gate(self) -> AdmissionController:
        return AdmissionController(self.inbox, self.folder, self.batch_bars)


@dataclass(frozen=True)
class LiveCandles(_WindowJob):
    """Builds OHLC candles per security and writes each once, when its window closes."""

    width_minutes: int = 5

    def writers(self) -> list[DataStreamWriter]:
        window = F.window("event_time", f"{self.width_minutes} minutes")
        candles = summarize_bars(self._gate.timely_bars(), ["isin", window]).select(
            "isin",
            from_event_time(col("window.start")).alias("window_start"),
            *CANDLE_METRICS,
        )
        return [self._gate.writer(), append_to_table(candles, self.folder, "candles")]

    def result(self) -> DataFrame:
        return read_parquet(self.inbox.spark, f"{self.folder}/candles", _CANDLE_SCHEMA)


@dataclass(frozen=True)
class TradingBursts(_WindowJob):
    """Sessionizes each security's on-time bars, allowing gaps of up to ``quiet_minutes``."""

    quiet_minutes: int = 30

    def writers(self) -> list[DataStreamWriter]:
        # Add one second so that a gap of exactly quiet_minutes does not end the session.
        session = session_window("event_time", f"{self.quiet_minutes * 60 + 1} seconds")
        bursts = (
            self._gate.timely_bars()
            .groupBy("isin", session)
            .agg(
                from_event_time(F.min("event_time")).alias("burst_start"),
                from_event_time(F.max("event_time")).alias("burst_end"),
                count("*").alias("bar_count"),
                F.sum("traded_volume").alias("total_volume"),
                F.min("min_price").alias("low_price"),
                F.max("max_price").alias("high_price"),
            )
        )
        final_bursts = bursts.drop("session_window")
        return [
            self._gate.writer(),
            append_to_table(final_bursts, self.folder, "bursts"),
        ]

    def result(self) -> DataFrame:
        return read_parquet(self.inbox.spark, f"{self.folder}/bursts", _BURST_SCHEMA)


@dataclass(frozen=True)
class PriceAlerts(_WindowJob):
    """Emits an alert when a price rises or falls by a given factor from the last alert's price.

    Alerts cannot be retracted, so the job uses two queries. The first aggregates on-time bars
    into one final price per minute. The second scans those prices in order and keeps only a
    reference price per security as state. Its arrays hold one value per minute, so their size is
    bounded by the time range.

    Each batch of the first query writes all prices for a security to one file. The second can
    therefore process a backlog a few files at a time, oldest first, and still see prices in order.
    """

    rise: float = 1.05
    fall: float = 0.95

    def writers(self) -> list[DataStreamWriter]:
        bars_by_minute = self._gate.timely_bars().groupBy(
            "isin", F.window("event_time", "1 minute")
        )
        prices = bars_by_minute.agg(F.max("start_price").alias("price")).select(
            "isin", event_minute(col("window.start")).alias("minute"), "price"
        )
        price_writer = append_to_table(
            prices.repartition("isin"), self.folder, "minute_prices"
        )

        spark = self.inbox.spark
        price_folder = f"{self.folder}/minute_prices"
        # Create the sink's metadata log up front so the reader only sees fully committed batches.
        Storage(spark, price_folder).make_folder(f"{price_folder}/_spark_metadata")
        final_prices = read_parquet_stream(
            spark,
            price_folder,
            _PRICE_SCHEMA,
            maxBytesPerTrigger=self.batch_bars * _PRICE_BYTES,
        )
        raw_alerts = final_prices.groupBy("isin").applyInPandasWithState(
            partial(_emit_alerts, rise=self.rise, fall=self.fall),
            outputStructType=f"isin string, minute bigint, {_ALERT_DETAILS_SCHEMA}",
            stateStructType="reference_price double",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        alerts = raw_alerts.withColumn(
            "alert_time", epoch_minute_to_timestamp(col("minute"))
        ).drop("minute")
        return [
            self._gate.writer(),
            price_writer.option("maxRecordsPerFile", 0),
            append_to_table(alerts, self.folder, "alerts"),
        ]

    def result(self) -> DataFrame:
        schema = f"isin string, alert_time timestamp_ntz, {_ALERT_DETAILS_SCHEMA}"
        return read_parquet(self.inbox.spark, f"{self.folder}/alerts", schema)


def _emit_alerts(
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    rise: float,
    fall: float,
) -> Iterator[pd.DataFrame]:
    chunk_arrays = [
        (chunk["minute"].to_numpy(), chunk["price"].to_numpy()) for chunk in chunks
    ]
    minutes, prices = map(np.concatenate, zip(*chunk_arrays))
    order = np.argsort(minutes)
    minutes, prices = minutes[order], prices[order]

    ref_prices = [state.get[0] if state.exists else prices[0]]
    alert_indices = []
    start = 0
    while len(block := prices[start : start + _SEARCH_BLOCK]):
        ref_price = ref_prices[-1]
        crossings = np.flatnonzero(
            (block >= ref_price * rise) | (block <= ref_price * fall)
        )
        start += crossings[0] + 1 if len(crossings) else len(block)
        if len(crossings):
            alert_indices.append(start - 1)
            ref_prices.append(prices[start - 1])
    state.update((float(ref_prices.pop()),))
    if alert_indices:
        direction = np.where(
            prices[alert_indices] >= np.array(ref_prices) * rise, "up", "down"
        )
        details = {
            "direction": direction,
            "price": prices[alert_indices],
            "reference_price": ref_prices,
        }
        yield pd.DataFrame(
            {"isin": key[0], "minute": minutes[alert_indices], **details}
        )
