"""Intraday metrics computed from valid bars.

Bars, including duplicates and those from different order books, are partially aggregated by
minute or time slot before the shuffle. A window partitioned by security and day therefore has at
most 1,440 rows per partition, regardless of the number of input bars.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from dailybars.functions.bars import bar_epoch_minute, is_valid_bar, turnover
from dailybars.functions.dates import (
    ceil_minute,
    format_minute_of_day,
    epoch_minute,
    minute_of_day,
    epoch_minute_to_timestamp,
    slot_start_minute,
)
from dailybars.operators.calendars import build_trading_calendar
from dailybars.operators.daily import SUMMARY_PRICES, merge_summaries, summarize_bars
from dailybars.operators.frames import union_by_name
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import materialize

CANDLE_METRICS = (*SUMMARY_PRICES, "total_volume", "bar_count")


def aggregate_by_minute(bars: DataFrame) -> DataFrame:
    """Aggregate valid bars per security and minute; ``price`` is the maximum start price."""
    return (
        bars.filter(is_valid_bar())
        .groupBy(*SECURITY_DAY_KEYS, "bar_time")
        .agg(
            F.max("start_price").alias("price"),
            F.min("start_price").alias("first_price"),
            F.min("min_price").alias("low_price"),
            F.max("max_price").alias("high_price"),
            F.sum("traded_volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
        )
    )


def candles(bars: DataFrame, widths: Sequence[int] = (15, 60)) -> DataFrame:
    """Build OHLCV candles per security for each width in minutes, aligned to midnight.

    Only the smallest width is computed from bars. Larger widths are rolled up from it and must be
    multiples of it.
    """
    base_width, *rollup_widths = sorted(set(widths))
    if any(width % base_width for width in rollup_widths):
        raise ValueError(f"every width must be a multiple of {base_width} minutes")
    slot = slot_start_minute(col("bar_time"), base_width).alias("slot")
    candles_by_width = {
        base_width: summarize_bars(
            bars.filter(is_valid_bar()), [*SECURITY_DAY_KEYS, slot]
        )
    }
    for width in rollup_widths:
        rollup_slot = (col("slot") - col("slot") % width).alias("slot")
        candles_by_width[width] = merge_summaries(
            candles_by_width[base_width], [*SECURITY_DAY_KEYS, rollup_slot]
        )
    window_start = epoch_minute_to_timestamp(
        epoch_minute(col("trade_date"), col("slot"))
    ).alias("window_start")
    return union_by_name(
        df.select(
            lit(width).alias("width_minutes"), "isin", window_start, *CANDLE_METRICS
        )
        for width, df in candles_by_width.items()
    )


def compute_running_metrics(bars: DataFrame) -> DataFrame:
    """Compute the day's running low, high, volume and change from the open per traded minute."""
    day_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("bar_time")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_metrics = aggregate_by_minute(bars).select(
        *SECURITY_DAY_KEYS,
        "bar_time",
        "price",
        F.min("low_price").over(running_window).alias("running_low"),
        F.max("high_price").over(running_window).alias("running_high"),
        F.sum("volume").over(running_window).alias("running_volume"),
        first("first_price").over(running_window).alias("opening"),
    )
    change_pct = (col("price") - col("opening")) / col("opening") * 100
    return running_metrics.withColumn("change_from_open_pct", change_pct).drop(
        "opening"
    )


def compute_daily_vwap(bars: DataFrame) -> DataFrame:
    """Compute turnover and the volume- and time-weighted average prices per security and day.

    TWAP weights each price by the time until the next traded minute. The day's last price has a
    weight of one minute.
    """
    minute = col("minute")
    next_minute = lead(minute).over(
        Window.partitionBy(*SECURITY_DAY_KEYS).orderBy(minute)
    )
    minute_bars = (
        aggregate_by_minute(bars)
        .withColumn("minute", minute_of_day(col("bar_time")))
        .withColumn("held", coalesce(next_minute - minute, lit(1)))
    )
    return minute_bars.groupBy(*SECURITY_DAY_KEYS).agg(
        F.sum("volume").alias("total_volume"),
        F.sum("turnover").alias("turnover"),
        try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
        (F.sum(col("price") * col("held")) / F.sum("held")).alias("twap"),
    )


def compute_volume_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each security's volume distribution by time-of-day slot, across all dates."""
    slot = slot_start_minute(col("bar_time"), slot_minutes).alias("slot")
    grouped_bars = bars.filter(is_valid_bar()).groupBy(*SECURITY_DAY_KEYS, slot)
    slot_volumes = (
        grouped_bars.agg(F.sum("traded_volume").alias("volume"))
        .groupBy("isin", "slot")
        .agg(F.sum("volume").alias("total_volume"), count("*").alias("traded_days"))
    )
    running_window = Window.partitionBy("isin").orderBy("slot")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    security_volume = F.sum("total_volume").over(full_window)
    return slot_volumes.select(
        "isin",
        format_minute_of_day(col("slot")).alias("slot_start"),
        "total_volume",
        "traded_days",
        try_divide("total_volume", security_volume).alias("volume_share"),
        try_divide(F.sum("total_volume").over(running_window), security_volume).alias(
            "cumulative_share"
        ),
    )


def compute_realized_volatility(bars: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Compute the root sum of squared log returns between traded slots, per security and day."""
    slot = slot_start_minute(col("bar_time"), slot_minutes).alias("slot")
    slot_summaries = summarize_bars(
        bars.filter(is_valid_bar()), [*SECURITY_DAY_KEYS, slot]
    )
    previous_close = lag("close_price").over(
        Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("slot")
    )
    log_returns = slot_summaries.withColumn(
        "move", log(col("close_price") / previous_close)
    )
    return log_returns.groupBy(*SECURITY_DAY_KEYS).agg(
        count("move").alias("moves"),
        sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
        F.max(F.abs("move")).alias("largest_move"),
    )


def get_point_in_time_prices(bars: DataFrame, hours: range = range(9, 19)) -> DataFrame:
    """Return each security's latest available price as of the given hours of every trading day.

    A bar becomes available at the later of its event time and delivery time. Snapshots are
    numbered, each price is assigned the range of snapshots for which it is valid, and the range
    is exploded. This implements an as-of join whose cost is proportional to its output size.
    """
    available_minute = greatest(bar_epoch_minute(), ceil_minute(col("delivered_at")))
    quotes = materialize(
        bars.filter(is_valid_bar())
        .groupBy(*SECURITY_DAY_KEYS, ceil(available_minute / 60).alias("known_hour"))
        .agg(
            F.max(struct(bar_epoch_minute().alias("minute"), "start_price")).alias(
                "quote"
            )
        )
    )
    calendar = build_trading_calendar(quotes)

    snapshot_window = Window.partitionBy("isin").orderBy("first_snapshot")
    running_window = snapshot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_snapshot = coalesce(
        lead("first_snapshot").over(snapshot_window), col("day_count") * len(hours)
    )
    validity_ranges = _with_first_snapshot(
        quotes.drop("trade_date"), calendar, hours
    ).select(
        "isin",
        F.max("quote").over(running_window).alias("quote"),
        "first_snapshot",
        end_snapshot.alias("end"),
    )
    snapshots = validity_ranges.filter(col("first_snapshot") < col("end")).withColumn(
        "snapshot", explode(sequence("first_snapshot", col("end") - 1))
    )

    dated_snapshots = snapshots.join(
        calendar, floor(col("snapshot") / len(hours)) == col("day_number")
    )
    snapshot_minute = epoch_minute(
        col("trade_date"), (hours.start + col("snapshot") % len(hours)) * 60
    )
    return dated_snapshots.select(
        "isin",
        epoch_minute_to_timestamp(snapshot_minute).alias("snapshot_time"),
        col("quote.start_price").alias("price"),
        epoch_minute_to_timestamp(col("quote.minute")).alias("price_time"),
        (snapshot_minute - col("quote.minute")).alias("age_minutes"),
    )


def _with_first_snapshot(
    quotes: DataFrame, calendar: DataFrame, hours: range
) -> DataFrame:
    """Add the index of the first snapshot at or after ``known_hour``, dropping rows with none."""
    trading_day = unix_date(col("trade_date").try_cast("date"))
    start_day = coalesce(unix_date(col("day_before").try_cast("date")) + 1, trading_day)
    trading_day_lookup = calendar.withColumn(
        "any_day", explode(sequence(start_day, trading_day))
    )
    # Quotes that become available after a day's last snapshot roll over to the next day.
    effective_day = floor((col("known_hour") + 24 - hours.stop) / 24)
    snapshot_offset = greatest(
        col("known_hour") - trading_day * 24 - hours.start, lit(0)
    )
    return quotes.join(trading_day_lookup, effective_day == col("any_day")).withColumn(
        "first_snapshot", col("day_number") * len(hours) + snapshot_offset
    )
