"""Technical indicators computed over the days on which each security traded."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from dailybars.operators.daily import sound_days, traded_days
from dailybars.schema import SECURITY_DAY_KEYS

# Treat averages within this relative tolerance as equal, to ignore floating-point error.
_TREND_TOLERANCE = 1e-9

_INDICATOR_SCHEMA = (
    "isin string, trade_date string, ema_12 double, ema_26 double, "
    "macd double, macd_signal double, rsi_14 double"
)


def compute_moving_average_signals(
    bars: DataFrame, short_days: int = 5, long_days: int = 20
) -> DataFrame:
    """Compute short and long moving averages, two-sigma Bollinger Bands and crossover signals."""

    def aggregate_full_window(
        agg_func: Callable[[str], Column], window_days: int
    ) -> Column:
        window = traded_days().rowsBetween(1 - window_days, 0)
        return when(
            col("day_number") >= window_days, agg_func("close_price").over(window)
        )

    short_col = f"mean_{short_days}"
    long_col = f"mean_{long_days}"
    daily_df = sound_days(bars).withColumn(
        "day_number", row_number().over(traded_days())
    )
    averages = daily_df.select(
        *SECURITY_DAY_KEYS,
        "close_price",
        aggregate_full_window(avg, short_days).alias(short_col),
        aggregate_full_window(avg, long_days).alias(long_col),
        aggregate_full_window(stddev_pop, long_days).alias("deviation"),
    )
    trend = (
        when(col(short_col) > col(long_col) * (1 + _TREND_TOLERANCE), "up")
        .when(col(short_col) < col(long_col) * (1 - _TREND_TOLERANCE), "down")
        .when(col(long_col).isNotNull(), "flat")
    )
    signals = averages.withColumns(
        {
            "lower_band": col(long_col) - 2 * col("deviation"),
            "upper_band": col(long_col) + 2 * col("deviation"),
            "trend": trend,
        }
    ).drop("deviation")
    is_crossover = (col("trend") != "flat") & (
        col("trend") != lag("trend").over(traded_days())
    )
    return signals.withColumn("crossed", coalesce(is_crossover, lit(False)))


def find_volume_spikes(
    bars: DataFrame, lookback_days: int = 20, factor: float = 3.0
) -> DataFrame:
    """Return days whose volume exceeds ``factor`` times the median of the prior trading days."""
    lookback_window = traded_days().rowsBetween(-lookback_days, -1)
    daily_df = sound_days(bars).withColumn(
        "recent", collect_list("total_volume").over(lookback_window)
    )
    sorted_volumes = col("ascending")
    median = (
        get(sorted_volumes, (lookback_days - 1) // 2)
        + get(sorted_volumes, lookback_days // 2)
    ) / 2
    volume = col("total_volume")
    baseline = col("usual_volume")
    return (
        daily_df.where(size("recent") == lookback_days)
        .withColumn("ascending", sort_array("recent"))
        .select(*SECURITY_DAY_KEYS, volume, median.alias("usual_volume"))
        .where((baseline > 0) & (volume > factor * baseline))
        .withColumn("volume_ratio", volume / baseline)
    )


def compute_exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute the 12- and 26-day EMAs, MACD with its signal line, and the 14-day RSI.

    EMAs are recursive and have no window function equivalent. Each security's daily closes are
    collected into a single row, and pandas processes all securities in an Arrow batch at once.
    """
    closes = sort_array(collect_list(struct("trade_date", "close_price"))).alias("days")
    return (
        sound_days(bars)
        .groupBy("isin")
        .agg(closes)
        .mapInArrow(_compute_indicator_batches, _INDICATOR_SCHEMA)
    )


def _compute_indicator_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        daily_records = batch["days"].flatten()
        group_ids = batch["days"].value_parent_indices().to_numpy()
        close = pd.Series(daily_records.field("close_price").to_numpy())
        fast_ema = _compute_grouped_ema(close, group_ids, 2 / 13)
        slow_ema = _compute_grouped_ema(close, group_ids, 2 / 27)
        price_change = close.groupby(group_ids).diff()
        avg_gain = _compute_grouped_ema(price_change.clip(lower=0), group_ids, 1 / 14)
        avg_loss = _compute_grouped_ema(
            (-price_change).clip(lower=0), group_ids, 1 / 14
        )
        yield pa.record_batch(
            {
                "isin": batch["isin"].take(group_ids),
                "trade_date": daily_records.field("trade_date"),
                "ema_12": fast_ema,
                "ema_26": slow_ema,
                "macd": fast_ema - slow_ema,
                "macd_signal": _compute_grouped_ema(
                    fast_ema - slow_ema, group_ids, 0.2
                ),
                "rsi_14": 100 * avg_gain / (avg_gain + avg_loss),
            }
        )


def _compute_grouped_ema(
    values: pd.Series, group_ids: np.ndarray, alpha: float
) -> pd.Series:
    return values.groupby(group_ids).ewm(alpha=alpha, adjust=False).mean().droplevel(0)
