"""Data quality checks for issues in the bars that would silently distort the report."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, zeroifnull

from dailybars.functions.bars import (
    bar_epoch_minute,
    has_values,
    is_complete,
    is_valid_bar,
)
from dailybars.functions.dates import ceil_minute
from dailybars.operators.frames import join_skewed, union_by_name
from dailybars.operators.ranking import compute_exact_medians
from dailybars.schema import BAR_DEDUP_KEYS, PRICE_COLUMNS, SECURITY_DAY_KEYS
from dailybars.scratch import materialize


def dropped_bars(bars: DataFrame) -> DataFrame:
    """Summarize the bars, volume and entire securities the report drops per date, with reasons."""
    is_dropped = ~is_complete()
    metrics = {
        "total_bars": F.count("*"),
        "dropped_bars": count_if(is_dropped),
        "dropped_volume": zeroifnull(F.sum(when(is_dropped, col("traded_volume")))),
        "missing_isin": count_if(~has_values("isin")),
        "missing_mnemonic": count_if(~has_values("mnemonic")),
        "missing_time": count_if(~has_values("bar_time")),
        "missing_price": count_if(~has_values(*PRICE_COLUMNS)),
        "missing_volume": count_if(~has_values("traded_volume")),
    }
    security_days = bars.groupBy(*SECURITY_DAY_KEYS).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    is_fully_dropped = col("isin").isNotNull() & (
        col("dropped_bars") == col("total_bars")
    )
    return security_days.groupBy("trade_date").agg(
        *(F.sum(name).alias(name) for name in metrics),
        count_if(is_fully_dropped).alias("lost_securities")
    )


def find_price_spikes(
    bars: DataFrame, factor: float = 2.0, min_bars: int = 3
) -> DataFrame:
    """Return valid bars whose start price is over ``factor`` times above or below the daily median.

    A spike is only possible when a security's daily max/min price ratio exceeds ``factor``. A
    cheap aggregation prefilters to those days, so the exact median is computed only for them.
    """
    price = col("start_price")
    prices = bars.filter(is_valid_bar()).select(*SECURITY_DAY_KEYS, "bar_time", price)
    has_wide_range = (F.count("*") >= min_bars) & (F.max(price) > factor * F.min(price))
    candidate_days = (
        prices.groupBy(*SECURITY_DAY_KEYS)
        .agg(has_wide_range.alias("is_wide"))
        .filter("is_wide")
    )
    candidate_bars = materialize(
        join_skewed(prices, materialize(candidate_days), SECURITY_DAY_KEYS, "left_semi")
    )

    medians = compute_exact_medians(
        candidate_bars, SECURITY_DAY_KEYS, "start_price"
    ).withColumnsRenamed({"median": "median_price", "value_count": "day_bars"})
    median = col("median_price")
    is_spike = (price > median * factor) | (price < median / factor)
    return join_skewed(candidate_bars, medians, SECURITY_DAY_KEYS).filter(is_spike)


def summarize_delivery_delays(bars: DataFrame, grace_minutes: int = 120) -> DataFrame:
    """Summarize daily delivery latency of valid bars, for tuning watermarks and run schedules.

    Percentiles are exact. They come from a histogram of delays rounded up to whole minutes, so
    each window partition has one row per minute of delay regardless of the number of bars.
    """
    delay, count = col("delay"), col("count")
    histogram = (
        bars.filter(is_valid_bar())
        .withColumn("delay", ceil_minute(col("delivered_at")) - bar_epoch_minute())
        .groupBy("trade_date", delay)
        .count()
    )
    day_window = Window.partitionBy("trade_date")
    cumulative = histogram.withColumn(
        "percent",
        100
        * F.sum(count).over(day_window.orderBy(delay))
        / F.sum(count).over(day_window),
    )
    return cumulative.groupBy("trade_date").agg(
        F.sum(count).alias("bar_count"),
        F.sum(when(delay > grace_minutes, count).otherwise(0)).alias("late_bars"),
        F.min(when(col("percent") >= 50, delay)).alias("median_minutes"),
        F.min(when(col("percent") >= 99, delay)).alias("p99_minutes"),
        F.max(delay).alias("longest_minutes"),
    )


def reconcile_sources(
    archive: DataFrame, feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the security-days in a date range where the two sources' complete bars differ.

    Bars are matched one-to-one on ``BAR_DEDUP_KEYS``, so duplicates count. Unmatched bars are
    attributed to their source.
    """
    in_range = is_complete() & col("trade_date").between(
        start_date.isoformat(), end_date.isoformat()
    )
    signed_bars = union_by_name(
        bars.filter(in_range).select(*BAR_DEDUP_KEYS, lit(sign).alias("sign"))
        for bars, sign in ((archive, 1), (feed, -1))
    )
    surplus = col("surplus")
    net_counts = signed_bars.groupBy(*BAR_DEDUP_KEYS).agg(
        F.sum("sign").alias("surplus")
    )
    return (
        net_counts.filter(surplus != 0)
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(
            F.sum(greatest(surplus, lit(0))).alias("archive_only_bars"),
            F.sum(greatest(-surplus, lit(0))).alias("feed_only_bars"),
            F.sum(surplus * col("traded_volume")).alias("archive_excess_volume"),
        )
    )
