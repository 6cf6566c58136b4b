"""The daily report per security, and the daily aggregates that most analytics build on.

Bars are partially aggregated by day before the first shuffle. Windows then run over one row per
trading day, so they are unaffected by skew, even if one security has a third of all bars.
"""

from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct

from dailybars.functions.bars import is_complete, is_valid_bar, turnover
from dailybars.functions.names import column
from dailybars.functions.numbers import (
    clip,
    finite_or_null,
    percent_change,
    round_cents,
)
from dailybars.operators.frames import (
    drop_incomplete_rows,
    join_skewed,
    project_columns,
    require_columns,
)
from dailybars.schema import (
    REPORT_COLUMNS,
    REQUIRED_COLUMNS,
    SECURITY_DAY_KEYS,
    ColumnMapping,
    MeasureNames,
)

RETURN_LIMIT = 0.2
SUMMARY_PRICES = ("open_price", "close_price", "low_price", "high_price")

# Summary columns that must be persisted to merge in more bars incrementally.
_TIMED_PRICE = "struct<bar_time: string, start_price: double>"
SUMMARY_TYPES = {
    "first_bar": _TIMED_PRICE,
    "last_bar": _TIMED_PRICE,
    "low_price": "double",
    "high_price": "double",
    "total_volume": "bigint",
    "bar_count": "bigint",
}
SUMMARY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SUMMARY_TYPES.items())


def traded_days() -> WindowSpec:
    """Return a window partitioned by security and ordered by trade date."""
    return Window.partitionBy("isin").orderBy("trade_date")


def summarize_bars(
    bars: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group of same-day bars into open, close, low, high, volume and turnover.

    Open and close are the first and last ``start_price``. Ties within a minute are broken by
    price, so the result does not depend on arrival order. ``first_bar`` and ``last_bar`` store
    time and price together so that more bars can be merged in later.
    """
    sort_key = struct("bar_time", "start_price")
    summaries = bars.groupBy(*keys).agg(
        F.min(sort_key).alias("first_bar"),
        F.max(sort_key).alias("last_bar"),
        F.min("min_price").alias("low_price"),
        F.max("max_price").alias("high_price"),
        F.sum("traded_volume").alias("total_volume"),
        F.sum(turnover()).alias("turnover"),
        count("*").alias("bar_count"),
        *extra_aggs,
    )
    return _with_open_close(summaries)


def merge_summaries(
    summaries: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial summaries of the same day as if their bars had been aggregated together."""
    merged = summaries.groupBy(*keys).agg(
        F.min("first_bar").alias("first_bar"),
        F.max("last_bar").alias("last_bar"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("bar_count").alias("bar_count"),
        *extra_aggs,
    )
    return _with_open_close(merged)


def _with_open_close(summaries: DataFrame) -> DataFrame:
    return summaries.withColumns(
        {
            "open_price": col("first_bar.start_price"),
            "close_price": col("last_bar.start_price"),
        }
    )


def summarize_complete_bars(bars: DataFrame) -> DataFrame:
    """Aggregate complete bars into one summary per security and day."""
    return summarize_bars(bars.filter(is_complete()), SECURITY_DAY_KEYS)


def sound_days(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid bars into one summary per security and day, including any ``extra_aggs``."""
    return summarize_bars(bars.filter(is_valid_bar()), SECURITY_DAY_KEYS, *extra_aggs)


def with_previous_open(daily_df: DataFrame) -> DataFrame:
    """Add the open price of the security's previous trading day, regardless of any date gap."""
    return daily_df.withColumn("previous_open", lag("open_price").over(traded_days()))


def with_returns(daily_df: DataFrame, limit: float | None = RETURN_LIMIT) -> DataFrame:
    """Add close-to-close ``daily_return``, clipped to ``limit`` to dampen splits and bad prices."""
    daily_return = col("close_price") / lag("close_price").over(traded_days()) - 1
    daily_df = daily_df.withColumn("daily_return", daily_return)
    if limit is None:
        return daily_df
    return daily_df.withColumn("daily_return", clip(col("daily_return"), limit))


def compute_daily_returns(
    bars: DataFrame, limit: float | None = RETURN_LIMIT
) -> DataFrame:
    """Return ``isin``, ``trade_date`` and ``daily_return``, excluding each security's first day."""
    daily_df = with_returns(sound_days(bars), limit)
    return daily_df.filter(col("daily_return").isNotNull()).select(
        *SECURITY_DAY_KEYS, "daily_return"
    )


def opening_change(open_price: Column, previous_open: Column) -> Column:
    """Return the rounded percent change in the open price, or null if it is not finite."""
    return round_cents(finite_or_null(percent_change(open_price, previous_open)))


def with_report_measures(daily_df: DataFrame) -> DataFrame:
    """Add the six rounded report measures to daily summaries that include ``previous_open``."""
    names = MeasureNames()
    return daily_df.withColumns(
        {
            names.opening: round_cents(col("open_price")),
            names.closing: round_cents(col("close_price")),
            names.low: round_cents(col("low_price")),
            names.high: round_cents(col("high_price")),
            names.volume: col("total_volume"),
            names.change: opening_change(col("open_price"), col("previous_open")),
        }
    )


def from_date(daily_df: DataFrame, cutoff: str | None) -> DataFrame:
    """Return the rows dated on or after ``cutoff``, or all rows if it is None."""
    return daily_df if cutoff is None else daily_df.filter(col("trade_date") >= cutoff)


def daily_report(
    bars: DataFrame,
    cutoff: str | None = None,
    *,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    roles: ColumnMapping = ColumnMapping(),
    names: MeasureNames = MeasureNames(),
) -> DataFrame:
    """Compute open, close, low, high, volume and percent change per security and day.

    Bars with a missing value in any of ``columns`` are dropped; duplicates are not removed. Two
    measures differ from what their default names suggest: the close is the *start* price of the
    day's last bar, and the change is *open-to-open*. Days before ``cutoff`` are used to compute
    the change but are excluded from the output. The two key columns keep their input names.
    """
    require_columns(columns, astuple(roles))
    complete_bars = drop_incomplete_rows(project_columns(bars, columns))
    renamed_bars = complete_bars.select(
        *(column(name).alias(role) for role, name in asdict(roles).items())
    )
    daily_df = with_report_measures(
        with_previous_open(summarize_bars(renamed_bars, SECURITY_DAY_KEYS))
    )
    report = from_date(daily_df, cutoff).select(*REPORT_COLUMNS)
    return report.toDF(roles.isin, roles.trade_date, *astuple(names))


def in_report_order(report: DataFrame) -> DataFrame:
    """Sort a report in ascending order by its first two columns, security and date."""
    return report.orderBy(*map(column, report.columns[:2]))


def bars_with_open_close(bars: DataFrame) -> DataFrame:
    """Enrich each complete bar with its day's open and close prices and the previous open.

    The prices are aggregated and joined back; a window would sort a skewed day in a single task.
    """
    daily_prices = with_previous_open(summarize_complete_bars(bars)).select(
        *SECURITY_DAY_KEYS,
        col("open_price").alias("opening_price"),
        col("close_price").alias("closing_price"),
        col("previous_open").alias("previous_opening_price"),
    )
    return join_skewed(
        bars.filter(is_complete()).select(*REQUIRED_COLUMNS),
        daily_prices,
        SECURITY_DAY_KEYS,
    )
