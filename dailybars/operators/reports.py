"""Variants of the daily report with different close definitions, periods and sources."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from dailybars.functions.bars import is_complete
from dailybars.functions.dates import explode_periods
from dailybars.functions.numbers import percent_change
from dailybars.operators import daily
from dailybars.operators.frames import union_by_name
from dailybars.schema import (
    PRICE_COLUMNS,
    REPORT_CHANGE_COLUMN,
    REPORT_COLUMNS,
    REPORT_BASE_MEASURES,
    REQUIRED_COLUMNS,
    SECURITY_DAY_KEYS,
    MeasureNames,
)

BOOK_MINUTE_KEY = ("isin", "security_id", "trade_date", "bar_time")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the most recently delivered complete bar for each order book and minute.

    Ties are broken by highest volume, then prices and mnemonic, so the result is independent of
    row order and merge order. ``removed_bars`` and ``removed_volume`` hold the count and volume
    of the dropped duplicates.
    """
    precedence = struct("delivered_at", "traded_volume", *PRICE_COLUMNS, "mnemonic")
    deduplicated = (
        bars.filter(is_complete())
        .groupBy(*BOOK_MINUTE_KEY)
        .agg(
            F.max(precedence).alias("winner"),
            count("*").alias("all_bars"),
            F.sum("traded_volume").alias("all_volume"),
        )
    )
    return deduplicated.select("*", "winner.*").select(
        *REQUIRED_COLUMNS,
        "security_id",
        "delivered_at",
        (col("all_bars") - 1).alias("removed_bars"),
        (col("all_volume") - col("traded_volume")).alias("removed_volume"),
    )


def build_deduplicated_daily_report(
    bars: DataFrame, cutoff: str | None = None
) -> DataFrame:
    """Build the daily report with resent and corrected bars deduplicated, plus removal totals."""
    removed_columns = ("removed_bars", "removed_volume")
    daily_df = daily.summarize_bars(
        deduplicate_bars(bars),
        SECURITY_DAY_KEYS,
        *(F.sum(name).alias(name) for name in removed_columns),
    )
    report = daily.with_report_measures(daily.with_previous_open(daily_df))
    return daily.from_date(report, cutoff).select(*REPORT_COLUMNS, *removed_columns)


def build_close_to_close_report(bars: DataFrame) -> DataFrame:
    """Report changes from the previous close, using the last bar's *end* price as the close."""
    last_bar = F.max(struct("bar_time", "start_price", "end_price"))
    daily_df = daily.sound_days(bars, last_bar["end_price"].alias("last_price"))
    closes = daily_df.select(
        *SECURITY_DAY_KEYS,
        "open_price",
        col("last_price").alias("close_price"),
        "total_volume",
        lag("trade_date").over(daily.traded_days()).alias("previous_date"),
        lag("last_price").over(daily.traded_days()).alias("previous_close"),
    )
    return closes.withColumns(
        {
            "change_pct": percent_change(col("close_price"), col("previous_close")),
            "overnight_pct": percent_change(col("open_price"), col("previous_close")),
        }
    )


def build_period_report(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate metrics per security and period, with the period-over-period change in the open.

    Periods are rolled up from daily summaries. The aggregation and the lag share a single shuffle
    by security.
    """
    trade_date = col("trade_date").try_cast("date")
    daily_df = (
        daily.sound_days(bars)
        .repartition("isin")
        .select("*", explode_periods(trade_date, *periods))
    )
    period_df = daily_df.groupBy("period_type", "isin", "period_start").agg(
        min_by("open_price", trade_date).alias("open_price"),
        max_by("close_price", trade_date).alias("close_price"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("total_volume").alias("total_volume"),
        count("*").alias("traded_days"),
    )
    period_window = Window.partitionBy("isin", "period_type").orderBy("period_start")
    previous_open = lag("open_price").over(period_window)
    return period_df.withColumn(
        "change_pct", percent_change(col("open_price"), previous_open)
    )


def build_forward_filled_report(
    bars: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each security's close over the calendar days in range since its first trade.

    Each trading day is exploded into the dates up to the next one, which avoids a calendar join.
    """
    trade_date = col("trade_date").try_cast("date")
    validity_ranges = daily.sound_days(bars).withColumns(
        {
            "holds_from": greatest(trade_date, lit(start_date)),
            "holds_to": least(
                date_sub(lead(trade_date).over(daily.traded_days()), 1), lit(end_date)
            ),
        }
    )
    filled = validity_ranges.filter(col("holds_from") <= col("holds_to")).withColumn(
        "calendar_day", explode(sequence("holds_from", "holds_to"))
    )
    stale_days = datediff("calendar_day", trade_date)
    return filled.select(
        "isin",
        col("calendar_day").cast("string").alias("calendar_date"),
        col("trade_date").alias("price_date"),
        "close_price",
        stale_days.alias("stale_days"),
        when(stale_days == 0, col("total_volume")).otherwise(0).alias("total_volume"),
    )


def compute_daily_metrics(bars: DataFrame) -> DataFrame:
    """Return the daily report's rounded prices and volume, without the change column."""
    return daily.daily_report(bars).drop(REPORT_CHANGE_COLUMN)


def get_latest_published(reports: DataFrame) -> DataFrame:
    """Return the most recently published prices and volume for each security and day."""
    latest = F.max(struct("report_key", *REPORT_BASE_MEASURES)).alias("latest")
    return (
        reports.groupBy(*SECURITY_DAY_KEYS)
        .agg(latest)
        .select(*SECURITY_DAY_KEYS, "latest.*")
    )


def build_continuous_history(reports_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Merge daily reports, taking each security and day from the first report that contains it.

    The change is recomputed so that it is continuous across ``origin`` boundaries. It uses rounded
    open prices, since published reports do not store the unrounded ones.
    """
    candidates = union_by_name(
        report.select(
            *SECURITY_DAY_KEYS,
            struct(
                lit(priority), *REPORT_BASE_MEASURES, lit(origin).alias("origin")
            ).alias("offer"),
        )
        for priority, (origin, report) in enumerate(reports_by_origin.items())
    )
    # A security has one row per day and origin, so the aggregation and the lag can share a shuffle.
    deduplicated = (
        candidates.repartition("isin")
        .groupBy(*SECURITY_DAY_KEYS)
        .agg(F.min("offer").alias("best"))
    )
    open_price = col(MeasureNames.opening)
    daily_df = deduplicated.select(*SECURITY_DAY_KEYS, "best.*").withColumn(
        "previous_open", lag(open_price).over(daily.traded_days())
    )
    change = daily.opening_change(open_price, col("previous_open"))
    return daily_df.select(
        *SECURITY_DAY_KEYS,
        *REPORT_BASE_MEASURES,
        change.alias(REPORT_CHANGE_COLUMN),
        "origin",
    )


def find_restatements(reports: DataFrame) -> DataFrame:
    """Return the published rows whose prices or volume differ from the previous run.

    The change column is not compared, because a run republishes its lookback day without it.
    """
    version_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("report_key")
    version = struct("report_key", *REPORT_BASE_MEASURES)
    versions = reports.withColumn("old", lag(version).over(version_window))
    previous = col("old")
    changed_columns = concat_ws(
        ",", *(when(col(name) != previous[name], name) for name in REPORT_BASE_MEASURES)
    )
    return versions.filter(changed_columns != "").select(
        *SECURITY_DAY_KEYS,
        "report_key",
        previous["report_key"].alias("previous_report_key"),
        changed_columns.alias("changed_columns"),
        previous[MeasureNames.closing].alias("old_closing_price"),
        col(MeasureNames.closing).alias("new_closing_price"),
        (col(MeasureNames.volume) - previous[MeasureNames.volume]).alias(
            "volume_difference"
        ),
    )
