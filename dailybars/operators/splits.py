"""Infer stock splits from prices, read them from vendor notices, and reconcile the two."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    log10,
    max_by,
    product,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from dailybars.functions.dates import is_valid_date
from dailybars.operators.daily import sound_days, traded_days
from dailybars.schema import SECURITY_DAY_KEYS


def is_price_jump(price_ratio: Column) -> Column:
    """Return whether a price ratio falls outside the normal daily range of 0.8 to 1.25."""
    return (price_ratio < 0.8) | (price_ratio > 1.25)


def split_adjusted_closes(
    bars: DataFrame, tolerance: float = 0.1, min_level_days: int = 3
) -> DataFrame:
    """Return split-adjusted daily closes, with ``split_ratio`` set on each split's first day.

    Splits are inferred from prices alone. Price jumps segment a security's closes into levels, and
    short-lived levels are treated as outliers. Outliers are excluded before detection: first
    one-day spikes that revert, then the rest, shortest first. A remaining jump is a split if it is
    within ``tolerance`` of a simple ratio of new shares to old.
    """
    closes = sound_days(bars).select(*SECURITY_DAY_KEYS, "close_price")
    close = col("close_price")
    price_reverts = ~is_price_jump(
        lag(close).over(traded_days()) / lead(close).over(traded_days())
    )
    clean_closes = _drop_price_outliers(
        _with_price_levels(closes), (col("level_days") == 1) & price_reverts
    )
    for max_outlier_days in range(1, min_level_days):
        # The first level may look short only because it began before the available history.
        is_first_level = col("level_start") == F.min("trade_date").over(traded_days())
        is_short_level = col("level_days") <= when(is_first_level, 1).otherwise(
            max_outlier_days
        )
        clean_closes = _drop_price_outliers(
            _with_price_levels(clean_closes), is_short_level
        )

    jump = col("jump")
    magnitude = _round_split_ratio(greatest(jump, 1 / jump), tolerance)
    ratio = when(jump > 1, magnitude).otherwise(1 / magnitude).alias("split_ratio")
    splits = (
        _with_price_levels(clean_closes)
        .filter(is_price_jump(jump))
        .select(*SECURITY_DAY_KEYS, ratio)
    )
    adjusted_close = close / _product_of_later_rows("split_ratio", desc("trade_date"))
    return closes.join(splits, list(SECURITY_DAY_KEYS), "left").withColumn(
        "adjusted_close", adjusted_close
    )


def get_active_splits(notices: DataFrame) -> DataFrame:
    """Return ``isin``, ``effective_date`` and ``split_ratio`` for each valid, uncancelled split.

    The latest notice for a corporate action supersedes all earlier ones, even if it is invalid.
    """
    notice_cols = (
        "isin",
        "action_type",
        "effective_date",
        "new_shares",
        "old_shares",
        "cancelled",
    )
    latest_notice = max_by(struct(*notice_cols), struct("announced_at", "notice_id"))
    actions = (
        notices.groupBy("action_id")
        .agg(latest_notice.alias("notice"))
        .select("notice.*")
    )
    active_splits = actions.filter(
        "action_type = 'split' AND cancelled IS NOT TRUE AND isin IS NOT NULL "
        "AND new_shares > 0 AND old_shares > 0"
    ).filter(is_valid_date(col("effective_date")))
    return active_splits.selectExpr(
        "isin", "effective_date", "new_shares / old_shares AS split_ratio"
    )


def adjust_closes_by_notices(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Divide each daily close by ``split_factor``, the cumulative ratio of later active splits."""
    closes = sound_days(bars).select(*SECURITY_DAY_KEYS, "close_price")
    splits = get_active_splits(notices).withColumnRenamed(
        "effective_date", "trade_date"
    )
    # The close on the effective date is already post-split, so sort it before the split row.
    newest_first = desc("trade_date"), asc_nulls_first("split_ratio")
    factor = _product_of_later_rows("split_ratio", *newest_first)
    return (
        closes.unionByName(splits, allowMissingColumns=True)
        .select(*closes.columns, factor.alias("split_factor"))
        .filter("close_price IS NOT NULL")
        .withColumn("adjusted_close", try_divide("close_price", "split_factor"))
    )


def audit_split_notices(
    bars: DataFrame, notices: DataFrame, window_days: int = 5
) -> DataFrame:
    """Find days on which the raw or adjusted close jumps, and classify each in ``finding``.

    ``level_move`` is the median adjusted close over the ``window_days`` traded days starting on
    that day, divided by the median over the ``window_days`` before it.
    """

    def ratio_to_previous(col_name: str) -> Column:
        return try_divide(col_name, lag(col_name).over(traded_days()))

    def collect_sorted_closes(offset: int) -> Column:
        window = traded_days().rowsBetween(offset, offset + window_days - 1)
        return sort_array(collect_list("adjusted_close").over(window))

    def median(col_name: str) -> Column:
        middle_values = (
            get(col_name, shiftright(size(col_name) - offset, 1)) for offset in (0, 1)
        )
        return sum(middle_values) / 2

    daily_moves = adjust_closes_by_notices(bars, notices).withColumns(
        {
            "raw_move": ratio_to_previous("close_price"),
            "adjusted_move": ratio_to_previous("adjusted_close"),
            "factor_move": ratio_to_previous("split_factor"),
            "before": collect_sorted_closes(-window_days),
            "after": collect_sorted_closes(0),
        }
    )
    finding = (
        when(~is_price_jump(col("adjusted_move")), "split_confirmed")
        .when(is_price_jump(col("factor_move")), "split_mismatch")
        .when(~is_price_jump(col("level_move")), "passing_jump")
        .otherwise("unexplained_jump")
    )
    return (
        daily_moves.filter(
            is_price_jump(col("raw_move")) | is_price_jump(col("adjusted_move"))
        )
        .withColumn("level_move", try_divide(median("after"), median("before")))
        .select(
            *SECURITY_DAY_KEYS,
            "raw_move",
            "adjusted_move",
            "level_move",
            finding.alias("finding")
        )
    )


def _product_of_later_rows(col_name: str, *newest_first: Column) -> Column:
    security_window = Window.partitionBy("isin").orderBy(*newest_first)
    later_rows_window = security_window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(product(col_name).over(later_rows_window), lit(1.0))


def _with_price_levels(closes: DataFrame) -> DataFrame:
    """Add ``jump`` (previous close / close) and the start date and length of each price level."""
    jump = lag("close_price").over(traded_days()) / col("close_price")
    start_date = when(
        coalesce(is_price_jump(col("jump")), lit(True)), col("trade_date")
    )
    return (
        closes.withColumn("jump", jump)
        .withColumn("level_start", F.max(start_date).over(traded_days()))
        .withColumn(
            "level_days", count("*").over(Window.partitionBy("isin", "level_start"))
        )
    )


def _drop_price_outliers(closes: DataFrame, is_outlier: Column) -> DataFrame:
    return closes.withColumn("is_slip", is_outlier).filter("is_slip IS NOT TRUE")


def _round_split_ratio(ratio: Column, tolerance: float) -> Column:
    """Round a ratio of 1 or more to the coarsest step within ``tolerance``, or null if none fits.

    Values such as 8 or 100 take precedence over 25, 12 or 1.5.
    """
    steps = [F.pow(10, floor(log10(ratio))), 5, 1, 0.5]
    candidates = [F.round(ratio / step) * step for step in steps]
    return coalesce(
        *(
            when(F.abs(ratio - rounded) <= tolerance * rounded, rounded)
            for rounded in candidates
        )
    )
