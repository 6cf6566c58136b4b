"""Market-wide statistics.

Unpartitioned windows only process one row per trading day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping_id,
    lag,
    lit,
    month,
    product,
    row_number,
    substring,
    try_divide,
    when,
    year,
    zeroifnull,
)

from dailybars.functions.bars import is_valid_bar, turnover
from dailybars.operators.daily import sound_days, traded_days, with_returns
from dailybars.operators.ranking import with_running_totals
from dailybars.schema import REPORT_CHANGE_COLUMN, MeasureNames

INDEX_BASE = 100


def top_movers(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers in a daily report, breaking ties by ascending ISIN.

    Spark keeps only each task's top rows per day before the shuffle.
    """
    change = col(REPORT_CHANGE_COLUMN)
    movers = report.filter(change != 0).withColumn(
        "direction", when(change > 0, "up").otherwise("down")
    )
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs(change).desc(), "isin"
    )
    ranked = movers.withColumn("place", row_number().over(rank_window))
    measures = (MeasureNames.opening, MeasureNames.volume, change)
    top_ranked = ranked.filter(col("place") <= top_n)
    return top_ranked.select("trade_date", "direction", "place", "isin", *measures)


def roll_up_turnover(bars: DataFrame) -> DataFrame:
    """Aggregate turnover, volume, trades and securities by currency, with type and month subtotals.

    Bars are pre-aggregated per security and month, so the four grouping sets expand monthly rows
    instead of raw bars.
    """
    keys = ("currency", "security_type", "trade_month")
    monthly = (
        bars.filter(is_valid_bar())
        .withColumn("trade_month", _trade_month())
        .groupBy(*keys, "isin")
        .agg(
            F.sum(turnover()).alias("turnover"),
            F.sum("traded_volume").alias("total_volume"),
            F.sum(zeroifnull("number_of_trades")).alias("trades"),
        )
    )
    grouping_sets = [
        keys,
        ("currency", "security_type"),
        ("currency", "trade_month"),
        ("currency",),
    ]
    measures = ("turnover", "total_volume", "trades")
    level_names = lit(["type_month", "type", "month", "total"])
    totals = monthly.groupingSets(grouping_sets, *keys).agg(
        level_names[grouping_id()].alias("grouping_level"),
        *(F.sum(name).alias(name) for name in measures),
        count_distinct("isin").alias("securities"),
    )
    return totals.select("grouping_level", *keys, *measures, "securities")


def rank_by_turnover(bars: DataFrame) -> DataFrame:
    """Rank securities by monthly turnover in whole euros, with market share and previous rank."""
    monthly = (
        bars.filter(is_valid_bar() & (col("currency") == "EUR"))
        .groupBy(_trade_month().alias("trade_month"), "isin")
        .agg(F.sum(floor(turnover())).alias("turnover_eur"))
    )
    ranked = with_running_totals(
        monthly,
        groups=["trade_month"],
        order=[desc("turnover_eur"), "isin"],
        amounts={"securities": lit(1), "euros": col("turnover_eur")},
    ).withColumnRenamed("running_securities", "place")
    month_start = col("trade_month").try_cast("date")
    month_window = Window.partitionBy("isin").orderBy(
        year(month_start) * 12 + month(month_start)
    )
    return ranked.select(
        "trade_month",
        "isin",
        "turnover_eur",
        "place",
        try_divide("turnover_eur", "total_euros").alias("market_share"),
        try_divide("running_euros", "total_euros").alias("cumulative_share"),
        F.max("place").over(month_window.rangeBetween(-1, -1)).alias("previous_place"),
    )


def compute_market_breadth(bars: DataFrame, lookback_days: int = 20) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows, and the advance-decline line."""
    close = col("close_price")
    previous_close = col("previous_close")
    lookback_window = traded_days().rowsBetween(-lookback_days, -1)
    has_history = row_number().over(traded_days()) > lookback_days
    daily_df = sound_days(bars).withColumns(
        {
            "previous_close": lag(close).over(traded_days()),
            "has_history": has_history,
            "is_high": close > F.max(close).over(lookback_window),
            "is_low": close < F.min(close).over(lookback_window),
        }
    )
    counts = daily_df.groupBy("trade_date").agg(
        count("*").alias("securities"),
        count_if(close > previous_close).alias("advancers"),
        count_if(close < previous_close).alias("decliners"),
        count_if(close == previous_close).alias("unchanged"),
        count_if(col("has_history") & col("is_high")).alias("new_highs"),
        count_if(col("has_history") & col("is_low")).alias("new_lows"),
    )
    advance_decline = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("trade_date")
    )
    return counts.withColumn("advance_decline_line", advance_decline)


def compute_market_index(bars: DataFrame) -> DataFrame:
    """Compute an equal-weighted index and one weighted by each security's previous-day turnover."""
    previous_turnover = lag("turnover").over(traded_days())
    daily_df = with_returns(sound_days(bars)).withColumn("weight", previous_turnover)
    weighted_return = try_divide(
        F.sum(col("daily_return") * col("weight")), F.sum("weight")
    )
    mean_returns = daily_df.groupBy("trade_date").agg(
        count("daily_return").alias("members"),
        avg("daily_return").alias("equal"),
        weighted_return.alias("weighted"),
    )

    def compute_level(return_col: str) -> Column:
        growth = product(1 + zeroifnull(return_col)).over(Window.orderBy("trade_date"))
        return (INDEX_BASE * growth).alias(f"{return_col}_level")

    return mean_returns.select(
        "trade_date", "members", compute_level("equal"), compute_level("weighted")
    )


def _trade_month() -> Column:
    return substring("trade_date", 1, 7)
