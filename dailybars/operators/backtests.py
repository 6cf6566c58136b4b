"""Market-wide backtests of simple trading strategies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    last,
    lit,
    product,
    struct,
    try_divide,
)

from dailybars.functions.dates import period_start
from dailybars.operators.calendars import build_trading_calendar
from dailybars.operators.ranking import with_running_totals
from dailybars.scratch import materialize

START_LEVEL = 100


def backtest_momentum_portfolios(
    closes: DataFrame, past_weeks: int = 4, portfolios: int = 5
) -> DataFrame:
    """Compute each portfolio's mean next-week return, rebalancing on each week's last trading day.

    ``closes`` has an ``adjusted_close`` per security and day. Securities that trade on a rebalance
    date are ranked by their return over ``past_weeks``, with the worst in portfolio 1. Prices are
    forward-filled when a security does not trade. Ranks are computed in slices, so no single task
    sorts the whole market.
    """
    last_close = F.max(struct("trade_date", "adjusted_close")).alias("last")
    week = period_start(col("trade_date"), "week").alias("week")
    weekly_closes = materialize(closes.groupBy("isin", week).agg(last_close))
    rebalance_dates = weekly_closes.groupBy("week").agg(
        F.max("last.trade_date").alias("trade_date")
    )
    calendar = build_trading_calendar(rebalance_dates).select(
        week, "trade_date", "day_number", "day_after"
    )

    security_window = Window.partitionBy("isin").orderBy("day_number")
    price = col("last.adjusted_close")
    past_price, next_price = (
        last(price).over(
            security_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for offset in (-past_weeks, 1)
    )
    momentum = F.round(try_divide(price, past_price), 8)
    forward_return = try_divide(next_price, price) - 1
    with_returns = weekly_closes.join(calendar, "week").withColumns(
        {"momentum": momentum, "gain": forward_return}
    )
    eligible = with_returns.filter("last.trade_date = trade_date").dropna(
        subset=["momentum", "day_after"]
    )
    ranked = with_running_totals(
        eligible.select("isin", "trade_date", "day_number", "momentum", "gain"),
        groups=["day_number"],
        order=["momentum", "isin"],
        amounts={"securities": lit(1)},
    )

    portfolio = expr(
        f"1 + {portfolios} * (running_securities - 1) div total_securities"
    )
    in_same_portfolio = col("portfolio").eqNullSafe(
        F.max("portfolio").over(security_window.rangeBetween(-1, -1))
    )
    holdings = ranked.withColumn("portfolio", portfolio.cast("int")).withColumn(
        "stayed", in_same_portfolio
    )
    portfolio_returns = holdings.groupBy(
        col("trade_date").alias("rebalance_date"), "portfolio"
    ).agg(
        count("*").alias("members"),
        count_if(~col("stayed")).alias("entered"),
        avg("gain").alias("mean_return"),
    )
    portfolio_window = Window.partitionBy("portfolio").orderBy("rebalance_date")
    cumulative_growth = product(1 + col("mean_return")).over(portfolio_window)
    return portfolio_returns.withColumn("end_level", START_LEVEL * cumulative_growth)
