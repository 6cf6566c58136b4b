"""Risk metrics computed from daily closes and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_samp,
    desc,
    first,
    lit,
    regr_slope,
    size,
    sort_array,
    struct,
    when,
)

from dailybars.functions.numbers import pearson, has_variation
from dailybars.operators.daily import (
    compute_daily_returns,
    sound_days,
    traded_days,
    with_returns,
)
from dailybars.operators.frames import repartition_across_cores
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import materialize


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each security's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest date. A security whose close never fell has a drawdown of 0 and
    null detail columns.
    """
    running_window = traded_days().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = traded_days().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = col("close_price")
    date = col("trade_date")

    # Negate values so that min() over the struct picks the largest value, then the earliest date.
    peak = F.min(struct((-close).alias("negated"), date)).over(running_window)
    peak_close = -col("peak.negated")
    drawdown = struct(
        (close / peak_close - 1).alias("negated"),
        date.alias("trough_date"),
        close.alias("trough_close"),
        col("peak.trade_date").alias("peak_date"),
        peak_close.alias("peak_close"),
    )
    daily = (
        sound_days(bars)
        .withColumn("peak", peak)
        .withColumn("worst", F.min(drawdown).over(full_window))
    )

    is_recovered = (date > col("worst.trough_date")) & (
        close >= col("worst.peak_close")
    )
    max_drawdowns = daily.groupBy("isin").agg(
        first("worst").alias("worst"),
        F.min(when(is_recovered, date)).alias("recovery_date"),
    )
    detail_cols = (
        "peak_date",
        "peak_close",
        "trough_date",
        "trough_close",
        "recovery_date",
    )
    return max_drawdowns.select("*", "worst.*").select(
        "isin",
        F.abs("negated").alias("max_drawdown"),
        *(when(col("negated") < 0, col(name)).alias(name) for name in detail_cols),
    )


def value_at_risk(
    bars: DataFrame, history_days: int = 40, tail_days: int = 2
) -> DataFrame:
    """Compute one-day historical value at risk (VaR) and expected shortfall from prior returns.

    The tail is the ``tail_days`` worst of the previous ``history_days`` returns; 2 of 40 gives a
    95% confidence level.
    """
    lookback_window = traded_days().rowsBetween(-history_days, -1)
    tail_returns = (
        compute_daily_returns(bars, limit=None)
        .withColumn("recent", collect_list("daily_return").over(lookback_window))
        .filter(size("recent") == history_days)
        .withColumn("tail", F.slice(sort_array("recent"), 1, tail_days))
    )
    threshold = array_max("tail")
    tail_sum = aggregate("tail", lit(0.0), lambda total, value: total + value)
    return tail_returns.select(
        *SECURITY_DAY_KEYS,
        "daily_return",
        (-threshold).alias("value_at_risk"),
        (-tail_sum / tail_days).alias("expected_shortfall"),
        (col("daily_return") < threshold).alias("breached"),
    )


def market_beta(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Fit a least-squares regression of each security's daily return on the mean market return."""
    security_col = "daily_return"
    market_col = "market_return"
    returns = materialize(compute_daily_returns(bars))
    # Safe to broadcast: there is only one row per valid calendar date.
    market_returns = broadcast(
        returns.groupBy("trade_date").agg(avg(security_col).alias(market_col))
    )
    beta = when(
        has_variation(market_col),
        when(
            has_variation(security_col), regr_slope(security_col, market_col)
        ).otherwise(0.0),
    )
    regressions = (
        returns.join(market_returns, "trade_date")
        .groupBy("isin")
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            (avg(security_col) - beta * avg(market_col)).alias("alpha"),
            pearson(security_col, market_col).alias("correlation"),
        )
    )
    return regressions.filter(col("observations") >= min_returns)


def correlation_matrix(
    bars: DataFrame, top_n: int = 200, min_shared_days: int = 20
) -> DataFrame:
    """Compute pairwise return covariance and correlation for the ``top_n`` securities by bar count.

    Each pair uses the dates on which both securities have a return. The full matrix requires all
    pairs, but the pairs per date and both broadcasts are bounded by ``top_n`` rather than by the
    size of the market. To search all securities, use ``find_correlated_pairs``.
    """
    daily = materialize(
        sound_days(bars).select(*SECURITY_DAY_KEYS, "close_price", "bar_count")
    )
    bar_counts = daily.groupBy("isin").agg(F.sum("bar_count").alias("bars"))
    top_securities = bar_counts.orderBy(desc("bars"), "isin").limit(top_n)
    returns = with_returns(daily.join(broadcast(top_securities), "isin", "left_semi"))
    returns = returns.filter(col("daily_return").isNotNull()).select(
        *SECURITY_DAY_KEYS, "daily_return"
    )

    returns_a = repartition_across_cores(returns).toDF(
        "isin_a", "trade_date", "return_a"
    )
    returns_b = returns.toDF("isin_b", "trade_date", "return_b")
    pairs = returns_a.join(broadcast(returns_b), "trade_date").filter(
        col("isin_a") < col("isin_b")
    )
    matrix = pairs.groupBy("isin_a", "isin_b").agg(
        count("*").alias("shared_days"),
        covar_samp("return_a", "return_b").alias("covariance"),
        pearson("return_a", "return_b").alias("correlation"),
    )
    covariance = when(col("correlation").isNotNull(), col("covariance")).otherwise(0.0)
    eligible_pairs = matrix.filter(col("shared_days") >= min_shared_days)
    return eligible_pairs.withColumn("covariance", covariance)
