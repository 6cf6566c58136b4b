"""Intraday, market-wide and risk metrics over the bar archive."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.operators import (
    backtests,
    indicators,
    intraday,
    market,
    risk,
    sketches,
    splits,
)
from dailybars.plans.reports import daily_report
from dailybars.scratch import scratch_folder
from dailybars.sources.dataset import load_bars, load_table
from dailybars.sources.files import read_parquet, replace_files


def intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute and hourly candles, write them to Parquet and read them back."""
    return _parquet_round_trip(
        intraday.candles(load_bars(spark, data_dir)), "candles", "width_minutes"
    )


def point_in_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's latest known price as of each full hour."""
    return intraday.get_point_in_time_prices(load_bars(spark, data_dir))


def running_intraday_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily metrics for each minute."""
    return intraday.compute_running_metrics(load_bars(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover and the volume-weighted and time-weighted average prices."""
    return intraday.compute_daily_vwap(load_bars(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's intraday volume profile in 30-minute buckets."""
    return intraday.compute_volume_profile(load_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns."""
    return intraday.compute_realized_volatility(load_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(daily_report(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market statistics by currency, security type and month, with subtotals."""
    return market.roll_up_turnover(load_bars(spark, data_dir))


def turnover_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all securities by monthly euro turnover."""
    return market.rank_by_turnover(load_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining securities and new highs and lows for each day."""
    return market.compute_market_breadth(load_bars(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted and turnover-weighted indices of all securities."""
    return market.compute_market_index(load_bars(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly returns of quintile portfolios ranked by four-week split-adjusted return."""
    notices = load_table(spark, data_dir, "corporate_actions")
    closes = splits.adjust_closes_by_notices(load_bars(spark, data_dir), notices)
    return backtests.backtest_momentum_portfolios(closes)


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-day and 20-day moving averages with their bands and crossovers."""
    return indicators.compute_moving_average_signals(load_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a security's volume exceeds three times its baseline."""
    return indicators.find_volume_spikes(load_bars(spark, data_dir))


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI."""
    return indicators.compute_exponential_indicators(load_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's maximum drawdown from daily closes."""
    return risk.max_drawdown(load_bars(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 95% value at risk and expected shortfall, and flag breaches."""
    return risk.value_at_risk(load_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's beta against the market."""
    return risk.market_beta(load_bars(spark, data_dir))


def return_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return covariance and correlation for the 200 most actively traded securities."""
    return risk.correlation_matrix(load_bars(spark, data_dir))


def approx_bar_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of bar volume for each security."""
    return sketches.bar_size_quantiles(load_bars(spark, data_dir))


def approx_active_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traded securities per day, week and month from stored daily sketches."""
    daily_sketches = sketches.daily_security_sketches(load_bars(spark, data_dir))
    return sketches.estimate_active_securities(
        _parquet_round_trip(daily_sketches, "sketches")
    )


def _parquet_round_trip(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    output_dir = f"{scratch_folder(rows.sparkSession, name)}/{name}"
    replace_files(rows, output_dir, partition_by=partition_by)
    return read_parquet(rows.sparkSession, output_dir, rows.schema.toDDL()).select(
        *rows.columns
    )
