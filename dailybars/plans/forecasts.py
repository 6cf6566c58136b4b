"""Models over the bar archive. Scored models use the latest month as a holdout set."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.models.correlated_pairs import find_correlated_pairs
from dailybars.models.garch import forecast_volatility
from dailybars.models.leading_factor import compute_leading_factor
from dailybars.models.next_day import forecast_large_moves, forecast_volume
from dailybars.models.price_direction import forecast_direction
from dailybars.models.profile_clusters import cluster_profiles
from dailybars.models.unusual_days import detect_anomalous_days
from dailybars.plans.timeline import LATEST_MONTH
from dailybars.sources.dataset import load_bars


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading common factor of daily returns and each security's loading on it."""
    return compute_leading_factor(load_bars(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all securities for pairs with a return correlation of at least 0.8."""
    return find_correlated_pairs(load_bars(spark, data_dir))


def trading_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities into four clusters by their hourly trading profile."""
    return cluster_profiles(load_bars(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual daily volume for each security."""
    return forecast_volume(load_bars(spark, data_dir), LATEST_MONTH)


def large_move_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a daily range above 3% and the actual outcome."""
    return forecast_large_moves(load_bars(spark, data_dir), LATEST_MONTH)


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each security and day."""
    return detect_anomalous_days(load_bars(spark, data_dir), LATEST_MONTH)


def volatility_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) for each security and forecast volatility for its next traded day."""
    return forecast_volatility(load_bars(spark, data_dir))


def price_direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase over the next 30 minutes, retraining daily."""
    return forecast_direction(load_bars(spark, data_dir))
