"""Multivariate anomaly detection on daily return, price range and volume change."""

from itertools import product
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lag, log

from dailybars.operators.daily import sound_days, traded_days
from dailybars.operators.frames import empty_frame
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27


def detect_anomalous_days(
    bars: DataFrame, split_date: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each day on or after ``split_date`` by its squared Mahalanobis distance.

    The mean and covariance are estimated from the days before ``split_date``. Returns no rows if
    those days are too few or their covariance matrix is singular.
    """
    close = col("close_price")
    volume = col("total_volume") + 1.0
    features = {
        "move": log(close / lag(close).over(traded_days())),
        "spread": log(col("high_price") / col("low_price")),
        "surge": log(volume / lag(volume).over(traded_days())),
    }
    with_features = (
        sound_days(bars).withColumns(features).select(*SECURITY_DAY_KEYS, *features)
    )
    days = materialize(with_features.filter(col("move").isNotNull()))

    count, means, covariances = (
        days.filter(col("trade_date") < split_date)
        .agg(
            F.count("*"),
            array(*map(avg, features)),
            array(*(covar_samp(*pair) for pair in product(features, repeat=2))),
        )
        .first()
    )
    num_features = len(features)
    whitening = (
        _compute_whitening_matrix(np.reshape(covariances, (num_features, num_features)))
        if count > num_features
        else None
    )
    if whitening is None:
        schema = "isin string, trade_date string, score double, unusual boolean"
        return empty_frame(bars.sparkSession, schema)

    centred = [col(name) - mean for name, mean in zip(features, means)]
    whitened = [sum(map(mul, centred, weights)) for weights in whitening.tolist()]
    scored = days.filter(col("trade_date") >= split_date).select(
        *SECURITY_DAY_KEYS, sum(z * z for z in whitened).alias("score")
    )
    return scored.withColumn("unusual", col("score") > threshold)


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix, or None if the covariance is singular or not finite."""
    stddev = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddev.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues[0] < 1e-12:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddev
