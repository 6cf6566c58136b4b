"""A GARCH(1,1) volatility model per security (Bollerslev, 1986), with variance targeting."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, exists, size, sort_array, struct

from dailybars.operators.daily import compute_daily_returns
from dailybars.operators.frames import repartition_across_cores

MAX_PERSISTENCE = 0.98
GRID_STEP = 0.02

_FIT_COLUMNS = (
    "long_run_variance",
    "alpha",
    "beta",
    "log_likelihood",
    "next_volatility",
)


def forecast_volatility(bars: DataFrame, min_returns: int = 40) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per security and forecast volatility for its next traded day.

    Uses a grid search rather than a local optimizer because the likelihood of a short series
    often has several local maxima. Each series has one observation per traded day.
    """
    sorted_returns = sort_array(collect_list(struct("trade_date", "daily_return")))
    series = (
        compute_daily_returns(bars)
        .groupBy("isin")
        .agg(sorted_returns["daily_return"].alias("returns"))
    )
    has_nonzero_return = exists("returns", lambda value: value != 0)
    series = repartition_across_cores(
        series.where((size("returns") >= min_returns) & has_nonzero_return)
    )
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    return series.mapInPandas(
        _fit_garch_batches, f"isin string, observations bigint, {fit_schema}"
    )


def _fit_garch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    steps = np.arange(round(MAX_PERSISTENCE / GRID_STEP) + 1)
    alpha, beta = np.round(
        np.argwhere(np.add.outer(steps, steps) <= steps[-1]).T * GRID_STEP, 10
    )
    # Floating-point rounding can push alpha + beta just above MAX_PERSISTENCE.
    beta = np.where(alpha + beta > MAX_PERSISTENCE, beta - np.spacing(1.0), beta)
    for batch in batches:
        series = batch["returns"]
        fits = pd.DataFrame(
            [_fit_garch(returns, alpha, beta) for returns in series],
            columns=_FIT_COLUMNS,
        )
        yield fits.assign(isin=batch["isin"], observations=series.map(len))


def _fit_garch(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[float, ...]:
    squared_returns = returns * returns
    long_run_variance = squared_returns.mean()
    omega = (1 - alpha - beta) * long_run_variance
    variance = np.full_like(alpha, long_run_variance)
    deviance = np.zeros_like(alpha)
    for squared_return in squared_returns:
        deviance += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    best = deviance.argmin()
    return (
        long_run_variance,
        alpha[best],
        beta[best],
        -deviance[best] / 2,
        np.sqrt(variance[best]),
    )
