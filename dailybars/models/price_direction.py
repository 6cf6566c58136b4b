"""Predict the probability that a price is higher in half an hour, with walk-forward retraining.

Each trading day has its own logistic regression, trained on the preceding trading days. MLlib
would scan the examples many times per model. Here a single aggregation computes the Newton step
for all models, so the number of scans does not grow with the number of days.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    first,
    last,
    lit,
    log,
    log1p,
    sequence,
    tanh,
)

from dailybars.errors import NotConvergedError
from dailybars.functions.bars import is_valid_bar
from dailybars.functions.dates import minute_of_day
from dailybars.operators.calendars import build_trading_calendar
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import materialize

FEATURES = (
    "intercept",
    "move_1",
    "move_5",
    "move_30",
    "move_today",
    "volume_surge",
    "activity",
    "time_of_day",
)

_RIDGE_PENALTY = 1.0
_MAX_STEPS = 25
_CONVERGENCE_TOLERANCE = 1e-2


def forecast_direction(
    bars: DataFrame, horizon_minutes: int = 30, training_days: int = 5
) -> DataFrame:
    """Return the ``probability`` of a rise and the label ``rose`` per security and traded minute.

    The label compares the minute's last ``price`` with the last price within the horizon, and is
    null if nothing traded in that time. Each day's model is trained on bars delivered by their
    trade date, up to ``trained_through``. The first ``training_days`` trading days produce no
    rows.

    Features use the day's bars up to the forecast minute, regardless of delivery time. Results
    therefore assume a real-time feed and would not be actionable with an hourly one.
    """
    examples = materialize(build_direction_examples(bars, horizon_minutes))
    calendar = build_trading_calendar(examples).withColumnRenamed(
        "day_before", "trained_through"
    )
    with_calendar = examples.join(calendar, "trade_date")
    is_on_time = col("delivered_at").cast("date") <= col("trade_date").try_cast("date")
    labelled = build_direction_examples(
        bars.filter(is_on_time), horizon_minutes
    ).filter("rose IS NOT NULL")
    day_number = col("day_number")
    training_examples = (
        materialize(labelled)
        .join(calendar, "trade_date")
        .withColumn(
            "model", explode(sequence(day_number + 1, day_number + training_days))
        )
    )
    weights = _fit_logistic_models(
        training_examples, range(training_days, calendar.count())
    )
    return _with_probability(
        with_calendar.withColumn("model", day_number), weights
    ).select(
        *SECURITY_DAY_KEYS,
        "bar_time",
        "price",
        "probability",
        "rose",
        "trained_through",
    )


def build_direction_examples(bars: DataFrame, horizon_minutes: int) -> DataFrame:
    """Build the label and features, scaled to [-1, 1], for each security and traded minute."""
    minute_bars = (
        bars.filter(is_valid_bar())
        .groupBy(*SECURITY_DAY_KEYS, "bar_time")
        .agg(
            F.max("start_price").alias("start_price"),
            F.max("end_price").alias("price"),
            log1p(F.sum("traded_volume")).alias("log_volume"),
        )
    )
    day_window = Window.partitionBy(*SECURITY_DAY_KEYS).orderBy("minute")
    price = col("price")

    def scaled_log_return(start_offset: int) -> Column:
        return tanh(
            100
            * log(
                price
                / first("start_price").over(day_window.rangeBetween(start_offset, 0))
            )
        )

    half_hour_window = day_window.rangeBetween(-29, 0)
    with_features = minute_bars.withColumn(
        "minute", minute_of_day(col("bar_time"))
    ).withColumns(
        {
            "intercept": lit(1.0),
            "move_1": tanh(100 * log(price / col("start_price"))),
            "move_5": scaled_log_return(-4),
            "move_30": scaled_log_return(-29),
            "move_today": scaled_log_return(Window.unboundedPreceding),
            "volume_surge": tanh(
                col("log_volume") - avg("log_volume").over(half_hour_window)
            ),
            "activity": count("*").over(half_hour_window) / 15 - 1,
            "time_of_day": col("minute") / 720 - 1,
            "rose": last(price).over(day_window.rangeBetween(1, horizon_minutes))
            > price,
        }
    )
    return with_features.select(
        *SECURITY_DAY_KEYS, "bar_time", price, "rose", *FEATURES
    )


def _fit_logistic_models(
    training_examples: DataFrame, model_ids: range
) -> dict[int, np.ndarray]:
    """Fit ridge logistic regressions by Newton's method, collecting one small row per model."""
    num_features = len(FEATURES)
    weights = {model_id: np.zeros(num_features) for model_id in model_ids}
    residual = col("rose").cast("double") - col("probability")
    variance = col("probability") * (1 - col("probability"))
    feature_pairs = combinations_with_replacement(FEATURES, 2)
    gradient_expr = array(*(F.sum(residual * col(name)) for name in FEATURES))
    hessian_expr = array(
        *(F.sum(variance * col(left) * col(right)) for left, right in feature_pairs)
    )

    unconverged = set(model_ids)
    for _ in range(_MAX_STEPS):
        if not unconverged:
            break
        scored = _with_probability(
            training_examples, {model_id: weights[model_id] for model_id in unconverged}
        )
        unconverged = set()
        for model_id, gradient, upper_triangle in (
            scored.groupBy("model").agg(gradient_expr, hessian_expr).collect()
        ):
            hessian = np.zeros((num_features, num_features))
            hessian[np.triu_indices(num_features)] = upper_triangle
            hessian += np.triu(hessian, 1).T + _RIDGE_PENALTY * np.eye(num_features)
            step = np.linalg.solve(
                hessian, gradient - _RIDGE_PENALTY * weights[model_id]
            )
            weights[model_id] = weights[model_id] + step
            if np.abs(step).max() > _CONVERGENCE_TOLERANCE:
                unconverged.add(model_id)
    if unconverged:
        raise NotConvergedError(
            f"{len(unconverged)} models did not settle in {_MAX_STEPS} steps"
        )
    return weights


def _with_probability(examples: DataFrame, weights: dict[int, np.ndarray]) -> DataFrame:
    weights_table = pa.table(
        {
            "model": pa.array(list(weights), pa.int32()),
            "weights": pa.array(list(weights.values()), pa.list_(pa.float64())),
        }
    )
    # Safe to broadcast: there is at most one row per trading day.
    models = broadcast(examples.sparkSession.createDataFrame(weights_table))
    logit = sum(
        col("weights")[index] * col(name) for index, name in enumerate(FEATURES)
    )
    return examples.join(models, "model").withColumn(
        "probability", 1 / (1 + exp(-logit))
    )
