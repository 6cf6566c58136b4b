"""Forecast each security's next traded day with models pooled across all securities.

Features use only earlier days, and models are trained only on days before ``split_date``. Days
on or after that date are returned with both the actual and the predicted value.
"""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    row_number,
)

from dailybars.operators.daily import sound_days, traded_days
from dailybars.operators.frames import empty_frame
from dailybars.schema import SECURITY_DAY_KEYS
from dailybars.scratch import materialize

MIN_HISTORY_DAYS = 5
_RIDGE_PENALTY = 0.02


def forecast_volume(bars: DataFrame, split_date: str) -> DataFrame:
    """Forecast ``log_volume`` by ridge regression on its short- and long-term moving averages."""
    days = sound_days(bars).withColumn("label", log1p("total_volume"))
    examples = _build_examples(
        days, [_trailing_aggregate(avg, "label", span) for span in (1, 5, 20)]
    )
    if _get_training_split(examples, split_date).isEmpty():
        schema = "isin string, trade_date string, log_volume double, predicted_log_volume double"
        return empty_frame(bars.sparkSession, schema)
    scored = _fit_and_score(
        LinearRegression(regParam=_RIDGE_PENALTY), examples, split_date
    )
    return scored.select(
        *SECURITY_DAY_KEYS,
        col("label").alias("log_volume"),
        col("prediction").alias("predicted_log_volume"),
    )


def forecast_large_moves(
    bars: DataFrame, split_date: str, large_range: float = 1.03
) -> DataFrame:
    """Return whether the high/low ratio exceeded ``large_range``, with its predicted probability.

    Uses logistic regression on the security's recent ranges. Ranges are clipped because a single
    mistyped price creates an extreme outlier. The weekly and monthly averages are combined with
    fixed weights, since large moves are too rare in a small market to fit them reliably.
    """
    day_range = col("high_price") / col("low_price")
    relative_range = (day_range - 1) / (large_range - 1)
    days = sound_days(bars).withColumns(
        {
            "label": (day_range > large_range).cast("double"),
            "width": greatest(least(relative_range, lit(5.0)), lit(0.0)),
        }
    )
    avg_width = 0.75 * _trailing_aggregate(
        avg, "width", 5
    ) + 0.25 * _trailing_aggregate(avg, "width", 20)
    examples = _build_examples(days, [log(avg_width + 0.1)])
    if _get_training_split(examples, split_date).select("label").distinct().count() < 2:
        schema = (
            "isin string, trade_date string, large_move boolean, probability double"
        )
        return empty_frame(bars.sparkSession, schema)
    scored = _fit_and_score(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), examples, split_date
    )
    return scored.select(
        *SECURITY_DAY_KEYS,
        (col("label") == 1).alias("large_move"),
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def _trailing_aggregate(
    agg_func: Callable[[str], Column], col_name: str, lookback_days: int
) -> Column:
    return agg_func(col_name).over(traded_days().rowsBetween(-lookback_days, -1))


def _build_examples(days: DataFrame, features: list[Column]) -> DataFrame:
    with_features = days.select(
        *SECURITY_DAY_KEYS,
        "label",
        array(*features).alias("features"),
        row_number().over(traded_days()).alias("day_number"),
    )
    examples = materialize(with_features.filter(col("day_number") > MIN_HISTORY_DAYS))
    return examples.withColumn("features", array_to_vector(col("features")))


def _get_training_split(examples: DataFrame, split_date: str) -> DataFrame:
    return examples.filter(col("trade_date") < split_date)


def _fit_and_score(
    estimator: Estimator, examples: DataFrame, split_date: str
) -> DataFrame:
    model = estimator.fit(_get_training_split(examples, split_date))
    return model.transform(examples.filter(col("trade_date") >= split_date))
