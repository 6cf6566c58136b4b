"""Daily return vectors per security, aligned to the trading calendar."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from dailybars.functions.numbers import has_variation
from dailybars.operators.calendars import build_trading_calendar
from dailybars.operators.daily import compute_daily_returns
from dailybars.scratch import materialize


class ReturnVectors(NamedTuple):
    """``rows`` has ``isin``, ``vector`` and ``squared_length``; ``moving`` counts nonzero vectors."""

    rows: DataFrame
    moving: int
    days: int


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def build_return_vectors(bars: DataFrame, min_returns: int) -> ReturnVectors:
    """Build a mean-centred return vector for each security with at least ``min_returns`` returns.

    Missing days are filled with 0. A security with constant returns gets an exact zero vector.
    """
    returns = materialize(compute_daily_returns(bars))
    series = (
        returns.join(build_trading_calendar(returns), "trade_date")
        .groupBy("isin")
        .agg(
            sort_array(collect_list(struct("day_number", "daily_return"))).alias(
                "points"
            ),
            when(has_variation("daily_return"), avg("daily_return")).alias("mean"),
            F.max("day_count").cast("int").alias("day_count"),
        )
    )
    points = col("points")

    def pad_and_centre(point: Column, index: Column) -> Column:
        previous_day = coalesce(get(points, index - 1)["day_number"], lit(-1))
        padding = array_repeat(lit(0.0), point["day_number"] - previous_day - 1)
        return array_append(padding, zeroifnull(point["daily_return"] - col("mean")))

    trailing_days = col("day_count") - element_at(points, -1)["day_number"] - 1
    vector = concat(
        flatten(transform(points, pad_and_centre)),
        array_repeat(lit(0.0), trailing_days),
    )
    vectors = series.filter(size(points) >= min_returns).select(
        "isin", vector.alias("vector")
    )
    rows = materialize(
        vectors.withColumn("squared_length", dot(col("vector"), col("vector")))
    )
    is_nonzero = col("squared_length") > 0
    num_nonzero, num_days = rows.agg(
        count_if(is_nonzero), F.max(size("vector"))
    ).first()
    return ReturnVectors(rows, num_nonzero, num_days or 0)
