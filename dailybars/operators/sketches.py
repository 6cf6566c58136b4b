"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from dailybars.functions.bars import is_valid_bar
from dailybars.functions.dates import explode_periods


def bar_size_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate bar volume percentiles per security, with rank error of at most ``1 / accuracy``."""
    probabilities = [p / 100 for p in percentiles]
    volume_stats = (
        bars.filter(is_valid_bar())
        .groupBy("isin")
        .agg(
            count("*").alias("bar_count"),
            percentile_approx("traded_volume", probabilities, accuracy).alias(
                "volumes"
            ),
        )
    )
    estimates = volume_stats.select(
        "*", posexplode("volumes").alias("index", "volume_estimate")
    )
    percentile = lit(list(percentiles))[col("index")].alias("percent_point")
    return estimates.select("isin", percentile, "bar_count", "volume_estimate")


def daily_security_sketches(bars: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the bar count and a HyperLogLog sketch of traded ISINs for each day.

    With 14 bits a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    # Hash the ISIN first because hll_sketch_agg ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("isin"), precision_bits).alias("securities")
    return (
        bars.filter(is_valid_bar())
        .groupBy("trade_date")
        .agg(count("*").alias("bar_count"), sketch)
    )


def estimate_active_securities(
    sketches: DataFrame, periods: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Merge daily sketches into a bar count and approximate distinct security count per period."""
    period_sketches = sketches.select("*", explode_periods(col("trade_date"), *periods))
    return period_sketches.groupBy("period_type", "period_start").agg(
        F.sum("bar_count").alias("bar_count"),
        hll_sketch_estimate(hll_union_agg("securities")).alias("securities_estimate"),
    )
