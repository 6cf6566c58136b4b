"""Validation rules and derived columns for minute bars."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from dailybars.functions.dates import (
    epoch_minute,
    is_valid_time,
    is_valid_date,
    minute_of_day,
)
from dailybars.schema import PRICE_COLUMNS, REQUIRED_COLUMNS

_ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions, lit(False))


def has_values(*names: str) -> Column:
    """Check that none of the given bar columns is null or NaN."""
    not_null = [col(name).isNotNull() for name in names]
    return all_of(
        [*not_null, *(~isnan(name) for name in names if name in PRICE_COLUMNS)]
    )


def is_complete() -> Column:
    """Check that the bar has all required values. This is the daily report's only validation."""
    return has_values(*REQUIRED_COLUMNS)


def is_valid_bar() -> Column:
    """Check that the bar is complete and has a valid date, time, prices and volume."""
    return all_of([is_complete(), *_validity_rules().values()])


def first_failed_rule() -> Column:
    """Return the name of the first validation rule the bar fails, or null if all pass."""
    within_range = [
        col(name).between(col("min_price"), col("max_price"))
        for name in ("start_price", "end_price")
    ]
    rules = {
        "incomplete": is_complete(),
        "bad_isin": col("isin").rlike(_ISIN_PATTERN),
        **_validity_rules(),
        "bad_range": all_of(within_range),
    }
    return coalesce(*(when(~condition, name) for name, condition in rules.items()))


def bar_epoch_minute() -> Column:
    """Convert the bar's date and time to an epoch minute."""
    return epoch_minute(col("trade_date"), minute_of_day(col("bar_time")))


def turnover() -> Column:
    """Return the bar's traded value: start price times volume."""
    return col("start_price") * col("traded_volume")


def _validity_rules() -> dict[str, Column]:
    prices = [col(name) for name in PRICE_COLUMNS]
    return {
        "bad_date": is_valid_date(col("trade_date")),
        "bad_time": is_valid_time(col("bar_time")),
        "bad_price": all_of((price > 0) & (price < math.inf) for price in prices),
        "bad_volume": col("traded_volume") >= 0,
    }
