import random

import pyarrow as pa
import pytest

from dailybars.operators.backtests import backtest_momentum_portfolios
from dailybars.operators.splits import (
    audit_split_notices,
    adjust_closes_by_notices,
    split_adjusted_closes,
)
from tests.compare import rows
from tests.made_up import SCHEMAS, bar, notice, weekdays


def series(closes_by_isin: dict) -> list[dict]:
    return [
        bar(day, price=float(close), isin=isin)
        for isin, closes in closes_by_isin.items()
        for day, close in zip(weekdays(len(closes)), closes)
        if close
    ]


def collect_detected_splits(bars) -> set[tuple]:
    splits = split_adjusted_closes(bars).filter("split_ratio IS NOT NULL")
    days = weekdays(60)
    return {
        (row.isin, days.index(row.trade_date), row.split_ratio)
        for row in splits.collect()
    }


def make_notices_df(spark, *notices):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(notices), SCHEMAS["corporate_actions"])
    )


def test_closes_are_adjusted_for_splits_but_not_outliers(frame):
    closes = [100, 102, 98, 50, 51, 510, 52, 50, 49, 500, 505, 495, 100]
    bars = frame(series({"A": closes}))
    actual = rows(
        split_adjusted_closes(bars), "trade_date", "split_ratio", "adjusted_close"
    )

    # The last day's jump is not yet confirmed as a split.
    assert {i: row[1] for i, row in enumerate(actual) if row[1]} == {3: 2.0, 9: 0.1}
    adjusted = [round(row[2]) for row in actual]
    assert adjusted == [
        500,
        510,
        490,
        500,
        510,
        5100,
        520,
        500,
        490,
        500,
        505,
        495,
        100,
    ]


def test_detects_simple_split_ratios_and_ignores_transient_jumps(frame):
    closes = {
        "two-day slip": [100, 100, 100, 100, 1000, 1000, 100],
        "first-day slip": [1000, 100, 100, 100, 100],
        "crash": [100, 100, 100, 77, 77, 77],
        "three for two": [90, 91, 90, 61, 60, 60],
        "eight for one": [80, 80, 81, 10, 10, 10],
        "one for a hundred": [1, 1, 1, 97, 98, 99],
        "third day": [100, 100, 50, 50, 50],
        "after a slip": [100, 100, 100, 1000, 50, 50, 50],
        "before a slip": [100, 100, 100, 50, 500, 50, 50],
    }
    assert collect_detected_splits(frame(series(closes))) == {
        ("three for two", 3, 1.5),
        ("eight for one", 3, 8),
        ("one for a hundred", 3, 0.01),
        ("third day", 2, 2),
        ("after a slip", 4, 2),
        ("before a slip", 3, 2),
    }


def test_distinguishes_splits_from_outliers_in_random_walks(frame):
    rng = random.Random(1)
    closes = {}
    expected = set()
    for isin in map(str, range(200)):
        day, ratio = rng.randrange(3, 36), rng.choice(
            [1.5, 2, 3, 4, 5, 10, 20, 0.2, 0.1, 0.01]
        )
        outlier_day = rng.choice([i for i in range(40) if i != day])
        prices = [100.0]
        for i in range(1, 40):
            prices.append(prices[-1] * rng.gauss(1, 0.015) / (ratio if i == day else 1))
        prices[outlier_day] *= rng.choice([10, 0.1])
        closes[isin] = prices
        expected.add((isin, day, ratio))
    detected = collect_detected_splits(frame(series(closes)))
    assert len(expected - detected) <= 4 and len(detected - expected) <= 4


def test_split_notices_are_reconciled_with_prices(spark, frame):
    halving = [100] * 3 + [50] * 3
    flat = [100] * 6
    day = weekdays(4)[3]
    closes = {
        "A": halving,
        "B": flat,
        "C": [100, 100, 100, 1000, 100, 100],
        "D": halving,
    }
    notices = [notice(n, n, day, isin=isin) for n, isin in enumerate("ABD")]
    notices.append(notice(9, 2, day, isin="D", cancelled=True))
    assert rows(
        audit_split_notices(frame(series(closes)), make_notices_df(spark, *notices))
    ) == [
        ("A", day, 0.5, 1.0, 1.0, "split_confirmed"),
        ("B", day, 1.0, 2.0, 2.0, "split_mismatch"),
        ("C", day, 10.0, 10.0, 1.0, "passing_jump"),
        ("C", weekdays(5)[4], 0.1, 0.1, 1.0, "passing_jump"),
        ("D", day, 0.5, 0.5, 0.5, "unexplained_jump"),
    ]


def test_momentum_backtest_matches_hand_calculated_results(spark, frame):
    # A splits before the third Friday, on which C does not trade.
    fridays = {
        "A": [100, 110, 44, 66],
        "B": [100, 90, 99, 99],
        "C": [100, 100, None, 200],
    }
    closes = {
        isin: sum(([None] * 4 + [c] for c in prices), [])
        for isin, prices in fridays.items()
    }
    notices = make_notices_df(spark, notice(1, 1, "2022-01-16", isin="A"))
    adjusted = adjust_closes_by_notices(frame(series(closes)), notices)
    assert rows(backtest_momentum_portfolios(adjusted, past_weeks=1, portfolios=2)) == [
        pytest.approx(row)
        for row in [
            ("2022-01-14", 1, 2, 2, 0.05, 105),
            ("2022-01-14", 2, 1, 1, -0.2, 80),
            ("2022-01-21", 1, 1, 1, 0.5, 157.5),
            ("2022-01-21", 2, 1, 1, 0.0, 80),
        ]
    ]
