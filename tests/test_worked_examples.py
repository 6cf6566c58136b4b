"""Tests for analytics and audits on small inputs with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from dailybars.operators import audits, intraday, market, risk
from tests.compare import rows
from tests.made_up import bar, bars_from_returns, make_delivered_bar, weekdays

DAYS = weekdays(8)


def approx_rows(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def bars_from_closes(isin: str, *prices: float, **kwargs) -> list[dict]:
    return [
        bar(day, price=float(price), isin=isin, **kwargs)
        for day, price in zip(DAYS, prices)
    ]


def test_delivery_delays(frame):
    bars = frame(
        make_delivered_bar(minutes_late=delay) for delay in (0.5, 5, 120, 120.01)
    )
    assert rows(audits.summarize_delivery_delays(bars)) == [
        ("2022-01-04", 4, 1, 5, 121, 121)
    ]


def test_reconciles_archive_with_feed(frame):
    common = bar(isin="SAME")
    archive = frame(
        [
            common,
            bar(volume=5),
            bar(volume=5),
            bar(time="10:00", volume=7),
            bar(DAYS[5]),
        ]
    )
    feed = frame([common, bar(volume=5), bar(time="10:00", volume=9)])
    differences = audits.reconcile_sources(
        archive, feed, date(2022, 1, 4), date(2022, 1, 5)
    )
    assert rows(differences) == [("XX0000000001", "2022-01-04", 2, 1, 3)]


def test_point_in_time_price_uses_latest_bar_delivered_by_snapshot_time(frame):
    bars = [
        make_delivered_bar(DAYS[0], "08:30", 1.0, minutes_late=30),
        make_delivered_bar(DAYS[0], "09:50", 2.0, minutes_late=11),
        make_delivered_bar(DAYS[0], "09:00", 3.0, minutes_late=150),
    ]
    prices = intraday.get_point_in_time_prices(frame(bars), range(8, 13))
    assert rows(prices, "snapshot_time", "price", "age_minutes") == [
        (datetime(2022, 1, 3, 9), 1.0, 30),
        (datetime(2022, 1, 3, 10), 1.0, 90),
        (datetime(2022, 1, 3, 11), 2.0, 70),
        (datetime(2022, 1, 3, 12), 2.0, 130),
    ]


def test_max_drawdown(frame):
    bars = (
        bars_from_closes("A", 10, 9, 20, 20, 15, 19, 20)
        + bars_from_closes("B", 8, 4, 7)
        + bars_from_closes("C", 1, 2)
    )
    assert rows(risk.max_drawdown(frame(bars))) == [
        ("A", 0.25, DAYS[2], 20, DAYS[4], 15, DAYS[6]),
        ("B", 0.5, DAYS[0], 8, DAYS[1], 4, None),
        ("C", 0, None, None, None, None, None),
    ]


def test_value_at_risk(frame):
    bars = frame(bars_from_returns({"A": [-0.1, 0.05, -0.3, -0.2, -0.15]}))
    assert rows(risk.value_at_risk(bars, history_days=3, tail_days=2)) == approx_rows(
        ("A", DAYS[4], -0.2, 0.1, 0.2, True), ("A", DAYS[5], -0.15, 0.2, 0.25, False)
    )


def test_market_index(frame):
    # A gains 10% and then 50%, which is capped at 20%. B loses 10% and has three times the weight.
    bars = bars_from_closes("A", 100, 110, 165) + bars_from_closes(
        "B", 100, 90, volume=3
    )
    assert rows(market.compute_market_index(frame(bars))) == approx_rows(
        (DAYS[0], 0, 100, 100), (DAYS[1], 2, 100, 95), (DAYS[2], 1, 120, 114)
    )


def test_turnover_ranking(frame):
    bars = [bar(isin="A", price=10.9), bar(isin="B"), bar(isin="C", volume=2)]
    bars += [
        bar(currency="USD"),
        bar("2022-02-01", isin="B"),
        bar("2022-03-01", isin="A"),
    ]
    assert rows(market.rank_by_turnover(frame(bars))) == [
        ("2022-01", "A", 10, 2, 0.25, 0.75, None),
        ("2022-01", "B", 10, 3, 0.25, 1.0, None),
        ("2022-01", "C", 20, 1, 0.5, 0.5, None),
        ("2022-02", "B", 10, 1, 1.0, 1.0, 3),
        ("2022-03", "A", 10, 1, 1.0, 1.0, None),
    ]
