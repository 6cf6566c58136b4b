import math

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from dailybars.errors import MissingColumnError
from dailybars.functions.numbers import round_cents
from dailybars.operators.daily import daily_report, in_report_order
from dailybars.schema import PRICE_COLUMNS, REPORT_COLUMNS, ColumnMapping, MeasureNames
from tests.compare import rows
from tests.made_up import EXAMPLE_BARS, EXAMPLE_REPORT, bar

DAY = "2022-01-10"


def test_report_matches_worked_example(frame):
    bars = [
        bar(day, time, volume=volume, isin="XX1", **dict(zip(PRICE_COLUMNS, prices)))
        for day, time, *prices, volume in EXAMPLE_BARS
    ]
    assert rows(daily_report(frame(bars), "2021-04-17")) == EXAMPLE_REPORT


@pytest.mark.parametrize(
    ("bars", "expected"),
    [
        pytest.param(
            [bar("2022-01-03", price=10.0), bar(DAY, price=11.0)],
            (11.0, 11.0, 1, 10.0),
            id="previous opening of any age",
        ),
        pytest.param(
            [
                bar(DAY, "08:00", 1.0, mnemonic=None),
                bar(DAY, end_price=math.nan),
                bar(DAY, price=5.0),
            ],
            (5.0, 5.0, 1, None),
            id="columns that are never reported still drop a bar",
        ),
        pytest.param(
            [bar(DAY, volume=5)] * 2, (10.0, 10.0, 10, None), id="repeats count"
        ),
        pytest.param(
            [bar(DAY, "09:00", 0.545), bar(DAY, "10:00", 0.575)],
            (0.55, 0.57, 2, None),
            id="binary rounding",
        ),
        pytest.param(
            [bar("2022-01-07", price=0.0), bar(DAY, price=4.0)],
            (4.0, 4.0, 1, None),
            id="previous opening of zero",
        ),
        pytest.param(
            [bar("2022-01-07"), bar(DAY, price=math.inf)],
            (math.inf, math.inf, 1, None),
            id="infinite price",
        ),
        pytest.param(
            [bar(DAY, price=8.0), bar(DAY, price=7.0)],
            (7.0, 8.0, 2, None),
            id="tied minute",
        ),
    ],
)
def test_computes_open_close_volume_and_change(frame, bars, expected):
    names = MeasureNames()
    report = daily_report(frame(bars), DAY)
    assert rows(report, names.opening, names.closing, names.volume, names.change) == [
        expected
    ]


def test_empty_input_returns_empty_report_with_all_columns(frame):
    report = daily_report(frame([]), DAY)
    assert (tuple(report.columns), report.count()) == (REPORT_COLUMNS, 0)


def test_missing_column_raises_error(frame):
    with pytest.raises(MissingColumnError, match="end_price"):
        daily_report(frame([bar()]).drop("end_price"))


def test_supports_custom_column_mapping(spark):
    quotes = spark.sql(
        "SELECT * FROM VALUES"
        " ('a', DATE '2022-01-03', 2, 4.0D, 1L), ('a', DATE '2022-01-04', 9, 5.0D, 2L)"
        " AS quotes (`sym.bol`, day, tick, price, size)"
    )
    column_mapping = ColumnMapping(
        "sym.bol", "day", "tick", "price", "price", "price", "size"
    )
    names = MeasureNames("o", "c", "l", "h", "v", "change in %")
    report = daily_report(
        quotes, "2022-01-04", columns=quotes.columns, roles=column_mapping, names=names
    )
    assert report.columns == ["sym.bol", "day", "o", "c", "l", "h", "v", "change in %"]
    assert [row[2:] for row in in_report_order(report).collect()] == [
        (5.0, 5.0, 5.0, 5.0, 2, 25.0)
    ]


def test_report_is_independent_of_input_order_and_partitioning(spark, data_root):
    bars = spark.read.parquet(str(data_root / "sf0.001" / "bars.parquet"))
    shuffled = bars.repartition(7).sortWithinPartitions(rand(1))
    assert rows(daily_report(shuffled)) == rows(daily_report(bars))


def test_round_cents_matches_numpy(spark):
    value = col("id") / 1000
    table = spark.range(-100_000, 100_001).select(value, round_cents(value)).toArrow()
    np.testing.assert_array_equal(table[1], np.round(table[0].to_numpy(), 2))
