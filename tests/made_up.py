"""Synthetic market data for tests, much of it intentionally malformed."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dailybars.schema import BAR_FIELDS, PRICE_COLUMNS, REPORT_COLUMNS, REPORT_TYPES

_ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
_DELIVERED_AT_FIELD = ("delivered_at", pa.timestamp("us"))

BAR_ARROW_SCHEMA = pa.schema(
    [
        *((field.name, _ARROW_TYPES[field.data_type]) for field in BAR_FIELDS),
        _DELIVERED_AT_FIELD,
    ]
)
SCHEMAS = {
    "bars": BAR_ARROW_SCHEMA,
    "feed_files": pa.schema(
        [("file_key", pa.string()), ("header_line", pa.string()), _DELIVERED_AT_FIELD]
    ),
    "feed_lines": pa.schema(
        [("line_id", pa.int64()), ("file_key", pa.string()), ("line_text", pa.string())]
    ),
    "load_ledger": pa.schema(
        [("source_data", pa.string()), ("datetime_of_processing", pa.string())]
    ),
    "published_reports": pa.schema(
        [
            ("report_key", pa.string()),
            *zip(REPORT_COLUMNS, map(_ARROW_TYPES.get, REPORT_TYPES)),
        ]
    ),
    "corporate_actions": pa.schema(
        {
            **dict.fromkeys(("notice_id", "action_id"), pa.int64()),
            "announced_at": pa.timestamp("us"),
            **dict.fromkeys(("isin", "action_type", "effective_date"), pa.string()),
            **dict.fromkeys(("new_shares", "old_shares"), pa.int64()),
            "cash_amount": pa.float64(),
            "cancelled": pa.bool_(),
        }
    ),
}

HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"


def bar(
    day="2022-01-04", time="09:00", price=10.0, volume=1, isin="XX0000000001", **changes
):
    """Build a bar record, by default with equal OHLC prices and a very late delivery time."""
    return {
        "isin": isin,
        "mnemonic": "XX",
        "security_desc": "EXAMPLE AG",
        "security_type": "Common stock",
        "currency": "EUR",
        "security_id": 1,
        "trade_date": day,
        "bar_time": time,
        **dict.fromkeys(PRICE_COLUMNS, price),
        "traded_volume": volume,
        "number_of_trades": 1,
        "delivered_at": datetime(2022, 4, 30),
        **changes,
    }


def make_delivered_bar(
    day="2022-01-04", time="09:00", *args, minutes_late=5.0, **changes
):
    """Build a bar record delivered `minutes_late` minutes after its event time."""
    delivered_at = datetime.fromisoformat(f"{day} {time}") + timedelta(
        minutes=minutes_late
    )
    return bar(day, time, *args, delivered_at=delivered_at, **changes)


def notice(notice_id, action_id, day, new_shares=2, old_shares=1, **changes):
    """Build a corporate action notice for a stock split."""
    return {
        "notice_id": notice_id,
        "action_id": action_id,
        "announced_at": datetime(2021, 12, 1),
        "isin": "XX0000000001",
        "action_type": "split",
        "effective_date": day,
        "new_shares": new_shares,
        "old_shares": old_shares,
        "cash_amount": None,
        "cancelled": None,
        **changes,
    }


def weekdays(count: int, start_date: date = date(2022, 1, 3)) -> list[str]:
    days = (start_date + timedelta(days=offset) for offset in range(2 * count + 7))
    return [day.isoformat() for day in days if day.weekday() < 5][:count]


def bars_from_returns(returns_by_isin: dict) -> list[dict]:
    """Build one bar per ISIN and weekday, compounding prices from the given daily returns."""
    bars = []
    for isin, returns in returns_by_isin.items():
        price = 100.0
        for day, daily_return in zip(weekdays(len(returns) + 1), [0.0, *returns]):
            price *= 1 + daily_return
            bars.append(bar(day, price=price, isin=isin))
    return bars


def write_files(
    output_dir: Path, files: dict[str, list[str]], line_terminator: str = "\n"
) -> str:
    """Write each list of lines to its relative path and return the output directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for key, lines in files.items():
        (output_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / key).write_bytes(
            "".join(line + line_terminator for line in lines).encode()
        )
    return str(output_dir)


def write_empty_history(output_dir: Path) -> Path:
    for name, schema in SCHEMAS.items():
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return output_dir


def write_edge_case_history(output_dir: Path) -> Path:
    """Write a small version of each table, covering every edge case its format allows."""
    feed = _edge_case_feed()
    lines = [(key, line) for key, (_, _, *body) in feed.items() for line in body]
    lines.append(("2022-04-05/unlisted.csv", _make_csv_line("2022-04-05")))
    rows_by_table = {
        "bars": [
            [row[name] for name in BAR_ARROW_SCHEMA.names] for row in _edge_case_bars()
        ],
        "feed_files": [
            (key, header, delivered_at)
            for key, (delivered_at, header, *_) in feed.items()
        ],
        "feed_lines": [(3 * index - 50, *line) for index, line in enumerate(lines)][
            ::-1
        ],
        "load_ledger": _edge_case_ledger(),
        "published_reports": _edge_case_reports(),
        "corporate_actions": [row.values() for row in _edge_case_notices()],
    }
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows_by_table[name]], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def _edge_case_bars() -> list[dict]:
    rng = random.Random(7)
    # The last two ISINs sort in opposite orders by code point and by UTF-16 code unit.
    isins = [
        "XX0000000001",
        "XX0000000002",
        "xx0000000002",
        " XX1 ",
        "",
        "NA",
        "\uffee",
        "\U0001f4c8",
    ]
    bars = []
    for index, isin in enumerate(isins):
        price = 10.0 + index
        for day in weekdays(70, date(2021, 12, 29)):
            for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6])):
                price = round(price * math.exp(rng.gauss(0, 0.015)), 3)
                hour = rng.choice([8, 9, 9 + index])
                minute = rng.choice([0, 1, 30, 31, 59])
                bars.append(
                    make_delivered_bar(
                        day,
                        f"{hour:02d}:{minute:02d}",
                        price,
                        rng.choice([0, 1, 5, 20, 400]),
                        isin,
                        minutes_late=rng.choice(
                            [-90, 0, 0.001, 3, 61, 120, 120.001, 3000, 50000]
                        ),
                        end_price=round(price * rng.uniform(0.99, 1.01), 3),
                        min_price=round(price * 0.992, 3),
                        max_price=round(price * 1.008, 3),
                        mnemonic=rng.choice(["XX"] * 8 + ["xx", "NA"]),
                        security_id=rng.choice(
                            [None, index // 2, index // 2, 10 + index]
                        ),
                        security_type=rng.choice(["ETF", "etf", None, ""]),
                        currency=rng.choice(["EUR", "EUR", "EUR", "USD", None]),
                        number_of_trades=rng.choice([None, 2]),
                    )
                )
    bars += [
        make_delivered_bar(day, "12:00", 0.1, 0, "CONSTANT", security_id=None)
        for day in weekdays(64)
    ]
    bars += [
        make_delivered_bar(day, "12:00", 2.0**n, 1, "DOUBLING", security_id=None)
        for n, day in enumerate(weekdays(45))
    ]

    edge_cases = [{name: None} for name in BAR_ARROW_SCHEMA.names[:-1]]
    prices = (math.nan, math.inf, -math.inf, 0.0, -3.0, 1000.0, 0.1 + 0.2)
    edge_cases += [{name: value} for name in PRICE_COLUMNS for value in prices]
    edge_cases += [{"traded_volume": value} for value in (-5, 2**40)]
    edge_cases += [
        {"bar_time": time}
        for time in ("9.05", "24:00", "09:60", "09:05:00", "09:05\n", "", "٠٩:٠٥")
    ]
    edge_cases += [
        {"trade_date": day}
        for day in (
            "14.02.2022",
            "2022-02-30",
            "2022-02-1",
            "2022-02-10 ",
            "2022-02-10\n",
            "a/b=c",
            "",
            "2031-05-05",
        )
    ]
    edge_cases += [
        {"security_desc": text}
        for text in (
            'A, "B"',
            " ",
            "\n",
            "a\r\nb",
            "a\rb",
            "\\",
            '\\"',
            '"',
            '""',
            "#",
            "null",
            "é" * 5000,
            "\0x",
        )
    ]
    edge_cases += [
        {"bar_time": "00:00", "start_price": price} for price in (0.0, math.inf)
    ]
    bars += [
        {**rng.choice(bars[:1000]), **overrides}
        for overrides in edge_cases
        for _ in range(2)
    ]
    bars += [
        {**row, "delivered_at": row["delivered_at"] + timedelta(days=40)}
        for row in bars[:1000:25]
    ]
    bars += bars[::30]

    dst_transition_times = [
        ("2022-03-26", "23:45"),
        ("2022-03-27", "00:15"),
        ("2022-03-27", "02:30"),
        ("2022-03-27", "03:01"),
    ]
    bars += [
        make_delivered_bar(day, time, 50.0 + 3 * n)
        for n, (day, time) in enumerate(dst_transition_times)
    ]
    bars.append(bar("1969-12-31", "23:59", isin="XX0000000002"))
    rng.shuffle(bars)
    return bars


def _make_csv_line(
    day: str,
    time: str = "09:00",
    price: str = "10",
    volume: str = "1",
    isin: str = "XX1",
) -> str:
    return f"{isin},XX,{day},{time},{price},{price},1,99,{volume}"


def _edge_case_feed() -> dict[str, list]:
    """Return a mapping of file key to [delivery time, header, *data lines]."""
    feed = {}
    for index, day in enumerate(weekdays(18, date(2022, 3, 30))):
        delivered_at = datetime.fromisoformat(day) + timedelta(
            hours=9, seconds=index * 1.5 - 5.25
        )
        lines = [
            _make_csv_line(day, "08:10", f"{10 + index}.575"),
            _make_csv_line(day, "08:20", "7", isin='"X, ""2"" "'),
        ]
        feed[f"{day}/{day}_BARS_08.csv"] = [delivered_at, HEADER, *lines]

    day = "2022-04-11"
    decimals = ["+1.", "-.5", "1e2", "1E-2", " 3 ", '" 4"', "1e999", "0", '"NA"', ""]
    decimals += ['"12,5"', "inf", "1d", "0x1p3", ".", " ", " NA", "\t1"]
    integers = ["+7", "-7", "007", "7.0", " 7.0 ", "#N/A N/A"]
    integers += ["7.00", "7.", "7.5", "1e3", "8 pcs", "9223372036854775808", "٧"]
    csv_edge_cases = [
        'X"1',
        '"X"1',
        '"X1',
        ' "X1"',
        '"X1" ',
        '"""',
        '""""',
        '""',
        "#X",
        "X\r1",
        "X\u20281",
    ]
    edge_case_files = {
        f"{day}/{day}_BARS_09.csv": [
            HEADER,
            *(_make_csv_line(day, price=text, isin="NUMBERS") for text in decimals),
        ],
        f"{day}/{day}_BARS_10.csv": [
            HEADER,
            *(_make_csv_line(day, volume=text) for text in integers),
        ],
        f"{day}/{day}_BARS_11.csv": [
            HEADER,
            *(_make_csv_line(day, isin=text) for text in csv_edge_cases),
        ],
        f"{day}/{day}_BARS_12.csv": [
            HEADER,
            "",
            " ",
            ",",
            "XX1,XX",
            HEADER,
            HEADER,
            _make_csv_line(day) + ",",
            _make_csv_line(day) + "\r",
        ],
        f"{day}/{day}_BARS_13.csv": [HEADER, "", ""],
        f"{day}/{day}_BARS_14.csv": [HEADER],
        f"{day}/no header.csv": ["", "", "text", "a,b"],
        f"{day}/deep/er/100% [a+b] {{ü}}*.csv": [
            HEADER,
            _make_csv_line("2022-04-04"),
            _make_csv_line("11.04.2022"),
            _make_csv_line("31.03.2022"),
        ],
        f"{day}/part=1/quoted.txt": [
            ",".join(f'"{name}"' for name in HEADER.split(",")),
            _make_csv_line(day),
        ],
        f"{day}_resend/twice.csv": [
            f'{HEADER},StartPrice,"a,""b""",',
            _make_csv_line(day) + ",text,1,2",
        ],
        f"{day}.csv": [
            "isin," + ",".join(reversed(HEADER.split(","))),
            f"x,5,9,1,3,4,10:00,{day},XX,XX3",
        ],
        f"{day}/_late/.hidden 09:00.csv": [HEADER, _make_csv_line(day, volume="77")],
        f"{day}/../../outside.csv": [HEADER, _make_csv_line(day, volume="88")],
        "_SUCCESS": [""],
        "2022-04-31/no_such_day.csv": [HEADER, _make_csv_line(day)],
        "2022-04-25/future.csv": [HEADER, _make_csv_line("2022-04-25")],
        "staging/waiting.csv": [HEADER, _make_csv_line(day)],
        "Staging/other_case.csv": [HEADER, _make_csv_line(day)],
    }
    for index, (key, lines) in enumerate(edge_case_files.items()):
        feed[key] = [datetime(2022, 4, 11, 12) + timedelta(hours=5 * index), *lines]
    return feed


def _edge_case_ledger() -> list[tuple]:
    rows = [
        (f"2022-04-{day:02d}", f"2022-04-{day:02d} 190000")
        for day in (1, 1, 2, 4, 5, 6, 8, 11)
    ]
    rows += [
        ("2022-04-03 00:00:00", None),
        ("2022-04-12T08", "2022-04-12 08:00:00"),
        ("2021-09-02", "x"),
    ]
    malformed_timestamps = (
        "2022-04-13 240000",
        "2022-04-13 08:0000",
        "2022-02-30 080000",
        " 2022-04-13 080000",
    )
    rows += [("2022-04-13", timestamp) for timestamp in malformed_timestamps]
    malformed_dates = (
        None,
        "",
        "NA",
        " 2022-04-07",
        "2022-4-7",
        "2022-04-31",
        'see "note",\nnext line',
        "a\r\nb",
    )
    return rows + [(text, text) for text in malformed_dates]


def _edge_case_notices() -> list[dict]:
    edge_cases = [
        {"isin": None},
        {"action_type": "dividend"},
        {"effective_date": "2022-02-30"},
        {"old_shares": 0},
        {"new_shares": None},
        {"cancelled": True},
    ]
    return [
        *(notice(n, n, "2022-02-01") for n in range(len(edge_cases))),
        *(
            {**notice(10 + n, n, "2022-02-01"), **overrides}
            for n, overrides in enumerate(edge_cases)
        ),
        *[notice(20, 20, "2022-02-05", 3, 2, cancelled=False)] * 2,
        notice(21, 21, "2022-02-15", 1, 10, isin="NA"),
        notice(22, 22, "2022-02-15", isin="NA"),
        notice(23, 23, "2022-03-01", isin="", announced_at=datetime(2022, 1, 1)),
        notice(24, 23, "2022-03-01", isin="", cancelled=True),
        notice(25, 25, "2030-01-01", isin="unlisted"),
    ]


def _edge_case_reports() -> list[tuple]:
    rng = random.Random(11)
    prices = [1.5, 1.5, 1.5, 0.0, 2.25, math.nan, math.inf]
    return [
        (
            f"report1/daily_report1_202109{run:02d}_190000.parquet",
            isin,
            day,
            *(rng.choice(prices) for _ in range(4)),
            rng.choice([10, 10, 12]),
            rng.choice([None, math.nan, math.inf, -math.inf, 1.0 * run]),
        )
        for run in range(1, 6)
        for isin in ("XX0000000001", "XX1", " xx1")
        for day in (
            "2021-09-01",
            "2021-09-02",
            "01.09.2021",
            "2022-01-04",
            "2022-04-04",
        )
        if rng.random() < 0.7
    ]


# Five-day worked example: (date, time, start price, end price, min price, max price, volume).
EXAMPLE_BARS = [
    ("2021-04-15", "12:00", 20.19, 18.45, 18.20, 20.33, 877),
    ("2021-04-16", "15:00", 18.27, 21.19, 18.27, 21.34, 987),
    ("2021-04-17", "13:00", 20.21, 18.27, 18.21, 20.42, 633),
    ("2021-04-17", "14:00", 18.27, 21.19, 18.27, 21.34, 455),
    ("2021-04-18", "07:00", 20.58, 19.27, 18.89, 20.58, 9066),
    ("2021-04-18", "08:00", 19.27, 21.14, 19.27, 21.14, 1220),
    ("2021-04-19", "07:00", 23.58, 23.58, 23.58, 23.58, 1035),
    ("2021-04-19", "08:00", 23.58, 24.22, 23.31, 24.34, 1028),
    ("2021-04-19", "09:00", 24.22, 22.21, 22.21, 25.01, 1523),
]
# Expected report for EXAMPLE_BARS from 2021-04-17 onwards, for security XX1.
EXAMPLE_REPORT = [
    ("XX1", "2021-04-17", 20.21, 18.27, 18.21, 21.34, 1088, 10.62),
    ("XX1", "2021-04-18", 20.58, 19.27, 18.89, 21.14, 10286, 1.83),
    ("XX1", "2021-04-19", 23.58, 24.22, 22.21, 25.01, 3586, 14.58),
]
