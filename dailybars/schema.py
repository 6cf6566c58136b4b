"""Schemas and column names for minute bars, the ledger and the daily report."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A feed column definition: table column name, CSV header name and Spark data type."""

    name: str
    csv_name: str
    data_type: str


# Feed columns, in the order the exchange normally sends them.
BAR_FIELDS = (
    Field("isin", "ISIN", "string"),
    Field("mnemonic", "Mnemonic", "string"),
    Field("security_desc", "SecurityDesc", "string"),
    Field("security_type", "SecurityType", "string"),
    Field("currency", "Currency", "string"),
    Field("security_id", "SecurityID", "bigint"),
    Field("trade_date", "Date", "string"),
    Field("bar_time", "Time", "string"),
    Field("start_price", "StartPrice", "double"),
    Field("max_price", "MaxPrice", "double"),
    Field("min_price", "MinPrice", "double"),
    Field("end_price", "EndPrice", "double"),
    Field("traded_volume", "TradedVolume", "bigint"),
    Field("number_of_trades", "NumberOfTrades", "bigint"),
)
BAR_COLUMNS = tuple(field.name for field in BAR_FIELDS)
_BAR_TYPES = {name: dtype for name, _, dtype in BAR_FIELDS} | {
    "delivered_at": "timestamp_ntz"
}


def build_ddl(bar_columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given bar columns."""
    return ", ".join(f"{name} {_BAR_TYPES[name]}" for name in bar_columns)


BAR_SCHEMA = build_ddl(BAR_COLUMNS)
DELIVERED_BAR_SCHEMA = build_ddl([*BAR_COLUMNS, "delivered_at"])

PRICE_COLUMNS = ("start_price", "end_price", "min_price", "max_price")
REQUIRED_COLUMNS = (
    "isin",
    "mnemonic",
    "trade_date",
    "bar_time",
    *PRICE_COLUMNS,
    "traded_volume",
)
# Bars that match on all of these columns are duplicates.
BAR_DEDUP_KEYS = (*REQUIRED_COLUMNS, "security_id")
SECURITY_DAY_KEYS = ("isin", "trade_date")

# Ledger columns: the processed date and the timestamp of the run that processed it.
LEDGER_DATE_COLUMN = "source_data"
LEDGER_TIMESTAMP_COLUMN = "datetime_of_processing"


@dataclass(frozen=True)
class ColumnMapping:
    """Source column names for the daily report's inputs."""

    isin: str = "isin"
    trade_date: str = "trade_date"
    bar_time: str = "bar_time"
    start_price: str = "start_price"
    min_price: str = "min_price"
    max_price: str = "max_price"
    traded_volume: str = "traded_volume"


@dataclass(frozen=True)
class MeasureNames:
    """Output column names for the daily report's six measures."""

    opening: str = "opening_price_eur"
    closing: str = "closing_price_eur"
    low: str = "minimum_price_eur"
    high: str = "maximum_price_eur"
    volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_pct"


REPORT_MEASURES = astuple(MeasureNames())
REPORT_BASE_MEASURES = REPORT_MEASURES[:-1]
REPORT_CHANGE_COLUMN = MeasureNames.change
REPORT_COLUMNS = (*SECURITY_DAY_KEYS, *REPORT_MEASURES)
REPORT_TYPES = (
    "string",
    "string",
    "double",
    "double",
    "double",
    "double",
    "bigint",
    "double",
)
REPORT_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in zip(REPORT_COLUMNS, REPORT_TYPES)
)
