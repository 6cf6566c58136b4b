"""Calendars, date spines and planning of the dates an incremental run reads.

Everything here has at most one row per calendar day regardless of market size, which bounds the
data that is collected or broadcast.
"""

import re
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from dailybars.errors import DateRangeError
from dailybars.functions.dates import extract_date_prefix
from dailybars.schema import LEDGER_DATE_COLUMN

LOOK_BACK = timedelta(days=1)


class RunPlan(NamedTuple):
    """The dates whose files a run reads, and the subset it records in the ledger."""

    to_read: tuple[str, ...]
    to_record: tuple[str, ...]


def parse_date(text: str) -> date:
    """Parse a date in strict YYYY-MM-DD format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise DateRangeError(f"expected a date as YYYY-MM-DD, got {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise DateRangeError(f"{text} is not a calendar day") from error


def date_range(start_date: date, end_date: date) -> tuple[str, ...]:
    """Return every date from ``start_date`` to ``end_date`` inclusive as YYYY-MM-DD."""
    return tuple(
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    )


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return ``date_range`` as a DataFrame with a ``calendar_date`` column."""
    dates = pa.array(date_range(start_date, end_date), pa.string())
    return spark.createDataFrame(pa.table({"calendar_date": dates}))


def build_date_spine(spark: SparkSession, first_date: str, run_date: date) -> DataFrame:
    """Build the initial load's dates, from the look-back day before ``first_date`` to ``run_date``."""
    start_date = parse_date(first_date)
    if start_date > run_date:
        raise DateRangeError(
            f"the first date {start_date} is after the run date {run_date}"
        )
    return build_calendar(spark, start_date - LOOK_BACK, run_date)


def parse_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Parse each ledger row's date into ``calendar_date``, dropping rows without one."""
    entries = ledger.withColumn(
        "calendar_date", extract_date_prefix(col(LEDGER_DATE_COLUMN))
    )
    return entries.filter(col("calendar_date").isNotNull())


def get_recorded_dates(ledger: DataFrame) -> DataFrame:
    """Return the distinct ``calendar_date`` values recorded in the ledger."""
    return parse_ledger_entries(ledger).select("calendar_date").distinct()


def missing_dates(ledger: DataFrame, first_date: str, run_date: date) -> DataFrame:
    """Return each unrecorded ``calendar_date`` from ``first_date`` to ``run_date`` inclusive."""
    spine = build_date_spine(ledger.sparkSession, first_date, run_date)
    expected_dates = spine.filter(col("calendar_date") >= first_date)
    return expected_dates.join(get_recorded_dates(ledger), "calendar_date", "left_anti")


def find_earliest_missing_date(
    ledger: DataFrame, first_date: str, run_date: date
) -> DataFrame:
    """Return one row with the earliest of ``missing_dates``, or with null if none are missing."""
    missing = missing_dates(ledger, first_date, run_date)
    return missing.agg(F.min("calendar_date").alias("calendar_date"))


def plan_run(
    ledger: DataFrame,
    first_date: str,
    run_date: date,
    reprocess_from: str | None = None,
) -> RunPlan:
    """Plan to read every date from the day before the earliest missing one, recorded or not.

    The look-back day supplies the previous opening price and picks up late-arriving bars. Dates
    on or after ``reprocess_from`` count as missing. The plan is empty if no dates are missing.
    """
    if reprocess_from is not None:
        ledger = ledger.filter(
            col(LEDGER_DATE_COLUMN) < parse_date(reprocess_from).isoformat()
        )
    (earliest_missing,) = find_earliest_missing_date(
        ledger, first_date, run_date
    ).first()
    if earliest_missing is None:
        return RunPlan((), ())
    to_read = date_range(parse_date(earliest_missing) - LOOK_BACK, run_date)
    return RunPlan(to_read, tuple(day for day in to_read if day >= first_date))


def describe_plan(ledger: DataFrame, first_date: str, run_date: date) -> DataFrame:
    """Return the date spine with ``recorded``, ``to_read`` and ``to_record`` flags."""
    plan = plan_run(ledger, first_date, run_date)
    calendar_date = col("calendar_date")
    recorded = get_recorded_dates(ledger).withColumn("recorded", lit(True))
    spine = build_date_spine(ledger.sparkSession, first_date, run_date)
    days = spine.join(recorded, "calendar_date", "left").fillna({"recorded": False})
    return days.withColumns(
        {name: calendar_date.isin(*dates) for name, dates in plan._asdict().items()}
    )


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Build a broadcast calendar of distinct ``trade_date`` values in valid bars or their summaries.

    Each row has a zero-based ``day_number``, the adjacent trading days ``day_before`` and
    ``day_after``, and the calendar-wide ``day_count`` and ``last_market_day``.
    """
    dates = sorted(day for (day,) in df.select("trade_date").distinct().collect())
    calendar = {
        "trade_date": pa.array(dates, pa.string()),
        "day_number": pa.array(range(len(dates)), pa.int32()),
        "day_before": pa.array([None, *dates][:-1], pa.string()),
        "day_after": pa.array([*dates, None][1:], pa.string()),
        "day_count": pa.array([len(dates)] * len(dates), pa.int64()),
        "last_market_day": pa.array(dates[-1:] * len(dates), pa.string()),
    }
    return broadcast(df.sparkSession.createDataFrame(pa.table(calendar)))
