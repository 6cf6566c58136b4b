"""Date and time expressions in exchange time.

Values are timezone-naive, and none of these expressions depends on the session time zone.
Malformed strings return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    floor,
    format_string,
    hour,
    inline,
    lit,
    regexp_replace,
    struct,
    substring,
    translate,
    trunc,
    unix_date,
    when,
)

UNDATED = "undated"

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = "[0-5][0-9]"
_LEDGER_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}) ({_HOUR_PATTERN})(:?)({_MINUTE_OR_SECOND_PATTERN})\3({_MINUTE_OR_SECOND_PATTERN})\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_date(text: Column) -> Column:
    """Check that the string is a valid date in strict YYYY-MM-DD format."""
    return text.rlike(rf"\A{_DATE_PATTERN}\z") & text.try_cast("date").isNotNull()


def is_valid_time(text: Column) -> Column:
    """Check that the string is a valid time in strict HH:MM format."""
    return text.rlike(rf"\A{_HOUR_PATTERN}:{_MINUTE_OR_SECOND_PATTERN}\z")


def extract_date_prefix(text: Column) -> Column:
    """Extract a leading YYYY-MM-DD date, e.g. from a file key or ledger row; null if invalid."""
    prefix = substring(text, 1, 10)
    return when(is_valid_date(prefix), prefix)


def date_partition_value(text: Column) -> Column:
    """Return the partition value for a date. All malformed dates map to ``undated``."""
    return when(is_valid_date(text), text).otherwise(UNDATED)


def period_start(date: Column, period: str) -> Column:
    """Truncate a date to its ``day``, ``week`` (starting Monday) or ``month``, as YYYY-MM-DD."""
    day = date.try_cast("date")
    return (day if period == "day" else trunc(day, period)).cast("string")


def explode_periods(date: Column, *periods: str) -> Column:
    """Generate one row with ``period_type`` and ``period_start`` for each given period."""
    rows = [
        struct(
            lit(name).alias("period_type"),
            period_start(date, name).alias("period_start"),
        )
        for name in periods
    ]
    return inline(array(*rows))


def minute_of_day(time: Column) -> Column:
    """Convert an HH:MM time to minutes since midnight."""
    return substring(time, 1, 2).try_cast("int") * 60 + substring(time, 4, 2).try_cast(
        "int"
    )


def slot_start_minute(time: Column, width_minutes: int) -> Column:
    """Return the start minute of the time's fixed-width slot, with slots aligned to midnight."""
    return floor(minute_of_day(time) / width_minutes) * width_minutes


def format_minute_of_day(minute: Column) -> Column:
    """Format minutes since midnight as HH:MM."""
    return format_string("%02d:%02d", floor(minute / 60), minute % 60)


def epoch_minute(date: Column, minute: Column) -> Column:
    """Convert a date and a minute of the day to minutes since 1970-01-01 00:00."""
    return unix_date(date.try_cast("date")).cast("bigint") * 1440 + minute


def floor_minute(timestamp: Column) -> Column:
    """Round a ``timestamp_ntz`` down to an epoch minute."""
    return epoch_minute(timestamp, hour(timestamp) * 60 + F.minute(timestamp))


def ceil_minute(timestamp: Column) -> Column:
    """Round a ``timestamp_ntz`` up to an epoch minute."""
    return floor_minute(timestamp - expr("INTERVAL 1 MICROSECOND")) + 1


def epoch_minute_to_timestamp(minute: Column) -> Column:
    """Convert an epoch minute to a ``timestamp_ntz``."""
    return expr(_EPOCH) + expr("INTERVAL 1 MINUTE") * minute


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two ``timestamp_ntz`` values, rounded down."""
    return floor((end - start).cast("decimal(24, 6)")).cast("bigint")


def ledger_stamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HHMMSS`` for the ledger."""
    return translate(substring(timestamp.cast("string"), 1, 19), ":", "")


def report_stamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYYMMDD_HHMMSS`` for report names."""
    return translate(ledger_stamp(timestamp), " -", "_")


def parse_ledger_timestamp(text: Column) -> Column:
    """Parse a ledger timestamp in ``YYYY-MM-DD HHMMSS`` format, with or without colons."""
    with_colons = regexp_replace(text, _LEDGER_TIMESTAMP_PATTERN, "$1 $2:$4:$5")
    return when(
        text.rlike(_LEDGER_TIMESTAMP_PATTERN), with_colons.try_cast("timestamp_ntz")
    )
