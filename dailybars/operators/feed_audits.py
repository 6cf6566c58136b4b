"""Completeness and timeliness checks for feed files, and ledger reconciliation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    lit,
    posexplode,
    sequence,
    size,
    weekday,
    when,
    zeroifnull,
)

from dailybars.functions import csv_text
from dailybars.functions.bars import all_of, is_complete
from dailybars.functions.dates import (
    epoch_minute,
    extract_date_prefix,
    epoch_minute_to_timestamp,
    seconds_between,
    parse_ledger_timestamp,
)
from dailybars.operators.calendars import build_calendar, parse_ledger_entries
from dailybars.operators.frames import with_columns_evaluated_once
from dailybars.schema import BAR_FIELDS, LEDGER_TIMESTAMP_COLUMN, REQUIRED_COLUMNS
from dailybars.sources.feed import Feed


def infer_feed_schemas(feed: Feed) -> DataFrame:
    """Count present and missing values and infer the data type of each column in each file.

    Lines with unparseable numbers are included, since they cause a column to be inferred as text.
    ``header_complete`` indicates whether the file has every column that the report requires.
    """
    layouts = feed.layouts()
    cells = col("cells")
    column_count = size("column_names")
    lines = feed.below_headers(feed.split_lines(layouts)).filter(
        (col("line_text") != "")
        & csv_text.has_valid_quoting(cells)
        & (csv_text.cell_count(cells) <= column_count)
    )
    indexed = lines.withColumn("index", explode(sequence(lit(0), column_count - 1)))
    raw_cells = indexed.withColumn("raw", csv_text.cell_at(cells, col("index")))
    values = with_columns_evaluated_once(
        raw_cells, {"cell": csv_text.null_if_missing("raw")}
    )
    profiles = values.groupBy("file_key", "index").agg(
        count("cell").alias("present_values"),
        count_if(col("cell").isNull()).alias("missing_values"),
        csv_text.inferred_type("cell").alias("inferred_type"),
    )

    required_headers = [
        field.csv_name for field in BAR_FIELDS if field.name in REQUIRED_COLUMNS
    ]
    has_required = all_of(
        array_contains("column_names", name) for name in required_headers
    )
    header_fields = layouts.select(
        "file_key",
        posexplode("column_names").alias("index", "column_name"),
        has_required.alias("header_complete"),
    )
    return header_fields.join(profiles, ["file_key", "index"], "left").select(
        "file_key",
        (col("index") + 1).alias("column_position"),
        "column_name",
        zeroifnull("present_values").alias("present_values"),
        zeroifnull("missing_values").alias("missing_values"),
        coalesce("inferred_type", lit("empty")).alias("inferred_type"),
        "header_complete",
    )


def find_late_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the dated files delivered after the ``last_processed_at`` of their ``file_date``."""
    processed_dates = (
        parse_ledger_entries(ledger)
        .groupBy(col("calendar_date").alias("file_date"))
        .agg(
            F.max(parse_ledger_timestamp(col(LEDGER_TIMESTAMP_COLUMN))).alias(
                "last_processed_at"
            )
        )
    )
    return (
        files.withColumn("file_date", extract_date_prefix(col("file_key")))
        .join(processed_dates, "file_date")
        .filter(col("delivered_at") > col("last_processed_at"))
    )


def summarize_late_files(feed: Feed, ledger: DataFrame) -> DataFrame:
    """Return the count and volume of complete bars per late file. Only late files are parsed."""
    late_feed = feed.narrowed_to(find_late_files(feed.files, ledger))
    missed_totals = (
        late_feed.bars()
        .filter(is_complete())
        .groupBy("file_key")
        .agg(
            count("*").alias("missed_bars"),
            F.sum("traded_volume").alias("missed_volume"),
        )
    )
    late_files = late_feed.files.select(
        "file_key", "file_date", "delivered_at", "last_processed_at"
    )
    return late_files.join(missed_totals, "file_key", "left").fillna(
        0, ["missed_bars", "missed_volume"]
    )


def audit_feed_completeness(
    feed: Feed, start_date: date, end_date: date, hours: range = range(8, 17)
) -> DataFrame:
    """Report file status, delivery delay, and bar and security counts per weekday trading hour."""
    calendar = build_calendar(feed.files.sparkSession, start_date, end_date)
    expected_files = (
        calendar.filter(weekday("calendar_date") < 5)
        .select(
            col("calendar_date").alias("file_date"),
            explode(lit(list(hours))).alias("file_hour"),
        )
        .withColumn(
            "file_key",
            format_string("%1$s/%1$s_BARS_%2$02d.csv", "file_date", "file_hour"),
        )
    )

    hourly_feed = feed.narrowed_to(
        feed.files.join(expected_files.select("file_key"), "file_key")
    )
    parsed = hourly_feed.below_headers(hourly_feed.parsed_lines()).filter(
        col("line_text") != ""
    )
    isin = when(col("problem").isNull() & is_complete(), col("isin"))
    file_stats = (
        parsed.groupBy("file_key", isin.alias("isin"))
        .count()
        .groupBy("file_key")
        .agg(
            F.sum(when(col("isin").isNotNull(), col("count"))).alias("complete_bars"),
            count("isin").alias("securities"),
        )
    )
    file_state = (
        when(col("delivered_at").isNull(), "absent")
        .when(col("securities").isNull(), "empty")
        .when(col("securities") == 0, "unusable")
        .otherwise("ok")
    )
    hour_end = epoch_minute_to_timestamp(
        epoch_minute(col("file_date"), (col("file_hour") + 1) * 60)
    )
    return (
        expected_files.join(hourly_feed.files, "file_key", "left")
        .join(file_stats, "file_key", "left")
        .select(
            "file_date",
            "file_hour",
            file_state.alias("file_state"),
            zeroifnull("complete_bars").alias("complete_bars"),
            zeroifnull("securities").alias("securities"),
            seconds_between(hour_end, col("delivered_at")).alias("delay_seconds"),
        )
    )


def reconcile_ledger(ledger: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ledger and published report counts per date, and which sources contain the date."""
    ledger_stats = (
        parse_ledger_entries(ledger)
        .groupBy(col("calendar_date").alias("trade_date"))
        .agg(count("*").alias("ledger_rows"))
    )
    report_stats = reports.groupBy("trade_date").agg(
        count_distinct("report_key").alias("reports"),
        count("*").alias("report_rows"),
        count_distinct("isin").alias("securities"),
        F.max("report_key").alias("latest_report_key"),
    )
    match_status = (
        when(col("reports").isNull(), "ledger_only")
        .when(col("ledger_rows").isNull(), "report_only")
        .otherwise("both")
    )
    return (
        ledger_stats.join(report_stats, "trade_date", "full")
        .withColumn("finding", match_status)
        .fillna(0)
    )
