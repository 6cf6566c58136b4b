"""Individual steps of the report job, exposed as queries over the historical dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dailybars.functions import numbers
from dailybars.functions.dates import is_valid_date, ledger_stamp, report_stamp
from dailybars.jobs import report_job
from dailybars.operators import calendars, daily, frames
from dailybars.plans.reports import bars_with_open_close, daily_report
from dailybars.plans.site import Site
from dailybars.plans.timeline import FIRST_REPORT_DATE, LATEST_MONTH, RUN_TIME
from dailybars.schema import BAR_COLUMNS, REQUIRED_COLUMNS, SECURITY_DAY_KEYS
from dailybars.scratch import scratch_folder
from dailybars.sources import files
from dailybars.sources.dataset import load_bars, load_dated_feed_bars, load_table
from dailybars.sources.reports import read_reports
from dailybars.sources.storage import escape_glob


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published reports as CSV and read them back with schema inference."""
    reports = load_table(spark, data_dir, "published_reports")
    return files.read_files(
        spark,
        _write_temp_files(reports, "csv"),
        "csv",
        blank_types=dict(reports.dtypes),
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published reports from Parquet using the stored schema."""
    return files.read_files(spark, f"{data_dir}/published_reports.parquet", "parquet")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report as CSV with a header and read it back."""
    report = daily_report(spark, data_dir)
    raw_df = files.read_csv_text(
        spark, [escape_glob(_write_temp_files(report, "csv"))], report.columns
    )
    return raw_df.select(*(col(name).cast(dtype) for name, dtype in report.dtypes))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report as Parquet and read it back."""
    return files.read_files(
        spark, _write_temp_files(daily_report(spark, data_dir), "parquet"), "parquet"
    )


def sink_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily report after trying to overwrite it with an empty Sunday report."""
    path = f"{scratch_folder(spark, 'files')}/report.parquet"
    files.replace_files(daily_report(spark, data_dir), path)
    sunday_bars = load_bars(spark, data_dir).filter(col("trade_date") == "2022-01-09")
    files.write_files(daily.daily_report(sunday_bars), path, "parquet")
    return files.read_files(spark, path, "parquet")


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily report under its run timestamp and read it back."""
    target = Site(spark, data_dir).target
    report_job.publish_report(daily_report(spark, data_dir), target, RUN_TIME)
    return read_reports(spark, target)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive and feed bars by column name; ``file_key`` is null for archive rows."""
    sources = [load_bars(spark, data_dir), load_dated_feed_bars(spark, data_dir)]
    return frames.union_by_name(sources).select(
        "file_key", *BAR_COLUMNS, "delivered_at"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bar columns required by the report."""
    return frames.project_columns(load_bars(spark, data_dir), REQUIRED_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bars with a missing value in any required column."""
    return frames.drop_incomplete_rows(project_columns(spark, data_dir))


def opening_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bar with its security's first start price of the day."""
    return bars_with_open_close(spark, data_dir).select(
        *REQUIRED_COLUMNS, "opening_price"
    )


def closing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bar with its security's last start price of the day."""
    return bars_with_open_close(spark, data_dir).select(
        *REQUIRED_COLUMNS, "closing_price"
    )


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars into unrounded OHLCV values per security and day."""
    daily_summary = daily.summarize_complete_bars(load_bars(spark, data_dir))
    return daily_summary.select(
        *SECURITY_DAY_KEYS, *daily.SUMMARY_PRICES, "total_volume"
    )


def previous_day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily open alongside the open of the security's previous trading day."""
    open_prices = daily_ohlcv(spark, data_dir).select(*SECURITY_DAY_KEYS, "open_price")
    return daily.with_previous_open(open_prices)


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded percent change from the previous open to the current open."""
    change = numbers.percent_change(col("open_price"), col("previous_open"))
    open_prices = previous_day_price(spark, data_dir)
    return open_prices.withColumn("change_pct", numbers.finite_or_null(change))


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the daily prices to the nearest cent."""
    rounded = {name: numbers.round_cents(col(name)) for name in daily.SUMMARY_PRICES}
    return daily_ohlcv(spark, data_dir).withColumns(rounded)


def filter_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter opening prices to the latest month, preserving the first day's previous open."""
    return daily.from_date(previous_day_price(spark, data_dir), LATEST_MONTH)


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the daily report by security and date, ascending."""
    return daily.in_report_order(daily_report(spark, data_dir))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct delivery time as a run date, ledger timestamp and report timestamp."""
    delivered_at = col("delivered_at")
    return (
        load_bars(spark, data_dir)
        .select(delivered_at)
        .distinct()
        .select(
            delivered_at,
            delivered_at.cast("date").cast("string").alias("run_date"),
            ledger_stamp(delivered_at).alias("ledger_stamp"),
            report_stamp(delivered_at).alias("report_stamp"),
        )
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date spine for a full reload of the archive, including the lookback day."""
    dated_bars = load_bars(spark, data_dir).filter(is_valid_date(col("trade_date")))
    min_date, max_date = dated_bars.agg(
        F.min("trade_date"), F.max("trade_date")
    ).first()
    if min_date is None:
        return frames.empty_frame(spark, "calendar_date string")
    return calendars.build_date_spine(spark, min_date, calendars.parse_date(max_date))


def distinct_processed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates recorded in the ledger."""
    return calendars.get_recorded_dates(load_table(spark, data_dir, "load_ledger"))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that are due for processing but missing from the ledger."""
    ledger = load_table(spark, data_dir, "load_ledger")
    return calendars.missing_dates(ledger, FIRST_REPORT_DATE, RUN_TIME.date())


def earliest_missing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date the next run resumes from, or null if no date is missing."""
    ledger = load_table(spark, data_dir, "load_ledger")
    return calendars.find_earliest_missing_date(
        ledger, FIRST_REPORT_DATE, RUN_TIME.date()
    )


def _write_temp_files(rows: DataFrame, file_format: str) -> str:
    path = f"{scratch_folder(rows.sparkSession, 'files')}/table.{file_format}"
    files.replace_files(rows, path, file_format)
    return path
