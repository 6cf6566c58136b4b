"""Standalone feed ingestion and ledger queries."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.jobs.feed_conversion import ConvertedFeed
from dailybars.operators.calendars import (
    LOOK_BACK,
    date_range,
    describe_plan,
    parse_date,
)
from dailybars.plans.site import Site
from dailybars.plans.timeline import FIRST_REPORT_DATE, RUN_TIME
from dailybars.sources import ledger
from dailybars.sources.feed import extract_dates
from dailybars.sources.files import list_files

_PREFIXES = ("2022-", "2022-04-11", "2022-04-11/", "staging/", "2022-04-16")
_FIRST_RUN_DATES = date_range(
    parse_date(FIRST_REPORT_DATE) - LOOK_BACK, RUN_TIME.date()
)


def list_files_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files that match a sample of raw key prefixes."""
    return list_files(spark, Site(spark, data_dir).with_feed().source.folder, _PREFIXES)


def extract_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars from all CSV files in the initial load into one typed DataFrame."""
    return extract_dates(
        spark, Site(spark, data_dir).with_feed().source.folder, _FIRST_RUN_DATES
    )


def feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all source files to Parquet and return a per-file line count reconciliation."""
    site = Site(spark, data_dir).with_feed()
    converted = ConvertedFeed(spark, f"{site.folder}/converted")
    converted.load(site.source.folder)
    return converted.balance()


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captured ledger to CSV and read it back."""
    return ledger.read_ledger(
        spark, Site(spark, data_dir).with_ledger().target.ledger_path
    )


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that the next run would read and record (dry run)."""
    return describe_plan(
        read_ledger(spark, data_dir), FIRST_REPORT_DATE, RUN_TIME.date()
    )


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dates of a full reload to the captured ledger and return the result."""
    path = Site(spark, data_dir).with_ledger().target.ledger_path
    dates = [date for date in _FIRST_RUN_DATES if date >= FIRST_REPORT_DATE]
    ledger.append_ledger(spark, path, dates, RUN_TIME)
    return ledger.read_ledger(spark, path)
