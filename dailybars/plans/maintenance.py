"""Table maintenance: initial loads from partial history, followed by upserts and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from dailybars.jobs.attribute_history import AttributeHistory
from dailybars.jobs.bar_archive import BarArchive, export_bars, read_csv_export
from dailybars.jobs.current_report import CurrentReport
from dailybars.jobs.report_table import ReportTable
from dailybars.plans.site import Site
from dailybars.plans.timeline import LATEST_MONTH, REPORT_CUTOFF
from dailybars.schema import REPORT_COLUMNS
from dailybars.scratch import scratch_folder
from dailybars.sources.dataset import load_bars, load_dated_feed_bars
from dailybars.sources.reports import read_reports


def consolidate_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge older and then newer report runs into one current row per security and day."""
    site = Site(spark, data_dir)
    report_keys = site.restore_reports()
    current_report = CurrentReport(spark, f"{site.folder}/current")
    midpoint = len(report_keys) // 2
    # The two batches overlap by one run to simulate a retry.
    for batch_keys in (report_keys[: midpoint + 1], report_keys[midpoint:]):
        current_report.merge(read_reports(spark, site.target, batch_keys))
    return current_report.read()


def late_bar_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries into a mid-March report and label each row with its merge action."""
    bars = load_bars(spark, data_dir)
    is_early = col("delivered_at") < expr("TIMESTAMP_NTZ '2022-03-15 12:30:00'")
    table = ReportTable(spark, scratch_folder(spark, "report"), REPORT_CUTOFF)
    table.add_bars(bars.filter(is_early), "early")
    table.add_bars(bars.filter(~is_early), "late")
    merge_action = (
        when(col("inserted_by") == "late", "inserted")
        .when(col("changed_by") == "late", "updated")
        .otherwise("unchanged")
    )
    report = table.report("inserted_by", "changed_by")
    return report.select(*REPORT_COLUMNS, merge_action.alias("merge_action"))


def report_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report from same-day deliveries only, then backfill February from all bars."""
    bars = load_bars(spark, data_dir)
    is_on_time = col("trade_date") == col("delivered_at").cast("date").cast("string")
    table = ReportTable(spark, scratch_folder(spark, "report"), REPORT_CUTOFF)
    table.add_bars(bars.filter(is_on_time), "on-time")
    table.backfill(bars, "2022-02-01", "2022-02-28", "february")
    is_backfilled = (col("changed_by") == "february").alias("backfilled")
    return table.report("changed_by").select(*REPORT_COLUMNS, is_backfilled)


def bar_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive, keeping the latest delivery per order book and minute."""
    archive = BarArchive(spark, scratch_folder(spark, "archive"))
    archive.merge(load_bars(spark, data_dir))
    archive.merge(load_dated_feed_bars(spark, data_dir))
    return archive.read()


def security_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each security's ticker and name history, merging the latest month incrementally."""
    bars = load_bars(spark, data_dir)
    history = AttributeHistory(spark, scratch_folder(spark, "attributes"))
    history.merge(bars.filter(col("trade_date") < LATEST_MONTH))
    history.merge(bars.filter(col("trade_date") >= LATEST_MONTH))
    return history.read()


def bars_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV files partitioned by date and read them back."""
    export_dir = f"{scratch_folder(spark, 'export')}/bars"
    export_bars(load_bars(spark, data_dir), export_dir)
    return read_csv_export(spark, export_dir)
