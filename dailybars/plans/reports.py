"""The daily report and its variants, built from the bar archive."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.operators import daily, reports, splits
from dailybars.plans.timeline import ARCHIVE_END, ARCHIVE_START, REPORT_CUTOFF
from dailybars.sources.dataset import load_bars, load_dated_feed_bars, load_table


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, close, low and high prices, volume and price change per security and day."""
    return daily.daily_report(load_bars(spark, data_dir), REPORT_CUTOFF)


def bars_with_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each complete bar with its day's open and close prices and the previous open."""
    return daily.bars_with_open_close(load_bars(spark, data_dir))


def deduplicated_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report after deduplicating resent and corrected bars."""
    return reports.build_deduplicated_daily_report(
        load_bars(spark, data_dir), REPORT_CUTOFF
    )


def close_to_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's last traded price and the close-to-close change."""
    return reports.build_close_to_close_report(load_bars(spark, data_dir))


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by week and by month."""
    return reports.build_period_report(load_bars(spark, data_dir))


def calendar_filled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each security's price across the calendar days of the archive."""
    return reports.build_forward_filled_report(
        load_bars(spark, data_dir), ARCHIVE_START, ARCHIVE_END
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for stock splits inferred from prices."""
    return splits.split_adjusted_closes(load_bars(spark, data_dir))


def continuous_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, feed and published reports into one history, in that priority order."""
    sources = {
        "archive": reports.compute_daily_metrics(load_bars(spark, data_dir)),
        "feed": reports.compute_daily_metrics(load_dated_feed_bars(spark, data_dir)),
        "published": reports.get_latest_published(
            load_table(spark, data_dir, "published_reports")
        ),
    }
    return reports.build_continuous_history(sources)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published metrics that were restated by a later run."""
    return reports.find_restatements(load_table(spark, data_dir, "published_reports"))
