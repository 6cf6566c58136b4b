"""Data quality audits for invalid, late or missing data in the bars, the feed and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.jobs.bar_archive import ValidatedBars
from dailybars.operators import audits, feed_audits, securities, splits
from dailybars.plans.timeline import ARCHIVE_END, FEED_START, RUN_TIME
from dailybars.schema import REQUIRED_COLUMNS
from dailybars.scratch import scratch_folder
from dailybars.sources.dataset import (
    load_bars,
    load_dated_feed_bars,
    load_feed,
    load_table,
)


def dropped_bars_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bars dropped by report cleaning, by day and missing column."""
    return audits.dropped_bars(load_bars(spark, data_dir))


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return the quarantined bars."""
    validated = ValidatedBars(spark, f"{scratch_folder(spark, 'validation')}/bars")
    validated.load(load_bars(spark, data_dir))
    return validated.quarantine().select(*REQUIRED_COLUMNS, "reason")


def price_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars priced at more than twice or less than half of their daily median."""
    return audits.find_price_spikes(load_bars(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive market days on which a security did not trade."""
    return securities.find_trading_gaps(load_bars(spark, data_dir))


def security_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each security's historical ISINs to its current ISIN."""
    return securities.security_lineage(load_bars(spark, data_dir))


def split_notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify price jumps as confirmed splits, split mismatches, transient or unexplained."""
    notices = load_table(spark, data_dir, "corporate_actions")
    return splits.audit_split_notices(load_bars(spark, data_dir), notices)


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily delivery latency and the number of bars a stream would drop as late."""
    return audits.summarize_delivery_delays(load_bars(spark, data_dir))


def feed_archive_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the archive and the feed over their overlapping dates."""
    archive = load_bars(spark, data_dir)
    feed = load_dated_feed_bars(spark, data_dir)
    return audits.reconcile_sources(archive, feed, FEED_START, ARCHIVE_END)


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each feed file."""
    return feed_audits.infer_feed_schemas(load_feed(spark, data_dir))


def late_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed files that arrived after their date was last processed."""
    ledger = load_table(spark, data_dir, "load_ledger")
    return feed_audits.summarize_late_files(load_feed(spark, data_dir), ledger)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of the feed file expected for each trading hour."""
    return feed_audits.audit_feed_completeness(
        load_feed(spark, data_dir), FEED_START, RUN_TIME.date()
    )


def ledger_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dates in the ledger with the dates in the published reports."""
    return feed_audits.reconcile_ledger(
        load_table(spark, data_dir, "load_ledger"),
        load_table(spark, data_dir, "published_reports"),
    )
