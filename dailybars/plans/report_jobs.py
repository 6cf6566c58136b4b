"""End-to-end runs of the nightly report job on the captured feed."""

import json
from contextlib import suppress
from dataclasses import asdict, astuple, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, regexp_extract

from dailybars.config import JobConfig, load_config
from dailybars.jobs.report_job import Step, run_report_job
from dailybars.operators.feed_audits import find_late_files
from dailybars.plans.site import Site
from dailybars.plans.timeline import RUN_TIME
from dailybars.schema import (
    LEDGER_DATE_COLUMN,
    LEDGER_TIMESTAMP_COLUMN,
    REPORT_COLUMNS,
    SECURITY_DAY_KEYS,
    MeasureNames,
)
from dailybars.sources.dataset import load_table
from dailybars.sources.ledger import read_ledger
from dailybars.sources.reports import read_reports
from dailybars.sources.storage import Storage

_RUN_TIMES = (
    datetime(2022, 4, 6, 12, 30),
    datetime(2022, 4, 6, 19),
    datetime(2022, 4, 12, 19),
    RUN_TIME,
)


def incremental_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the captured ledger and return the published report."""
    site = Site(spark, data_dir).with_feed().with_ledger()
    run_report_job(spark, site.config, RUN_TIME)
    return read_reports(spark, site.target).select(*REPORT_COLUMNS)


def first_run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load that reports every day since the first date and creates the ledger."""
    site = Site(spark, data_dir).with_feed()
    run_report_job(spark, site.config, RUN_TIME)
    return read_reports(spark, site.target).select(*REPORT_COLUMNS)


def late_file_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess from the earliest date with a late-arriving file, so that no file is missed."""
    site = Site(spark, data_dir).with_feed().with_ledger()
    ledger = read_ledger(spark, site.target.ledger_path)
    late_files = find_late_files(load_table(spark, data_dir, "feed_files"), ledger)
    (earliest_date,) = late_files.agg(F.min("file_date")).first()
    run_report_job(spark, site.config, RUN_TIME, redo_from=earliest_date)
    return read_reports(spark, site.target).select(*REPORT_COLUMNS)


def repeated_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job at midday, that evening and twice more as files arrive; return all reports."""
    site = Site(spark, data_dir)
    feed = site.feed_replay()
    for run_time in _RUN_TIMES:
        feed.deliver(until=run_time)
        run_report_job(spark, site.config, run_time)
    run_timestamp = regexp_extract("report_key", r"([0-9]{8}_[0-9]{6})", 1).alias(
        "run_stamp"
    )
    return read_reports(spark, site.target).select(run_timestamp, *REPORT_COLUMNS)


def report_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: fail once after staging and once after publishing, then run twice.

    Return a per-date summary of the reports and new ledger rows in the target directory.
    """
    site = Site(spark, data_dir).with_feed().with_ledger()
    initial_ledger = read_ledger(spark, site.target.ledger_path)
    for attempt, stop_at in enumerate([Step.STAGED, Step.PUBLISHED, None, None]):
        _run_until(
            spark, site.config, RUN_TIME + timedelta(minutes=10 * attempt), stop_at
        )

    report_stats = (
        read_reports(spark, site.target)
        .groupBy("trade_date")
        .agg(
            count_distinct("report_key").alias("reports"),
            count("*").alias("report_rows"),
            F.sum(MeasureNames.volume).alias("report_volume"),
        )
    )
    new_ledger_rows = read_ledger(spark, site.target.ledger_path).exceptAll(
        initial_ledger
    )
    ledger_stats = new_ledger_rows.groupBy(
        col(LEDGER_DATE_COLUMN).alias("trade_date")
    ).agg(
        count("*").alias("new_ledger_rows"),
        F.max(LEDGER_TIMESTAMP_COLUMN).alias("new_stamp"),
    )
    return report_stats.join(ledger_stats, "trade_date", "full").fillna(0)


def configured_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job from a config file that reports end prices as CSV with custom column names."""
    site = Site(spark, data_dir).with_feed()
    source = replace(
        site.source,
        first_date="2022-04-05",
        columns=tuple(name for name in site.source.columns if name != "Mnemonic"),
        roles=replace(site.source.roles, start_price="EndPrice"),
    )
    measure_names = MeasureNames(
        "first_price",
        "last_price",
        "low_price",
        "high_price",
        "total_volume",
        "change_pct",
    )
    target = replace(
        site.target,
        ledger_name="end_price_ledger.csv",
        report_prefix="end_prices/report_",
        report_format="csv",
        names=measure_names,
    )
    config_path = f"{site.folder}/job.json"
    Storage(spark, config_path).write_text(
        config_path, json.dumps(asdict(JobConfig(source, target)))
    )

    config = load_config(spark, config_path)
    run_report_job(spark, config, RUN_TIME)
    report = read_reports(spark, config.target).select(*REPORT_COLUMNS)
    return report.toDF(*SECURITY_DAY_KEYS, *astuple(config.target.names))


class _SimulatedFailure(Exception):
    """Raised to abort a run when simulating failure recovery."""


def _run_until(
    spark: SparkSession, config: JobConfig, run_time: datetime, stop_at: Step | None
) -> None:
    def inject_failure(step: Step) -> None:
        if step is stop_at:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        run_report_job(spark, config, run_time, on_step=inject_failure)
