"""Nightly job: find pending dates, read the feed, publish the report and update the ledger."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, count

from dailybars.config import JobConfig, TargetConfig
from dailybars.operators.calendars import plan_run
from dailybars.operators.daily import daily_report, in_report_order
from dailybars.operators.frames import require_columns
from dailybars.scratch import cached
from dailybars.sources.feed import Feed
from dailybars.sources.files import stage_files
from dailybars.sources.ledger import append_ledger, read_ledger
from dailybars.sources.storage import Storage

_log = logging.getLogger(__name__)


class Step(Enum):
    """The steps of a run with pending dates, in execution order."""

    PLANNED = "the dates are chosen"
    STAGED = "the report is written, but not visible"
    PUBLISHED = "the report is visible, but the dates are not recorded"
    RECORDED = "the dates are in the ledger"


@dataclass(frozen=True)
class RunResult:
    """Summary of a run. ``report_key`` is None if there were no rows to publish."""

    dates_read: tuple[str, ...] = ()
    dates_recorded: tuple[str, ...] = ()
    report_key: str | None = None


def _log_step(step: Step) -> None:
    _log.info("%s: %s", step.name.lower(), step.value)


def run_report_job(
    spark: SparkSession,
    config: JobConfig,
    run_time: datetime,
    *,
    redo_from: str | None = None,
    on_step: Callable[[Step], None] = _log_step,
) -> RunResult:
    """Publish a report for all dates missing from the ledger, up to the date of ``run_time``.

    The report is published atomically and the ledger is written last, so the next run retries the
    work of a run that fails at any point. Reports from consecutive runs overlap by at least the
    look-back day. Nothing is written if no dates are pending.

    The ledger does not detect late-arriving files for dates it has already recorded. To backfill,
    set ``redo_from`` to the file's date: this run treats all dates from then on as pending.
    """
    target = config.target
    ledger = read_ledger(spark, target.ledger_path)
    to_read, to_record = plan_run(
        ledger, config.source.first_date, run_time.date(), redo_from
    )
    if not to_read:
        _log.info("no date is pending")
        return RunResult()
    on_step(Step.PLANNED)

    key = publish_report(
        build_report(spark, config, to_read), target, run_time, on_step
    )
    append_ledger(spark, target.ledger_path, to_record, run_time)
    on_step(Step.RECORDED)
    return RunResult(to_read, to_record, key)


def publish_report(
    report: DataFrame,
    target: TargetConfig,
    run_time: datetime,
    on_step: Callable[[Step], None] = _log_step,
) -> str | None:
    """Publish the sorted report, named by run time. Return its key, or None if it is empty."""
    key = target.report_key(run_time)
    path = f"{target.folder}/{key}"
    staged_path = _stage_report(report, path, target.report_format)
    on_step(Step.STAGED)

    if staged_path:
        Storage(report.sparkSession, path).promote(staged_path, path)
    on_step(Step.PUBLISHED)
    return key if staged_path else None


def build_report(
    spark: SparkSession, config: JobConfig, dates: tuple[str, ...]
) -> DataFrame:
    """Build the configured report from the source files for the given dates.

    If a file is missing a configured column, only that file's bars are dropped. A column missing
    from every file raises an error, as the run would otherwise record dates with nothing reported.
    """
    source = config.source
    feed = Feed.from_folder(spark, source.folder, dates)
    layouts = feed.layouts()
    presence_checks = [
        bool_or(array_contains("column_names", name)) for name in source.columns
    ]
    file_count, *found = layouts.agg(count("*"), *presence_checks).first()
    if file_count:
        require_columns(
            (name for name, seen in zip(source.columns, found) if seen), source.columns
        )
    return daily_report(
        feed.bars(source.feed_fields()),
        source.first_date,
        columns=source.columns,
        roles=source.roles,
        names=config.target.names,
    )


def _stage_report(report: DataFrame, path: str, report_format: str) -> str | None:
    with cached(report):
        if report.isEmpty():
            return None
        return stage_files(in_report_order(report), path, report_format)
