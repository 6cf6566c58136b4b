"""Scratch source and target directories, seeded from the captured tables."""

from pyspark.sql import SparkSession

from dailybars.config import JobConfig, SourceConfig, TargetConfig
from dailybars.plans.timeline import FIRST_REPORT_DATE
from dailybars.scratch import scratch_folder
from dailybars.sources.dataset import load_feed_tables, load_table
from dailybars.sources.files import replace_files
from dailybars.sources.restore import FeedReplay, restore_reports


class Site:
    """A scratch workspace for the report job, with the default configuration.

    The source and target directories do not exist initially.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self.folder = scratch_folder(spark, "site")
        self.source = SourceConfig(f"{self.folder}/source", FIRST_REPORT_DATE)
        self.target = TargetConfig(f"{self.folder}/target")
        self.config = JobConfig(self.source, self.target)

    def feed_replay(self) -> FeedReplay:
        """Return a ``FeedReplay`` that delivers the captured CSV files to the source directory."""
        return FeedReplay(
            *load_feed_tables(self._spark, self._data_dir), self.source.folder
        )

    def with_feed(self) -> "Site":
        """Write all captured CSV files to the source directory."""
        self.feed_replay().deliver()
        return self

    def with_ledger(self) -> "Site":
        """Write the captured ledger to the target directory."""
        ledger = load_table(self._spark, self._data_dir, "load_ledger")
        replace_files(ledger, self.target.ledger_path, "csv")
        return self

    def restore_reports(self) -> list[str]:
        """Write the captured reports to the target directory and return their keys."""
        reports = load_table(self._spark, self._data_dir, "published_reports")
        return restore_reports(reports, self.target)
