"""CSV ledger of processed dates, used to determine where the next run resumes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

from dailybars.errors import LedgerError
from dailybars.operators.frames import empty_frame, union_by_name
from dailybars.schema import LEDGER_DATE_COLUMN, LEDGER_TIMESTAMP_COLUMN
from dailybars.sources.files import CSV_OPTIONS, read_csv_layouts
from dailybars.sources.storage import Storage

TIMESTAMP_FORMAT = "%Y-%m-%d %H%M%S"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger as string columns; return an empty DataFrame if it doesn't exist.

    The ledger is a folder of CSV files or a single CSV file. A file without the date column
    raises ``LedgerError``, because treating it as empty would reprocess the entire history.
    """
    existing_paths = filter(Storage(spark, path).exists, (path, _migration_path(path)))
    dfs = [
        df
        for ledger_path in existing_paths
        for df in read_csv_layouts(spark, ledger_path)
    ]
    if any(LEDGER_DATE_COLUMN not in df.columns for df in dfs):
        raise LedgerError(f"the ledger {path} has no {LEDGER_DATE_COLUMN} column")
    empty_df = empty_frame(
        spark, f"{LEDGER_DATE_COLUMN} string, {LEDGER_TIMESTAMP_COLUMN} string"
    )
    return union_by_name([empty_df, *dfs])


def append_ledger(
    spark: SparkSession, path: str, dates: Sequence[str], run_time: datetime
) -> None:
    """Append ``dates`` to the ledger with the run timestamp, without deduplicating.

    The dates are written to one new file, so the append is atomic and never rewrites existing
    rows. A single-file ledger is first migrated to a folder containing that file. If the migration
    is interrupted, readers still find the file and the next call completes the move. A ledger
    that fails validation in ``read_ledger`` is left unchanged.
    """
    read_ledger(spark, path)
    if not dates:
        return
    storage = Storage(spark, path)
    if storage.is_file(path):
        storage.replace(path, _migration_path(path))
    if storage.exists(_migration_path(path)):
        storage.replace(_migration_path(path), f"{path}/earlier-runs.csv")
    new_entries = spark.range(1, numPartitions=1).select(
        explode(split(lit(",".join(dates)), ",")).alias(LEDGER_DATE_COLUMN),
        lit(run_time.strftime(TIMESTAMP_FORMAT)).alias(LEDGER_TIMESTAMP_COLUMN),
    )
    new_entries.write.mode("append").options(**CSV_OPTIONS).csv(path)


def _migration_path(path: str) -> str:
    """Return the temporary path used while migrating a single-file ledger to a folder."""
    return f"{path.rstrip('/')}.moving"
