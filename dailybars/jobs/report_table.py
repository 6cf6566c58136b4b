"""Persisted daily report table, updated incrementally from new and late-arriving bars."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, lead, lit, struct, when

from dailybars.functions.bars import all_of
from dailybars.functions.dates import UNDATED
from dailybars.operators import daily
from dailybars.schema import (
    REPORT_COLUMNS,
    REPORT_MEASURES,
    REPORT_SCHEMA,
    SECURITY_DAY_KEYS,
)
from dailybars.scratch import cached, broadcast_if_small, temporary_table
from dailybars.sources.storage import Storage
from dailybars.sources.table import SecurityTable, StoredTable, partition_by_trade_date

_SCHEMA = (
    f"{REPORT_SCHEMA}, {daily.SUMMARY_SCHEMA}, previous_open double, "
    "inserted_by string, changed_by string"
)


class ReportTable:
    """A daily report stored in ``folder/days``, partitioned by trade date.

    Each row stores its unrounded summary alongside the rounded measures, so new bars can be
    merged without rereading old ones. ``folder/latest`` holds a copy of each security's latest
    row, so incremental loads can find the previous opening price without scanning history.

    Days before ``cutoff`` are stored to compute the price change, but are excluded from the report.
    The audit columns ``inserted_by`` and ``changed_by`` identify the delivery or backfill that
    inserted a row and the one that last updated its measures.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoff: str | None = None):
        self._days = StoredTable(
            spark, f"{folder}/days", _SCHEMA, partition_by_trade_date()
        )
        self._latest = SecurityTable(spark, f"{folder}/latest", _SCHEMA)
        self._storage = Storage(spark, folder)
        self._open_backfill = f"{folder}/_backfill"
        self._cutoff = cutoff

    def report(self, *extra_columns: str) -> DataFrame:
        """Return the eight report columns plus any stored ``extra_columns``."""
        return daily.from_date(self._days.read(), self._cutoff).select(
            *REPORT_COLUMNS, *extra_columns
        )

    def add_bars(self, bars: DataFrame, delivery_id: str) -> None:
        """Merge a delivery of bars for any dates. Idempotent per ``delivery_id``.

        A bar that changes an opening price or adds a day also updates the price change on the
        security's next trading day. Only affected partitions are rewritten. Retry a failed
        delivery before processing the next one.
        """
        self._recover()
        if self._latest.has_applied(delivery_id):
            return
        summaries = daily.summarize_complete_bars(bars).select(
            *SECURITY_DAY_KEYS, *daily.SUMMARY_TYPES
        )
        with cached(summaries):
            merged = _merge_delivery(self._tails(summaries), summaries, delivery_id)
            # Caching is not enough: the first write moves the files needed to recompute the cache.
            with temporary_table(merged) as staged:
                self._days.upsert(
                    staged.filter("is_touched"), SECURITY_DAY_KEYS, delivery_id
                )
                self._latest.put(staged.filter("is_latest AND is_touched"), delivery_id)

    def backfill(
        self, bars: DataFrame, start_date: str, end_date: str, backfill_id: str
    ) -> None:
        """Recompute and overwrite an inclusive date range from ``bars``, leaving other days intact.

        Earlier bars are also read, since the previous opening price can be arbitrarily old. An
        interrupted backfill is either fully applied or not applied at all after the next write.
        """
        self._recover()
        in_range = col("trade_date").between(start_date, end_date)
        summaries = daily.summarize_complete_bars(
            bars.filter(col("trade_date") <= end_date)
        )
        # Malformed dates share a partition, so it can also hold rows from outside the range.
        undated = self._days.read([UNDATED])
        recomputed = (
            daily.with_report_measures(daily.with_previous_open(summaries))
            .filter(in_range)
            .withColumns(
                {"inserted_by": lit(backfill_id), "changed_by": lit(backfill_id)}
            )
            .select(*undated.columns)
        )
        self._storage.publish_text(
            self._open_backfill, json.dumps([start_date, end_date])
        )
        with cached(recomputed):
            partitions = {
                day for day in self._days.partitions() if start_date <= day <= end_date
            }
            partitions |= set(
                self._days.partitions_of(recomputed.union(undated.filter(in_range)))
            )
            rows = (
                recomputed.union(undated.filter(~in_range))
                if UNDATED in partitions
                else recomputed
            )
            self._days.replace_partitions(rows, cleared=partitions)
        self._recover()

    def _recover(self) -> None:
        """Complete interrupted file moves and sync ``latest`` with any pending backfill."""
        self._days.recover()
        self._latest.recover()
        if self._storage.exists(self._open_backfill):
            start_date, end_date = json.loads(
                self._storage.read_text(self._open_backfill)
            )
            self._latest.replace(self._latest_after_backfill(start_date, end_date))
            self._storage.set_aside(self._open_backfill)

    def _latest_after_backfill(self, start_date: str, end_date: str) -> DataFrame:
        """Return the latest row for each security after a backfill.

        Earlier partitions are read only if the backfill removed a security's most recent days.
        """
        trade_date = col("trade_date")
        latest = self._latest.read()
        candidates = latest.filter(~trade_date.between(start_date, end_date))
        candidates = candidates.union(self._days_between(start_date, end_date))
        missing_isins = broadcast_if_small(
            latest.select("isin").join(candidates, "isin", "left_anti")
        )
        if not missing_isins.isEmpty():
            history = self._days_between("", start_date).join(
                missing_isins, "isin", "left_semi"
            )
            candidates = candidates.union(history)
        return candidates.withColumn("is_latest", _is_latest()).filter("is_latest")

    def _days_between(self, start_date: str, end_date: str) -> DataFrame:
        partitions = (
            day for day in self._days.partitions() if start_date <= day <= end_date
        )
        stored = self._days.read({UNDATED, *partitions})
        return stored.filter(col("trade_date").between(start_date, end_date))

    def _tails(self, summaries: DataFrame) -> DataFrame:
        """Read each delivered security's stored rows from its earliest incoming date onward.

        The security's latest stored row is always included.
        """
        latest = self._latest.read(summaries)
        since, until = col("since"), col("until")
        late_ranges = broadcast_if_small(
            summaries.groupBy("isin")
            .agg(F.min("trade_date").alias("since"))
            .join(latest.select("isin", col("trade_date").alias("until")), "isin")
            .filter(since < until)
        )
        (min_date,) = late_ranges.agg(F.min(since)).first()
        if min_date is None:
            return latest
        partitions = (
            day for day in self._days.partitions() if day == UNDATED or day >= min_date
        )
        history = self._days.read(partitions).join(late_ranges, "isin")
        trade_date = col("trade_date")
        return latest.union(
            history.filter((trade_date >= since) & (trade_date < until)).select(
                *latest.columns
            )
        )


def _merge_delivery(
    existing_rows: DataFrame, summaries: DataFrame, delivery_id: str
) -> DataFrame:
    old_values = struct(
        *REPORT_MEASURES, "bar_count", "previous_open", "inserted_by", "changed_by"
    )
    stored = existing_rows.select(*summaries.columns, old_values.alias("old"))
    # At most two rows per security and day, so one shuffle can serve both the merge and the lag.
    combined = stored.unionByName(summaries, allowMissingColumns=True).repartition(
        "isin"
    )
    merged = daily.merge_summaries(
        combined, SECURITY_DAY_KEYS, F.max("old").alias("old")
    )

    old = col("old")
    full_window = daily.traded_days().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stored_previous_open = first(old, ignorenulls=True).over(full_window)[
        "previous_open"
    ]
    previous_open = coalesce(
        lag("open_price").over(daily.traded_days()), stored_previous_open
    )
    daily_rows = merged.withColumns(
        {"previous_open": previous_open, "is_latest": _is_latest()}
    )

    def is_unchanged(*names: str) -> Column:
        return all_of(col(name).eqNullSafe(old[name]) for name in names)

    return daily.with_report_measures(daily_rows).withColumns(
        {
            "is_touched": ~is_unchanged("bar_count", "previous_open"),
            "inserted_by": coalesce(old["inserted_by"], lit(delivery_id)),
            "changed_by": when(
                is_unchanged(*REPORT_MEASURES), old["changed_by"]
            ).otherwise(delivery_id),
        }
    )


def _is_latest() -> Column:
    return lead("trade_date").over(daily.traded_days()).isNull()
