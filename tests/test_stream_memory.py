"""Tests that per-task memory stays bounded regardless of the size of a stream's backlog."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dailybars.streaming import replay, tables, windows
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.runner import catch_up
from tests.compare import rows
from tests.made_up import BAR_ARROW_SCHEMA, make_delivered_bar, weekdays

ROWS_PER_TASK = 100
# Allow headroom: Spark sizes some tasks by compressed bytes, and synthetic bars compress very well.
MAX_ROWS_IN_MEMORY = 8 * ROWS_PER_TASK
TIMES = [f"{minute // 60:02d}:{minute % 60:02d}" for minute in range(1000)]


@pytest.fixture
def inbox(spark, tmp_path, settings):
    small_task_settings = {
        "dailybars.streaming.rowsPerTask": str(ROWS_PER_TASK),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(small_task_settings):
        yield BarInbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def holds_few_rows(task_metrics):
    """Return a context manager that asserts the row limit for each task using execution memory."""

    @contextmanager
    def assert_task_row_limit():
        with task_metrics() as tasks:
            yield
        max_rows_read = max(
            task["Input Metrics"]["Records Read"]
            + task["Shuffle Read Metrics"]["Total Records Read"]
            for task in tasks
            if task["Peak Execution Memory"]
        )
        assert max_rows_read <= MAX_ROWS_IN_MEMORY

    return assert_task_row_limit


def deliver(inbox, bars, row_group_size=ROWS_PER_TASK):
    table = pa.Table.from_pylist(bars, BAR_ARROW_SCHEMA)
    pq.write_table(
        table, f"{inbox.bar_folder}/{uuid.uuid4().hex}.parquet", row_group_size
    )


def test_backlog_and_resends_are_deduplicated_in_small_tasks(
    spark, inbox, tmp_path, holds_few_rows
):
    job = tables.DistinctBars(inbox, str(tmp_path / "job"))
    backlog = [
        make_delivered_bar(isin=f"{n:04d}", price=1 + n / 7, volume=n)
        for n in range(4000)
    ]
    resent = {
        **backlog[0],
        "delivered_at": make_delivered_bar(minutes_late=60)["delivered_at"],
    }
    for bars in (backlog, [resent]):
        deliver(inbox, bars)
        with holds_few_rows():
            catch_up(spark, job.writers())
    expected = [(bar["isin"], bar["delivered_at"]) for bar in backlog]
    assert rows(job.result(), "isin", "first_delivered_at") == expected


def test_replay_limits_file_size_to_rows_per_task(inbox, tmp_path, frame, monkeypatch):
    monkeypatch.setattr(replay, "catch_up", lambda spark, writers: None)
    history = frame([make_delivered_bar(day) for day in weekdays(3)] * 250).coalesce(1)
    replay.replay_bars(
        history, inbox, tables.DistinctBars(inbox, str(tmp_path / "job"))
    )
    sizes = [
        pq.read_metadata(file).num_rows
        for file in Path(inbox.bar_folder).glob("*/part-*")
    ]
    assert (sum(sizes), max(sizes)) == (750, ROWS_PER_TASK)


def test_price_board_processes_backlog_in_small_tasks(
    spark, inbox, tmp_path, holds_few_rows
):
    job = tables.PriceBoard(inbox, str(tmp_path / "job"))
    series = [
        make_delivered_bar(day, price=1.0 + i) for i, day in enumerate(weekdays(40))
    ]
    deliver(inbox, [{**bar, "isin": str(i)} for bar in series for i in range(100)])
    with holds_few_rows():
        catch_up(spark, job.writers())
    assert rows(job.result(), "last_price", "previous_close") == [(40.0, 39.0)] * 100


def test_windows_are_recomputed_without_shuffling_a_row_per_window_and_security(
    spark, inbox, tmp_path, holds_few_rows, task_metrics
):
    job = tables.MarketActivity(inbox, str(tmp_path / "job"))
    backlog = [make_delivered_bar(isin=str(i), price=1 + i / 7) for i in range(2000)]
    deliver(inbox, backlog)
    catch_up(spark, job.writers())
    deliver(inbox, backlog[:1])
    with holds_few_rows(), task_metrics() as tasks:
        catch_up(spark, job.writers())
    shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffled_rows < 2 * len(backlog)
    assert rows(job.result(), "bar_count", "securities") == [(2001, 2000)] * 4


def test_bursts_in_large_file_are_detected_in_small_tasks(
    spark, inbox, tmp_path, holds_few_rows
):
    job = windows.TradingBursts(inbox, str(tmp_path / "job"))
    backlog = [
        make_delivered_bar(time=time, isin=isin) for time in TIMES for isin in "ABC"
    ]
    deliver(inbox, backlog, row_group_size=len(backlog))
    inbox.close()
    with holds_few_rows():
        catch_up(spark, job.writers())
    assert rows(job.result(), "isin", "bar_count") == [
        (isin, len(TIMES)) for isin in "ABC"
    ]


def test_price_alerts_process_backlog_in_small_ordered_batches(
    spark, inbox, tmp_path, settings
):
    job = windows.PriceAlerts(inbox, str(tmp_path / "job"), batch_bars=600)
    bar_times = [(day, time) for day in weekdays(3) for time in TIMES[:60]]
    series = [
        make_delivered_bar(*bar_time, 1.1**i) for i, bar_time in enumerate(bar_times)
    ]
    backlog = [{**bar, "isin": isin} for bar in series for isin in "ABCDEFGH"]
    deliver(inbox, backlog, row_group_size=len(backlog))
    inbox.close()
    *upstream_writers, alert_writer = job.writers()
    with settings({"spark.sql.files.maxRecordsPerFile": "50"}):
        catch_up(spark, upstream_writers)
    query = alert_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        max(progress.numInputRows for progress in query.recentProgress)
        <= job.batch_bars
    )
    moves = [(1.1**i, 1.1 ** (i + 1)) for i in range(len(series) - 1)]
    alerts = job.result().select("isin", "reference_price", "price").collect()
    assert sorted(map(tuple, alerts)) == [
        (isin, *move) for isin in "ABCDEFGH" for move in moves
    ]
