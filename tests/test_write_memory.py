"""Tests that writes to a small number of partitions do not buffer all rows in memory."""

from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dailybars.jobs.bar_archive import ValidatedBars
from dailybars.plans import streams
from dailybars.sources.dataset import load_bars
from dailybars.sources.files import save, with_concurrent_writers
from dailybars.streaming import replay
from dailybars.streaming.admission import AdmissionController
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.runner import catch_up
from tests.compare import rows
from tests.made_up import BAR_ARROW_SCHEMA, bar, make_delivered_bar, weekdays

INTERLEAVED_BARS = [make_delivered_bar(day) for _ in range(10) for day in weekdays(6)]


@pytest.fixture
def holds_no_rows(task_metrics):
    """Assert that a ``with`` block writes the expected row count and its write tasks use no execution memory."""

    @contextmanager
    def assert_unbuffered_write(expected_row_count: int):
        with task_metrics() as tasks:
            yield
        write_tasks = [
            task for task in tasks if task["Output Metrics"]["Records Written"]
        ]
        assert (
            sum(task["Output Metrics"]["Records Written"] for task in write_tasks)
            == expected_row_count
        )
        assert {task["Peak Execution Memory"] for task in write_tasks} == {0}

    return assert_unbuffered_write


def write_bars(output_dir, bars) -> str:
    pq.write_table(
        pa.Table.from_pylist(bars, BAR_ARROW_SCHEMA), f"{output_dir}/bars.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_daily_report,
        streams.stream_dedupe_bars,
        streams.stream_intraday_candles,
        streams.stream_latest_price,
        streams.stream_market_activity,
        streams.stream_trading_bursts,
        streams.stream_price_alerts,
    ],
)
def test_replay_partitions_history_into_deliveries_without_sorting(
    spark, tmp_path, monkeypatch, holds_no_rows, query
):
    monkeypatch.setattr(replay, "catch_up", lambda spark, writers: None)
    with holds_no_rows(len(INTERLEAVED_BARS)):
        query(spark, write_bars(tmp_path, INTERLEAVED_BARS))


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(spark, tmp_path):
    original_conf = spark.conf.getAll
    output_dir = str(tmp_path / "table")
    df = spark.range(0, 100, 1, 1).selectExpr("id", "id % 20 AS part")
    save(with_concurrent_writers(df, 20), output_dir, partition_by=["part"])
    assert rows(spark.read.parquet(output_dir)) == [
        (number, number % 20) for number in range(100)
    ]
    assert spark.conf.getAll == original_conf


def test_write_inherits_shared_session_config_without_modifying_it(
    spark, tmp_path, settings
):
    df = spark.range(0, 4, 1, 1).selectExpr("id", "id % 2 AS part")
    with settings({"spark.sql.parquet.compression.codec": "gzip"}):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                spark.conf, "set", lambda key, value: pytest.fail(f"{key} was set")
            )
            with_concurrent_writers(df, 2).write.partitionBy("part").parquet(
                str(tmp_path / "table")
            )
    assert len(list(tmp_path.glob("table/part=*/part-*.gz.parquet"))) == 2


def test_admission_controller_partitions_backlog_without_sorting(
    spark, tmp_path, holds_no_rows
):
    inbox = BarInbox(spark, str(tmp_path / "inbox"))
    write_bars(inbox.bar_folder, [bar(), *INTERLEAVED_BARS])
    controller = AdmissionController(inbox, str(tmp_path / "job"), batch_bars=20)
    with holds_no_rows(len(INTERLEAVED_BARS) + 1):
        catch_up(spark, [controller.writer()])
    assert controller.late_bars().count() == 1


def test_bars_are_validated_without_sorting(spark, tmp_path, holds_no_rows):
    bars_df = load_bars(
        spark, write_bars(tmp_path, [bar(volume=-1), *INTERLEAVED_BARS])
    )
    validated = ValidatedBars(spark, str(tmp_path / "validated"))
    with holds_no_rows(len(INTERLEAVED_BARS) + 1):
        validated.load(bars_df)
    assert rows(validated.quarantine(), "reason") == [("bad_volume",)]
    assert validated.clean().count() == len(INTERLEAVED_BARS)
