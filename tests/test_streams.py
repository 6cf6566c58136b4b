"""Tests for streaming output between deliveries. Final results are compared with SQL elsewhere."""

import os
import shutil
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dailybars.sources.table import StoredTable
from dailybars.streaming.inbox import BarInbox
from dailybars.streaming.runner import catch_up, start_queries
from dailybars.streaming.tables import (
    DistinctBars,
    FeedIngest,
    LiveDailyReport,
    MarketActivity,
    PriceBoard,
)
from dailybars.streaming.windows import LiveCandles, PriceAlerts, TradingBursts
from tests.compare import rows
from tests.made_up import (
    BAR_ARROW_SCHEMA,
    HEADER,
    bar,
    make_delivered_bar,
    weekdays,
    write_files,
)

DAY = "2022-01-04"


@pytest.fixture
def inbox(spark, tmp_path):
    return BarInbox(spark, str(tmp_path / "inbox"))


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"{DAY} {time}")


def deliver(inbox, time, *bars):
    deliver_raw_bars(inbox, *({**row, "delivered_at": at(time)} for row in bars))


def deliver_raw_bars(inbox, *bars):
    table = pa.Table.from_pylist(list(bars), BAR_ARROW_SCHEMA)
    pq.write_table(table, f"{inbox.bar_folder}/_incoming")
    os.rename(
        f"{inbox.bar_folder}/_incoming",
        f"{inbox.bar_folder}/{uuid.uuid4().hex}.parquet",
    )


def test_candle_is_emitted_after_watermark_passes_window_end(spark, inbox, tmp_path):
    job = LiveCandles(inbox, str(tmp_path / "job"))
    deliver(inbox, "11:04", bar(DAY, "09:04", 10.0), bar("2030-01-01"))
    catch_up(spark, job.writers())
    assert job.result().isEmpty()

    deliver(inbox, "11:04", bar(DAY, "09:04", 12.0))
    deliver(inbox, "11:04:01", bar(DAY, "09:04", 99.0))
    inbox.advance_clock(at("11:10"))
    catch_up(spark, job.writers())
    assert rows(job.result(), "window_start", "open_price", "close_price") == [
        (at("09:00"), 10.0, 12.0)
    ]
    assert rows(job.late_bars(), "start_price") == [(99.0,)]

    inbox.close()
    catch_up(spark, job.writers())
    assert rows(job.result(), "window_start") == [
        (at("09:00"),),
        (datetime(2030, 1, 1, 9),),
    ]


def test_every_valid_bar_is_routed_to_candles_or_late_bars(spark, inbox, tmp_path):
    job = LiveCandles(inbox, str(tmp_path / "job"))
    bad_bars = [
        bar(None, delivered_at=datetime(2023, 1, 1)),
        bar(delivered_at=datetime(2023, 1, 1)),
    ]
    batches = [
        [
            make_delivered_bar("1969-12-31", "23:00", 1.0),
            make_delivered_bar("2999-01-01", "09:00", 2.0),
            *bad_bars,
        ],
        [
            make_delivered_bar(DAY, "09:00", 3.0),
            make_delivered_bar("2022-06-01", "09:00", 4.0),
        ],
        [make_delivered_bar(DAY, "09:30", 5.0)],
    ]
    for bars in batches:
        deliver_raw_bars(inbox, *bars)
        if bars is batches[-1]:
            inbox.close()
        catch_up(spark, job.writers())
    assert rows(job.result(), "open_price") == [(1.0,), (2.0,), (3.0,), (4.0,)]
    assert rows(job.late_bars(), "start_price") == [(5.0,), (10.0,)]


def test_alerts_handle_pre_epoch_timestamps_and_long_flat_periods(
    spark, inbox, tmp_path
):
    job = PriceAlerts(inbox, str(tmp_path / "job"))
    times = [f"{minute // 60:02d}:{minute % 60:02d}" for minute in range(1100)]
    prices = [100.0] * 512 + [105.0] * 587 + [99.0]
    deliver_raw_bars(
        inbox, *(make_delivered_bar("1969-12-31", *pair) for pair in zip(times, prices))
    )
    inbox.close()
    catch_up(spark, job.writers())
    assert rows(job.result(), "alert_time", "direction", "reference_price") == [
        (datetime(1969, 12, 31, 8, 32), "up", 100.0),
        (datetime(1969, 12, 31, 18, 19), "down", 105.0),
    ]


def test_state_size_stays_bounded_while_processing_backlog(spark, inbox, tmp_path):
    days = weekdays(8)
    backlog = [make_delivered_bar(day, isin=str(i)) for i in range(100) for day in days]
    deliver_raw_bars(inbox, *backlog)
    inbox.close()
    job = LiveCandles(inbox, str(tmp_path / "job"), batch_bars=100)
    upstream_writer, candle_writer = job.writers()
    catch_up(spark, [upstream_writer])
    query = candle_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        <= 200
    )
    assert rows(job.result(), "bar_count") == [(1,)] * len(backlog)


def test_interrupted_late_data_filter_routes_bars_exactly_once(
    spark, inbox, tmp_path, stop_after
):
    job = TradingBursts(inbox, str(tmp_path / "job"))
    deliver_raw_bars(inbox, make_delivered_bar(), bar())
    inbox.close()
    for moves_done in (1, 2, 1):
        with stop_after(moves_done):
            try:
                catch_up(spark, job.writers())
            except StreamingQueryException as error:
                raise InterruptedError from error
    catch_up(spark, job.writers())
    assert (rows(job.result(), "bar_count"), job.late_bars().count()) == ([(1,)], 1)


def test_table_rejects_different_checkpoint(spark, inbox, tmp_path):
    deliver(inbox, "10:00", bar(DAY))
    catch_up(spark, DistinctBars(inbox, str(tmp_path / "job")).writers())
    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        catch_up(spark, DistinctBars(inbox, str(tmp_path / "copy")).writers())


def test_out_of_order_bar_merges_two_bursts(spark, inbox, tmp_path):
    job = TradingBursts(inbox, str(tmp_path / "job"))
    deliver(inbox, "10:40", bar(DAY, "09:00"), bar(DAY, "10:00"), bar(DAY, "10:31"))
    inbox.advance_clock(at("11:30"))
    catch_up(spark, job.writers())
    deliver(inbox, "11:30", bar(DAY, "09:30"))
    inbox.close()
    catch_up(spark, job.writers())
    assert rows(job.result(), "burst_start", "burst_end", "bar_count") == [
        (at("09:00"), at("10:00"), 3),
        (at("10:31"), at("10:31"), 1),
    ]


def test_running_alerts_wait_for_out_of_order_prices(spark, inbox, tmp_path):
    job = PriceAlerts(inbox, str(tmp_path / "job"))
    queries = start_queries(spark, job.writers(), every="100 milliseconds")

    def collect_alerts():
        for query in queries:
            query.processAllAvailable()
        return rows(job.result(), "alert_time", "direction", "price", "reference_price")

    try:
        deliver(inbox, "10:00", bar(DAY, "09:00", 100.0), bar(DAY, "09:30", 106.0))
        assert collect_alerts() == []
        deliver(inbox, "11:00", bar(DAY, "09:10", 105.0), bar(DAY, "10:50", 99.0))
        deliver(inbox, "12:00", bar(DAY, "11:55", 99.0))
        assert collect_alerts() == [(at("09:10"), "up", 105.0, 100.0)]
        inbox.close()
        assert collect_alerts()[1:] == [(at("10:50"), "down", 99.0, 105.0)]
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize(
    ("make_job", "column", "expected"),
    [
        (LiveDailyReport, "daily_traded_volume", [11]),
        (PriceBoard, "day_volume", [11]),
        (DistinctBars, "traded_volume", [1, 10]),
        (MarketActivity, "turnover_eur", [110.0] * 4),
    ],
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, inbox, tmp_path, make_job, column, expected
):
    deliver(inbox, "10:00", bar(DAY, volume=1))
    catch_up(spark, make_job(inbox, str(tmp_path / "job")).writers())
    deliver(inbox, "11:00", bar(DAY, volume=10))
    original_write = StoredTable._write

    def write_and_fail(*args):
        original_write(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", write_and_fail)
        catch_up(spark, make_job(inbox, str(tmp_path / "job")).writers())

    restarted = make_job(inbox, str(tmp_path / "job"))
    catch_up(spark, restarted.writers())
    assert [value for (value,) in rows(restarted.result(), column)] == expected


def test_ingest_loads_each_dated_file_once_regardless_of_age(spark, tmp_path):
    lines = [HEADER, f"XX1,XX,{DAY},09:00,1,1,1,1,5"]
    source = write_files(
        tmp_path / "in",
        dict.fromkeys([f"{DAY}/a.csv", "staging/b.csv", "2022-13-01/c.csv"], lines),
    )
    job = FeedIngest(spark, source, str(tmp_path / "job"))
    catch_up(spark, job.writers())

    write_files(tmp_path / "in", {"2021-01-04/late/d.csv": lines})
    os.utime(f"{source}/2021-01-04/late/d.csv", (1e9, 1e9))
    catch_up(spark, job.writers())
    assert rows(job.result(), "file_key") == [
        ("2021-01-04/late/d.csv",),
        (f"{DAY}/a.csv",),
    ]


def test_ingest_loads_hidden_files_once(spark, tmp_path):
    lines = [HEADER, f"XX1,XX,{DAY},09:00,1,1,1,1,5"]
    keys = [f"{DAY}/_a=1.csv", f"{DAY}/_b.csv", f"{DAY}/_late/c.csv"]
    for key in keys:
        job = FeedIngest(
            spark, write_files(tmp_path / "in", {key: lines}), str(tmp_path / "job")
        )
        catch_up(spark, job.writers())
    assert rows(job.result(), "file_key") == [(key,) for key in keys]


def test_running_stream_leaves_session_unchanged(spark, inbox, tmp_path):
    original_conf = spark.conf.getAll
    catch_up(spark, TradingBursts(inbox, str(tmp_path / "job")).writers())
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
