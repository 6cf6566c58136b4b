import json
from dataclasses import asdict, replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from dailybars.__main__ import main
from dailybars.config import JobConfig, SourceConfig, TargetConfig
from dailybars.errors import (
    DateRangeError,
    LedgerError,
    MissingColumnError,
    MissingSourceError,
    UnsupportedFormatError,
)
from dailybars.jobs import report_job
from dailybars.jobs.report_job import RunResult, Step, run_report_job
from dailybars.schema import REPORT_COLUMNS, ColumnMapping, MeasureNames
from dailybars.sources.ledger import read_ledger
from dailybars.sources.reports import list_reports, read_reports
from tests.compare import rows, snapshot
from tests.made_up import HEADER, EXAMPLE_BARS, EXAMPLE_REPORT, write_files

EVENING = datetime(2021, 4, 20, 19)


@pytest.fixture
def config(tmp_path):
    files = {
        f"{day}/{day}_BARS_{time[:2]}.csv": [
            HEADER,
            ",".join(map(str, ["XX1", "XX", day, time, *rest])),
        ]
        for day, time, *rest in EXAMPLE_BARS
    }
    source = SourceConfig(write_files(tmp_path / "source", files), "2021-04-17")
    return JobConfig(source, TargetConfig(str(tmp_path / "target")))


def with_source(config, **overrides):
    return replace(config, source=replace(config.source, **overrides))


def with_target(config, **overrides):
    return replace(config, target=replace(config.target, **overrides))


def test_first_run_publishes_report_and_updates_ledger(spark, config, tmp_path):
    write_files(
        tmp_path / "source",
        {"2021-04-19/z.csv": [HEADER, "AA1,A,2021-04-19,09:00,1,1,1,1,1"]},
    )
    result = run_report_job(spark, config, EVENING)

    assert result.report_key == "report1/daily_report1_20210420_190000.parquet"
    assert result.dates_read == tuple(f"2021-04-{day}" for day in range(16, 21))
    report = pq.read_table(tmp_path / "target" / result.report_key)
    assert report.column_names == [
        "ISIN",
        "Date",
        *REPORT_COLUMNS[2:-1],
        "change_prev_closing_%",
    ]
    rows_in_file_order = [tuple(row.values()) for row in report.to_pylist()]
    assert rows_in_file_order == [
        ("AA1", "2021-04-19", 1, 1, 1, 1, 1, None),
        *EXAMPLE_REPORT,
    ]
    assert rows(read_ledger(spark, config.target.ledger_path)) == [
        (f"2021-04-{day}", "2021-04-20 190000") for day in range(17, 21)
    ]


def test_rerun_is_noop_and_incremental_run_reprocesses_lookback_day(
    spark, config, tmp_path
):
    run_report_job(spark, config, datetime(2021, 4, 18, 12))
    first_run_snapshot = snapshot(tmp_path / "target")
    assert run_report_job(spark, config, datetime(2021, 4, 18, 19)) == RunResult()
    assert snapshot(tmp_path / "target") == first_run_snapshot

    incremental_result = run_report_job(spark, config, EVENING)
    assert incremental_result.dates_recorded == (
        "2021-04-18",
        "2021-04-19",
        "2021-04-20",
    )
    assert snapshot(tmp_path / "target").items() > first_run_snapshot.items()
    report = read_reports(spark, config.target, [incremental_result.report_key])
    assert rows(report, *REPORT_COLUMNS) == [
        (*EXAMPLE_REPORT[1][:-1], None),
        EXAMPLE_REPORT[2],
    ]


def test_backfill_includes_late_arriving_file(spark, config, tmp_path):
    run_report_job(spark, config, EVENING)
    late_lines = [HEADER, "XX1,XX,2021-04-19,08:30,23,23,23,23,14"]
    write_files(tmp_path / "source", {"2021-04-19/late/extra.csv": late_lines})

    backfill_result = run_report_job(
        spark, config, EVENING.replace(hour=21), redo_from="2021-04-19"
    )
    report = read_reports(spark, config.target, [backfill_result.report_key])
    volumes = rows(report, "trade_date", "daily_traded_volume")
    assert volumes == [("2021-04-18", 10286), ("2021-04-19", 3586 + 14)]


def test_dates_without_files_are_recorded_without_report_or_format_check(
    spark, config, tmp_path
):
    no_data_config = with_target(
        with_source(config, first_date="2021-05-01"), report_format="orc"
    )
    result = run_report_job(spark, no_data_config, datetime(2021, 5, 1))
    assert (result.dates_recorded, result.report_key) == (("2021-05-01",), None)
    assert not (tmp_path / "target" / "report1").exists()


@pytest.mark.parametrize(
    ("stop_at", "visible"), [(Step.STAGED, 0), (Step.PUBLISHED, 1)]
)
def test_interrupted_run_can_be_retried(spark, config, stop_at, visible):
    def interrupt(step):
        if step is stop_at:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_report_job(spark, config, EVENING, on_step=interrupt)
    assert len(list_reports(spark, config.target)) == visible
    assert read_ledger(spark, config.target.ledger_path).isEmpty()

    run_report_job(spark, config, EVENING)
    assert rows(read_reports(spark, config.target), *REPORT_COLUMNS) == EXAMPLE_REPORT


def test_failed_write_task_leaves_no_partial_output(
    spark, config, tmp_path, monkeypatch
):
    def fail_on_last_row(report):
        check = assert_true(col("Date") < "2021-04-19", "made-up disk failure")
        return report.coalesce(1).withColumn("check", check.cast("string"))

    monkeypatch.setattr(report_job, "in_report_order", fail_on_last_row)
    with pytest.raises(Exception, match="made-up disk failure"):
        run_report_job(spark, config, EVENING)
    assert snapshot(tmp_path / "target") == {}


def test_custom_column_mapping_output_names_and_format(spark, tmp_path):
    files = {
        "2021-04-20.csv": ["qty,px.last,time,date,ticker", '2,1.5,1,2021-04-20,"a,b"']
    }
    mapping = ColumnMapping(
        "ticker", "date", "time", "px.last", "px.last", "px.last", "qty"
    )
    columns = ("ticker", "date", "time", "px.last", "qty")
    source = SourceConfig(
        write_files(tmp_path / "in", files), "2021-04-20", columns, mapping
    )
    target = TargetConfig(
        str(tmp_path / "out"), "done", "r", "%Y/%d", "csv", MeasureNames(*"oclhvp")
    )

    assert (
        run_report_job(spark, JobConfig(source, target), EVENING).report_key
        == "r2021/20.csv"
    )
    assert list_reports(spark, target) == ["r2021/20.csv"]
    parts = [
        text.partition(b"\n") for text in snapshot(tmp_path / "out" / "r2021").values()
    ]
    assert {header for header, _, _ in parts} == {b"ticker,date,o,c,l,h,v,p"}
    assert (
        b"".join(body for _, _, body in parts)
        == b'"a,b",2021-04-20,1.5,1.5,1.5,1.5,2,\n'
    )
    assert read_ledger(spark, str(tmp_path / "out" / "done")).count() == 1


@pytest.mark.parametrize(
    ("source", "target", "error"),
    [
        ({"first_date": "2021-04-21"}, {}, DateRangeError),
        ({"first_date": "17.04.2021"}, {}, DateRangeError),
        ({"folder": "no-such-folder"}, {}, MissingSourceError),
        ({"columns": (*HEADER.split(","), "Currency")}, {}, MissingColumnError),
        ({}, {"report_format": "orc"}, UnsupportedFormatError),
        ({}, {"ledger_name": "../source/2021-04-15"}, LedgerError),
    ],
)
def test_invalid_config_raises_without_writing(
    spark, config, tmp_path, source, target, error
):
    before = snapshot(tmp_path)
    with pytest.raises(error):
        run_report_job(
            spark, with_target(with_source(config, **source), **target), EVENING
        )
    assert snapshot(tmp_path) == before


def test_command_line(spark, config, tmp_path, capsys):
    path = tmp_path / "job.json"
    path.write_text(json.dumps(asdict(config)))
    main([str(path), "--run-time", "2021-04-20T19:00:00"])
    assert [json.loads(capsys.readouterr().out)["report_key"]] == list_reports(
        spark, config.target
    )

    with pytest.raises(SystemExit, match="1"):
        main([str(path), "--run-time", "2021-01-01"])
    assert "after the run date" in capsys.readouterr().err


def test_report_includes_data_from_hidden_files(spark, tmp_path):
    volumes = {"a.csv": 1, "_late/b.csv": 10, "_c.csv": 100, ".d/.e 100%.csv": 1000}
    files = {
        f"2021-04-20/{name}": [HEADER, f"XX1,XX,2021-04-20,09:00,1,1,1,1,{volume}"]
        for name, volume in volumes.items()
    }
    source = write_files(tmp_path / "source", files | {"2021-04-20/nothing.csv": []})
    config = JobConfig(
        SourceConfig(source, "2021-04-20"), TargetConfig(str(tmp_path / "target"))
    )
    run_report_job(spark, config, EVENING)
    assert rows(read_reports(spark, config.target), "daily_traded_volume") == [(1111,)]
