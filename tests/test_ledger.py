from datetime import date, datetime

import pytest

from dailybars.errors import DateRangeError, LedgerError
from dailybars.operators.calendars import describe_plan
from dailybars.sources.ledger import append_ledger, read_ledger
from tests.compare import rows, snapshot
from tests.made_up import write_files

EXISTING_ROWS = [
    (f"2022-04-{day}", "2022-04-02 12:33:23") for day in ("03", "11", "12", "13")
]
EXISTING_LINES = ["source_data,datetime_of_processing", *map(",".join, EXISTING_ROWS)]
NOON = datetime(2022, 4, 16, 12)


@pytest.mark.parametrize(
    ("has_ledger", "first_day", "run_day", "days_to_read"),
    [
        pytest.param(False, 12, 16, range(11, 17), id="first run"),
        pytest.param(True, 12, 16, range(13, 17), id="resumed"),
        pytest.param(True, 12, 13, [], id="nothing pending"),
        pytest.param(True, 10, 14, range(9, 15), id="everything after the gap"),
        pytest.param(True, 16, 16, [15, 16], id="first date is the run date"),
    ],
)
def test_planned_dates(spark, tmp_path, has_ledger, first_day, run_day, days_to_read):
    write_files(tmp_path, {"ledger.csv": EXISTING_LINES} if has_ledger else {})
    ledger = read_ledger(spark, str(tmp_path / "ledger.csv"))
    plan = sorted(
        describe_plan(ledger, f"2022-04-{first_day}", date(2022, 4, run_day)).collect()
    )
    assert [int(day.calendar_date[-2:]) for day in plan if day.to_read] == list(
        days_to_read
    )
    assert [int(day.calendar_date[-2:]) for day in plan if day.to_record] == [
        day for day in days_to_read if day >= first_day
    ]


@pytest.mark.parametrize(
    "first_date", ["2022-04-17", "3000-12-30", "2022-02-30", "2022-4-1", "20220401"]
)
def test_future_or_malformed_first_date_is_rejected(spark, tmp_path, first_date):
    with pytest.raises(DateRangeError):
        describe_plan(
            read_ledger(spark, str(tmp_path / "absent")), first_date, NOON.date()
        )


def test_append_creates_ledger_unless_date_list_is_empty(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    append_ledger(spark, str(path), [], NOON)
    assert not path.exists()
    append_ledger(spark, str(path), ["2022-04-16"], NOON)
    assert list(snapshot(path).values()) == [
        b"source_data,datetime_of_processing\n2022-04-16,2022-04-16 120000\n"
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_append_migrates_single_file_ledger(spark, tmp_path, line_end):
    path = (
        write_files(tmp_path, {"ledger.csv": EXISTING_LINES}, line_end) + "/ledger.csv"
    )
    append_ledger(spark, path, ["2022-04-13", "2022-04-14"], NOON)
    appended_rows = [
        ("2022-04-13", "2022-04-16 120000"),
        ("2022-04-14", "2022-04-16 120000"),
    ]
    assert rows(read_ledger(spark, path)) == EXISTING_ROWS + appended_rows


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_migration_preserves_all_rows(
    spark, tmp_path, stop_after, moves_done
):
    path = write_files(tmp_path, {"ledger.csv": EXISTING_LINES}) + "/ledger.csv"
    with stop_after(moves_done):
        append_ledger(spark, path, ["2022-04-14"], NOON)
    assert rows(read_ledger(spark, path)) == EXISTING_ROWS
    append_ledger(spark, path, ["2022-04-14"], NOON)
    assert rows(read_ledger(spark, path)) == [
        *EXISTING_ROWS,
        ("2022-04-14", "2022-04-16 120000"),
    ]


def test_append_preserves_manually_added_columns(spark, tmp_path):
    path = write_files(
        tmp_path, {"by hand.csv": ["remark,source_data", " checked ,2022-04-01"]}
    )
    append_ledger(spark, path, ["2022-04-02"], NOON)
    assert rows(read_ledger(spark, path), "source_data", "remark") == [
        ("2022-04-01", " checked "),
        ("2022-04-02", None),
    ]


def test_missing_date_column_raises_and_leaves_ledger_unchanged(spark, tmp_path):
    path = (
        write_files(tmp_path, {"ledger.csv": ["day,stamp", "2022-04-01,x"]})
        + "/ledger.csv"
    )
    before = snapshot(tmp_path)
    with pytest.raises(LedgerError):
        append_ledger(spark, path, ["2022-04-02"], NOON)
    assert snapshot(tmp_path) == before


def test_ledger_is_empty_after_failed_first_append(spark, tmp_path):
    path = write_files(tmp_path, {"_temporary/0/part.csv": EXISTING_LINES})
    assert read_ledger(spark, path).isEmpty()
