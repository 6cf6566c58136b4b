"""Tests that incremental tables are unaffected by input batching, ordering and retries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from dailybars.config import TargetConfig
from dailybars.errors import UnsupportedFormatError
from dailybars.jobs.attribute_history import AttributeHistory
from dailybars.jobs.bar_archive import (
    BarArchive,
    ValidatedBars,
    export_bars,
    read_csv_export,
)
from dailybars.jobs.current_report import CurrentReport
from dailybars.jobs.report_table import ReportTable
from dailybars.operators.daily import daily_report
from dailybars.plans import sql
from dailybars.schema import REPORT_CHANGE_COLUMN
from dailybars.sources.dataset import load_bars, load_dated_feed_bars, load_table
from dailybars.sources.reports import read_reports
from dailybars.sources.table import SecurityTable
from tests.compare import assert_same_rows, rows, run_sql, snapshot
from tests.made_up import bar, weekdays


@pytest.fixture
def bars(spark, odd_dir):
    return load_bars(spark, str(odd_dir))


def assert_matches_sql(df, query_name, data_dir):
    assert_same_rows(df.toArrow(), run_sql(sql.build_statement(query_name), data_dir))


def test_report_table_matches_full_report_after_unordered_repeated_batches(
    spark, bars, tmp_path
):
    table = ReportTable(spark, str(tmp_path))
    for part in (2, 0, 2, 1):
        table.add_bars(
            bars.where(pmod(F.hash(*bars.columns), lit(3)) == part), f"part {part}"
        )
    assert_same_rows(table.report().toArrow(), daily_report(bars).toArrow())


def test_late_data_updates_next_day_without_reading_older_partitions(
    spark, frame, tmp_path
):
    first, second, late, fourth, fifth = weekdays(5)
    table = ReportTable(spark, str(tmp_path))
    table.add_bars(frame(bar(day) for day in (first, second, fourth, fifth)), "on time")
    before = snapshot(tmp_path / "days")

    # Temporarily corrupt the file so that any read of the first day's partition fails.
    (oldest_file,) = (tmp_path / "days" / f"day={first}").glob("*.parquet")
    content = oldest_file.read_bytes()
    oldest_file.write_bytes(b"not Parquet")
    table.add_bars(frame([bar(late, price=8.0)]), "late")
    oldest_file.write_bytes(content)

    assert rows(
        table.report("changed_by"), "trade_date", REPORT_CHANGE_COLUMN, "changed_by"
    )[2:] == [
        (late, -20.0, "late"),
        (fourth, 25.0, "late"),
        (fifth, 0.0, "on time"),
    ]
    new_files = snapshot(tmp_path / "days").keys() - before.keys()
    assert {key.split("/")[0] for key in new_files} == {f"day={late}", f"day={fourth}"}


def test_batch_interrupted_between_writes_is_applied_exactly_once(
    spark, frame, tmp_path
):
    days = weekdays(4)
    batches = [
        [bar(days[0], price=4.0), bar(days[1], price=5.0), bar(days[1], isin="B")],
        [
            bar(days[0], "08:00", 2.0),
            bar(days[1], "08:00", 3.0),
            bar(days[2]),
            bar(days[1], isin="B"),
        ],
        [bar(days[2], "10:00"), bar(days[3]), bar(days[1], isin="B")],
    ]

    def interrupt(*_):
        raise InterruptedError

    table = ReportTable(spark, str(tmp_path))
    table.add_bars(frame(batches[0]), "first")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SecurityTable, "put", interrupt)
        table.add_bars(frame(batches[1]), "second")
    table.add_bars(frame(batches[1]), "second")
    table.add_bars(frame(batches[2]), "third")
    assert rows(table.report()) == rows(daily_report(frame(sum(batches, []))))


def test_add_bars_is_correct_without_caching(spark, frame, tmp_path, monkeypatch):
    early = [bar(day) for day in weekdays(3)]
    late = [bar(weekdays(1)[0], "08:00", 5.0)]
    monkeypatch.setattr(type(frame([])), "persist", lambda df: df)
    table = ReportTable(spark, str(tmp_path))
    table.add_bars(frame(early), "early")
    table.add_bars(frame(late), "late")
    assert rows(table.report()) == rows(daily_report(frame(early + late)))


def test_backfill_replaces_only_its_date_range_and_is_used_by_later_batches(
    spark, frame, tmp_path
):
    table = ReportTable(spark, str(tmp_path))
    table.add_bars(
        frame(
            bar(day) for day in ("01.01.2022", "2022-01-31", "2022-02-01", "2022-02-09")
        ),
        "old",
    )
    january_snapshot = snapshot(tmp_path / "days" / "day=2022-01-31")

    corrected = frame(
        [
            bar("2022-01-31", price=5.0),
            bar("2022-02-01"),
            bar("2022-02-02 ", price=20.0),
        ]
    )
    for _ in range(2):
        table.backfill(corrected, "2022-02-01", "2022-02-28", "fix")
    table.add_bars(frame([bar("2022-03-01", price=30.0)]), "new")

    assert snapshot(tmp_path / "days" / "day=2022-01-31") == january_snapshot
    assert rows(
        table.report("changed_by"), "trade_date", REPORT_CHANGE_COLUMN, "changed_by"
    ) == [
        ("01.01.2022", None, "old"),
        ("2022-01-31", 0.0, "old"),
        ("2022-02-01", 100.0, "fix"),
        ("2022-02-02 ", 100.0, "fix"),
        ("2022-03-01", 50.0, "new"),
    ]


@pytest.mark.parametrize("moves_done", [1, 3, 5, 7, 9])
def test_add_bars_recovers_interrupted_backfill(
    spark, frame, tmp_path, stop_after, moves_done
):
    day = "2022-02-01"
    table = ReportTable(spark, str(tmp_path))
    table.add_bars(frame([bar(day, volume=1)]), "first")
    with stop_after(moves_done):
        table.backfill(frame([bar(day, volume=100)]), day, day, "fix")
    table.add_bars(frame([bar(day, volume=10)]), "second")
    assert rows(table.report(), "daily_traded_volume") == [(110,)]


def test_backfill_reads_earlier_partitions_only_for_removed_securities(
    spark, frame, tmp_path
):
    prev_day, day, next_day = weekdays(3)
    table = ReportTable(spark, str(tmp_path))
    table.add_bars(
        frame([bar(prev_day, price=5.0), bar(day), bar(next_day, isin="B")]), "first"
    )

    # Temporarily corrupt the files outside the backfill range so that any read of them fails.
    other_files = [
        f
        for f in tmp_path.glob("days/day=*/*.parquet")
        if f.parent.name != f"day={day}"
    ]
    contents = {file: file.read_bytes() for file in other_files}
    for file in other_files:
        file.write_bytes(b"not Parquet")
    table.backfill(frame([bar(day, price=8.0)]), day, day, "corrected")
    for file, content in contents.items():
        file.write_bytes(content)

    table.backfill(frame([]), day, day, "struck out")
    table.add_bars(frame([bar(next_day, price=6.0)]), "second")
    assert rows(table.report(), "trade_date", REPORT_CHANGE_COLUMN) == [
        (prev_day, None),
        (next_day, None),
        (next_day, 20.0),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_read_reports_resolves_known_columns_by_name(
    spark, frame, tmp_path, file_format
):
    report = daily_report(frame([bar(price=1.0), bar(time="10:00", price=2.0)]))
    pdf = report.toArrow().to_pandas()
    for run, variant in enumerate([pdf.iloc[:, ::-1], pdf]):
        getattr(variant, f"to_{file_format}")(
            tmp_path / f"r_{run}.{file_format}", index=False
        )
    target = TargetConfig(str(tmp_path), report_prefix="r_", report_format=file_format)
    assert rows(read_reports(spark, target).drop("report_key")) == rows(report) * 2


def test_archive_is_independent_of_merge_order(spark, bars, odd_dir, tmp_path):
    archive = BarArchive(spark, str(tmp_path))
    feed = load_dated_feed_bars(spark, str(odd_dir))
    for source in (feed, bars, feed):
        archive.merge(source)
    assert_matches_sql(archive.read(), "bar_archive_upsert", odd_dir)


def test_current_report_is_independent_of_merge_order(spark, odd_dir, tmp_path):
    reports = load_table(spark, str(odd_dir), "published_reports")
    current = CurrentReport(spark, str(tmp_path))
    for run_pattern in ("0[15]_", "0[234]_", "0[13]_"):
        current.merge(reports.where(col("report_key").rlike(run_pattern)))
    assert_matches_sql(current.read(), "consolidate_report_runs", odd_dir)


def test_reads_single_file_reports_with_different_column_names_and_types(
    spark, frame, tmp_path
):
    report = daily_report(frame([bar()]))
    pdf = report.toArrow().to_pandas()
    with_float_volume = pdf.astype({"daily_traded_volume": float})
    for run, variant in enumerate(
        [pdf, pdf.add_prefix("old_"), pdf, with_float_volume]
    ):
        variant.to_parquet(tmp_path / f"r_{run}.parquet")
    stored = read_reports(spark, TargetConfig(str(tmp_path), report_prefix="r_"))
    assert rows(stored) == [(f"r_{run}.parquet", *report.first()) for run in range(4)]


def test_attribute_history_is_independent_of_merge_order(
    spark, bars, odd_dir, tmp_path
):
    history = AttributeHistory(spark, str(tmp_path))
    for start, end in [
        ("2022-02-15", "9"),
        ("", "2022-01-20"),
        ("2022-03", "9"),
        ("2022-01-10", "2022-02-14"),
    ]:
        history.merge(bars.where(col("trade_date").between(start, end)))
    assert_matches_sql(history.read(), "security_attribute_history", odd_dir)


def test_union_of_clean_and_quarantined_bars_equals_input(spark, bars, tmp_path):
    validated = ValidatedBars(spark, str(tmp_path / "checked"))
    validated.load(bars)
    combined = validated.clean().unionByName(validated.quarantine().drop("reason"))
    assert_same_rows(combined.toArrow(), bars.toArrow())


def test_export_overwrites_previous_unless_empty_or_format_unsupported(
    spark, frame, tmp_path
):
    folder = str(tmp_path / "export")
    export_bars(frame([bar("2022-01-03")]), folder)
    export_bars(frame([bar("2022-01-04"), bar("4.1.2022")]), folder)
    assert not export_bars(frame([]), folder, "orc")
    with pytest.raises(UnsupportedFormatError):
        export_bars(frame([bar()]), folder, "orc")
    assert rows(read_csv_export(spark, folder), "folder") == [
        ("2022-01-04",),
        ("undated",),
    ]
    assert all(
        content.startswith(b"ISIN,Mnemonic,") for content in snapshot(tmp_path).values()
    )
