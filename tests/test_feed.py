"""Tests for the feed reader. All lines are synthetic, and many are deliberately malformed."""

import gzip
import os
from datetime import datetime
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from dailybars import scratch
from dailybars.errors import UnsafeKeyError, UnsupportedFormatError
from dailybars.functions import csv_text
from dailybars.jobs.bar_archive import export_bars
from dailybars.jobs.feed_conversion import ConvertedFeed
from dailybars.operators.feed_audits import (
    audit_feed_completeness,
    infer_feed_schemas,
    summarize_late_files,
)
from dailybars.schema import BAR_COLUMNS
from dailybars.sources.dataset import load_feed_tables
from dailybars.sources.feed import Feed, extract_dates
from dailybars.sources.ledger import append_ledger, read_ledger
from dailybars.sources.restore import FeedReplay
from dailybars.sources.storage import encode_key
from tests.compare import rows, snapshot
from tests.made_up import HEADER, SCHEMAS, bar, write_files

DAY = "2022-04-01"
VALID_LINE = f"XX1,XX,{DAY},09:00,1,1,1,1,5"


def reference_split_line(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(9) for chars in product('a,"', repeat=length)
    ]
    line = col("line")
    fields = when(
        csv_text.has_valid_quoting(csv_text.split_cells(line)),
        csv_text.parse_header(line),
    )
    parsed_df = spark.createDataFrame(pa.table({"line": lines})).select(line, fields)
    assert dict(parsed_df.collect()) == {
        line: reference_split_line(line) for line in lines
    }


def test_extract_uses_per_file_headers_and_prunes_other_dates(spark, tmp_path):
    files = {
        f"{DAY}/a.csv": ["ISIN,Extra,TradedVolume", "A,x,1.0"],
        f"{DAY}_resend/late/b.csv": ["TradedVolume,ISIN,ISIN", " 2 , B,ignored", "3"],
        "2022-04-02/c.csv": ["ISIN", "C"],
    }
    bars = extract_dates(spark, write_files(tmp_path, files), ["2022-03-31", DAY])
    assert rows(bars, "traded_volume", "isin", "mnemonic") == [
        (1, "A", None),
        (2, " B", None),
        (3, None, None),
    ]
    assert len(bars.inputFiles()) == 2


def test_extract_handles_bom_crlf_and_gzip(spark, tmp_path):
    write_files(
        tmp_path, {f"{DAY}/windows.csv": ["\ufeff" + HEADER, VALID_LINE, ""]}, "\r\n"
    )
    (tmp_path / DAY / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}".encode())
    )
    bars = extract_dates(spark, str(tmp_path), [DAY])
    assert rows(bars, "isin", "traded_volume") == [("XX1", 5)] * 2


def test_reading_header_does_not_scan_whole_file(spark, tmp_path):
    # The file is deliberately truncated so that a full read would fail.
    lines = "\n".join([HEADER, *(f"{VALID_LINE}{i}" for i in range(100_000))])
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(lines.encode())[:100_000])
    assert rows(Feed.from_folder(spark, str(tmp_path)).files, "header_line") == [
        (HEADER,)
    ]


def test_extract_reads_all_files_on_non_default_filesystem(spark, tmp_path, settings):
    keys = [f"{DAY}/_late/_a.csv", f"{DAY}/b 100%.csv", f"{DAY}_resend/c.csv"]
    folder = write_files(tmp_path, dict.fromkeys(keys, [HEADER, VALID_LINE]))
    with settings({"fs.viewfs.mounttable.feeds.link./in": f"file://{folder}"}):
        bars = extract_dates(spark, "viewfs://feeds/in", [DAY])
        assert rows(bars, "file_key", "traded_volume") == [(key, 5) for key in keys]


def test_hidden_parquet_files_are_extracted(spark, tmp_path):
    (tmp_path / DAY / ".late").mkdir(parents=True)
    keys = [f"{DAY}/.late/a.parquet", f"{DAY}/_b.parquet", f"{DAY}/c.parquet"]
    for key in keys:
        pq.write_table(pa.table({"ISIN": [key]}), tmp_path / key)
    bars = extract_dates(spark, str(tmp_path), [DAY], "parquet")
    assert rows(bars, "file_key", "isin") == list(zip(keys, keys))


def test_large_file_is_read_in_multiple_partitions_without_broadcast(
    spark, tmp_path, settings, monkeypatch
):
    files = {
        f"{DAY}/large.csv": [
            "TradedVolume,ISIN",
            *(f"{volume},L" for volume in range(3000)),
        ],
        f"{DAY}/small.csv": ["ISIN,TradedVolume", "S,7"],
    }
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 1)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        feed = Feed.from_folder(spark, write_files(tmp_path, files))
        assert feed.lines.select(spark_partition_id()).distinct().count() > 8
        assert rows(feed.bars(), "isin", "traded_volume") == [
            *(("L", n) for n in range(3000)),
            ("S", 7),
        ]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize("dates", [[], [DAY]])
def test_empty_source_returns_empty_dataframe_with_all_columns(
    spark, tmp_path, dates, file_format
):
    bars = extract_dates(spark, str(tmp_path), dates, file_format)
    assert (bars.columns, bars.count()) == (["file_key", *BAR_COLUMNS], 0)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_and_extract_round_trip(spark, frame, tmp_path, file_format):
    bars = frame(
        [bar(DAY, price=0.1 + 0.2, security_desc=' "A", b '), bar("2022-04-04")]
    )
    export_bars(bars, str(tmp_path / "export"), file_format)
    extracted_df = extract_dates(spark, str(tmp_path / "export"), [DAY], file_format)
    assert rows(extracted_df, *BAR_COLUMNS) == rows(
        bars.filter(col("trade_date") == DAY), *BAR_COLUMNS
    )


def test_unsupported_source_format_is_rejected(spark, tmp_path):
    with pytest.raises(UnsupportedFormatError):
        extract_dates(spark, str(tmp_path), [DAY], "json")


def test_conversion_reconciles_line_counts_and_is_idempotent(spark, tmp_path):
    reject_reasons = {
        VALID_LINE + " pcs": "bad_number",
        '"' + VALID_LINE: "bad_quoting",
        HEADER: "repeated_header",
        VALID_LINE + ",": "too_many_fields",
        VALID_LINE.replace("09:00", "9.00"): "unsound_bar",
    }
    source = write_files(
        tmp_path / "in",
        {
            "a.csv": [HEADER, VALID_LINE, "", VALID_LINE, *reject_reasons],
            "b.csv": [HEADER],
        },
    )
    converted = ConvertedFeed(spark, str(tmp_path / "out"))
    for _ in range(2):
        converted.load(source)
        assert rows(converted.balance()) == [
            ("a.csv", 8, 1, 4, 1, 2, 10),
            ("b.csv", 0, 0, 0, 0, 0, 0),
        ]
        assert rows(converted.quarantine(), "line_text", "reason") == sorted(
            reject_reasons.items()
        )
    assert (tmp_path / "out" / "bars" / f"trade_date={DAY}").is_dir()


def test_folder_audit_uses_file_modification_times(spark, tmp_path):
    files = {
        f"{DAY}/{DAY}_BARS_08.csv": [HEADER],
        f"{DAY}/{DAY}_BARS_09.csv": [HEADER, VALID_LINE],
    }
    source = write_files(tmp_path / "source", files)
    for key, time in zip(files, ("09:01", "20:00")):
        mtime = datetime.fromisoformat(f"{DAY} {time}+02:00").timestamp()
        os.utime(f"{source}/{key}", (mtime, mtime))
    run_time = datetime(2022, 4, 1, 19)
    append_ledger(spark, str(tmp_path / "ledger"), [DAY], run_time)

    feed = Feed.from_folder(spark, source)
    audit_df = audit_feed_completeness(
        feed, run_time.date(), run_time.date(), range(8, 11)
    )
    states = rows(audit_df, "file_hour", "file_state", "delay_seconds")
    assert states == [(8, "empty", 60), (9, "ok", 36000), (10, "absent", None)]
    late_files_df = summarize_late_files(
        feed, read_ledger(spark, str(tmp_path / "ledger"))
    )
    assert rows(late_files_df, "file_key", "missed_volume") == [
        (f"{DAY}/{DAY}_BARS_09.csv", 5)
    ]


def test_restored_files_match_captured_files_byte_for_byte(spark, odd_dir, tmp_path):
    files = pq.read_table(odd_dir / "feed_files.parquet").to_pylist()
    expected = {file["file_key"]: file["header_line"] + "\n" for file in files}
    for line in (
        pq.read_table(odd_dir / "feed_lines.parquet").sort_by("line_id").to_pylist()
    ):
        if line["file_key"] in expected:
            expected[line["file_key"]] += line["line_text"] + "\n"

    tables = load_feed_tables(spark, str(odd_dir))
    folder = tmp_path / "source"
    replay = FeedReplay(*tables, str(folder))
    cutoff = datetime(2022, 4, 11, 12)
    replay.deliver(until=cutoff)
    assert set(snapshot(folder)) == {
        file["file_key"] for file in files if file["delivered_at"] <= cutoff
    }
    replay.deliver()
    restored_paths = (
        path for path in folder.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    contents = {
        str(path.relative_to(folder)): path.read_bytes() for path in restored_paths
    }
    assert contents == {
        encode_key(key): text.encode() for key, text in expected.items()
    }
    folder_feed = Feed.from_folder(spark, str(folder))
    table_feed = Feed.from_tables(*tables)
    assert rows(infer_feed_schemas(folder_feed)) == rows(infer_feed_schemas(table_feed))


@pytest.mark.parametrize("key", ["/absolute.csv", "a//b.csv", "folder/"])
def test_replay_rejects_unsafe_file_keys(spark, tmp_path, key):
    file = {
        "file_key": key,
        "header_line": HEADER,
        "delivered_at": datetime(2022, 4, 1),
    }
    files = spark.createDataFrame(pa.Table.from_pylist([file], SCHEMAS["feed_files"]))
    lines = spark.createDataFrame(SCHEMAS["feed_lines"].empty_table())
    with pytest.raises(UnsafeKeyError):
        FeedReplay(files, lines, str(tmp_path / "source"))
