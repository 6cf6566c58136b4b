"""Tests that individual steps behave the same standalone as they do in the job."""

import pyarrow as pa
import pyarrow.parquet as pq

from dailybars.plans import site, steps
from tests.compare import rows, snapshot
from tests.made_up import BAR_ARROW_SCHEMA, bar


def test_empty_report_is_not_published(spark, empty_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(site, "scratch_folder", lambda *_: str(tmp_path))
    assert steps.publish_report(spark, str(empty_dir)).isEmpty()
    assert not snapshot(tmp_path)


def test_csv_report_preserves_leading_zeros_in_keys(spark, tmp_path):
    bars = pa.Table.from_pylist([bar(isin="007"), bar(isin="07")], BAR_ARROW_SCHEMA)
    pq.write_table(bars, tmp_path / "bars.parquet")
    assert rows(steps.sink_csv(spark, str(tmp_path)), "isin") == [("007",), ("07",)]


def test_csv_scan_infers_column_types(spark, tmp_path):
    reports = pa.table({"count": ["1"], "price": ["1.5"], "day": ["2022-01-04"]})
    pq.write_table(reports, tmp_path / "published_reports.parquet")
    types = dict(steps.scan_csv(spark, str(tmp_path)).dtypes)
    assert types == {"count": "bigint", "price": "double", "day": "string"}
