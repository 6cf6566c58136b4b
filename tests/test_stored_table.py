import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dailybars.errors import IncompleteCommitError
from dailybars.sources.table import SecurityTable, StoredTable, partition_by_trade_date
from tests.compare import rows, snapshot
from tests.made_up import bar

MONDAY = "2022-01-03"
TUESDAY = "2022-01-04"
WEDNESDAY = "2022-01-05"


@pytest.fixture
def table(spark, tmp_path):
    schema = "trade_date string, isin string, traded_volume bigint"
    return StoredTable(spark, str(tmp_path), schema, partition_by_trade_date())


@pytest.fixture
def volumes(frame):
    def make_volumes_df(*entries):
        bars = frame(
            bar(day, isin=isin, volume=volume) for day, isin, volume in entries
        )
        return bars.select("trade_date", "isin", "traded_volume")

    return make_volumes_df


def add_up(stored, incoming):
    grouped = stored.unionByName(incoming).groupBy("trade_date", "isin")
    return grouped.agg(F.sum("traded_volume").alias("traded_volume"))


def test_upsert_rewrites_only_affected_partitions(table, volumes, tmp_path):
    keys = ["trade_date", "isin"]
    table.upsert(
        volumes(
            (MONDAY, "A", 1), (TUESDAY, "A", 2), (TUESDAY, None, 3), ("x/y", "A", 4)
        ),
        keys,
    )
    monday_snapshot = snapshot(tmp_path / f"day={MONDAY}")
    table.upsert(volumes((TUESDAY, None, 30), (None, "A", 5)), keys)

    assert snapshot(tmp_path / f"day={MONDAY}") == monday_snapshot
    assert sorted(table.partitions()) == [MONDAY, TUESDAY, "undated"]
    assert rows(table.read([TUESDAY, WEDNESDAY, "undated"])) == [
        (None, "A", 5),
        (TUESDAY, None, 30),
        (TUESDAY, "A", 2),
        ("x/y", "A", 4),
    ]


def test_append_with_change_id_is_idempotent(table, volumes):
    for change_id in ("load 1/2.a", "load 1/2.a", "load 1/2.b", None, None):
        table.append(volumes((MONDAY, "A", 1)), change_id)
    assert table.read().count() == 4


def test_partition_can_be_cleared(table, volumes):
    table.append(volumes((MONDAY, "A", 1), (TUESDAY, "A", 2)))
    table.replace_partitions(volumes(), cleared=[MONDAY])
    assert rows(table.read()) == [(TUESDAY, "A", 2)]


@pytest.mark.parametrize(
    ("write", "moves_done"),
    [*(("merge", n) for n in range(7)), ("append", 1), ("append", 3)],
)
def test_commit_interrupted_between_renames_is_applied_exactly_once_on_retry(
    table, volumes, stop_after, write, moves_done
):
    table.append(volumes((MONDAY, "A", 1), (TUESDAY, "A", 2)))
    batch = volumes((MONDAY, "A", 10), (TUESDAY, "A", 20), (WEDNESDAY, "A", 30))

    def write_batch():
        if write == "merge":
            table.merge(batch, add_up, "delivery")
        else:
            table.append(batch, "delivery")

    with stop_after(moves_done):
        write_batch()
    with pytest.raises(IncompleteCommitError):
        table.read()
    write_batch()
    totals = rows(add_up(table.read(), volumes()))
    assert totals == [(MONDAY, "A", 11), (TUESDAY, "A", 22), (WEDNESDAY, "A", 30)]


def count_stored_rows(folder) -> int:
    """Count the rows in all Parquet part files under a folder, including hidden ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def test_writer_deletes_only_its_own_replaced_files(spark, table, volumes, tmp_path):
    earlier_run = StoredTable(
        spark, str(tmp_path), "trade_date string", partition_by_trade_date()
    )
    earlier_run.append(volumes(*[(MONDAY, "A", 1)] * 10))
    for volume in range(3):
        table.replace_partitions(volumes((MONDAY, "A", volume)))
    assert rows(table.read()) == [(MONDAY, "A", 2)]
    assert count_stored_rows(tmp_path) == 10 + 1


def test_security_table_writes_incrementally_and_compacts_versions(
    spark, volumes, tmp_path
):
    table = SecurityTable(
        spark, str(tmp_path), "isin string, traded_volume bigint", max_versions=3
    )
    expected = {str(i): 0 for i in range(100)}
    row_counts = []
    table.put(volumes(*((MONDAY, *entry) for entry in expected.items())), "all")
    for i in range(1, 8):
        expected[str(i % 2)] = i
        table.put(volumes((MONDAY, str(i % 2), i)), f"change {i}")
        row_counts.append(count_stored_rows(tmp_path))
    assert row_counts == [101, 102, 100, 101, 102, 100, 101]
    assert rows(table.read()) == sorted(expected.items())
    assert rows(table.read(volumes((MONDAY, "1", 0), (MONDAY, "new", 0)))) == [("1", 7)]


def test_read_near_prunes_partitions_and_pushes_down_ranges(
    table, volumes, settings, capsys
):
    days = MONDAY, TUESDAY, WEDNESDAY
    table.append(volumes(*((day, "A", volume) for day in days for volume in range(9))))
    batch = volumes((MONDAY, "B", 1), (MONDAY, "B", 3), (TUESDAY, "B", 8))
    result = table.read_near(batch, "trade_date", "traded_volume")
    assert rows(result) == [*((MONDAY, "A", n) for n in (1, 2, 3)), (TUESDAY, "A", 8)]
    with settings({"spark.sql.maxMetadataStringLength": "5000"}):
        table.read_near(batch, "trade_date", "traded_volume").explain()
    assert "LessThanOrEqual(traded_volume,3)" in capsys.readouterr().out
    assert len(result.inputFiles()) == 2
