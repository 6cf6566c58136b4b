"""Tests for the query plans and operators that handle large and skewed data."""

import random
import re
import statistics
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, when

from dailybars import scratch
from dailybars.errors import ConfigError
from dailybars.operators.components import find_component_roots
from dailybars.operators.frames import join_skewed
from dailybars.operators.ranking import compute_exact_medians, with_running_totals
from dailybars.plans import analytics, reports
from dailybars.sources.dataset import load_dated_feed_bars
from tests.compare import rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that renders a DataFrame's physical plan (the final one if collected)."""

    def explain(df) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.daily_report, 2),
        (reports.period_report, 2),
        (reports.calendar_filled_report, 2),
        (analytics.daily_vwap, 2),
        (analytics.realized_volatility, 2),
        (analytics.max_drawdown, 2),
        (analytics.moving_average_signals, 2),
        (analytics.value_at_risk, 2),
        (analytics.approx_bar_size_quantiles, 1),
    ],
)
def test_bars_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, data_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "security_desc" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(mnemonic\)", plan)


def test_top_movers_applies_window_group_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(analytics.top_movers(spark, data_dir))
    )


def test_filtering_does_not_reparse_feed_lines(spark, data_dir, plan_of):
    plan = plan_of(load_dated_feed_bars(spark, data_dir).dropna())
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_skewed_key_is_split_when_joined_with_own_aggregate(spark, settings, plan_of):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    skewed = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 999)
    )
    with settings(skew_settings):
        joined = join_skewed(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)


def test_running_totals_continue_across_partitions(spark, settings):
    numbers = spark.range(3000).withColumn(
        "group", when(col("id") >= 2500, col("id") % 2)
    )
    with settings(NO_COALESCE_SETTINGS):
        totals = with_running_totals(
            numbers, ["group"], [desc("id")], {"id": col("id")}
        )
        actual = rows(totals, "id", "running_id", "total_id")
    groups = [range(2500), range(2500, 3000, 2), range(2501, 3000, 2)]
    assert actual == sorted(
        (n, sum(group[i:]), sum(group)) for group in groups for i, n in enumerate(group)
    )


def test_medians_are_exact_across_partitions(spark, settings):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(0, size // 2) / 4 for _ in range(size)]
        for size in (*range(1, 30), 4000)
    }
    table = pa.Table.from_pylist(
        [{"size": size, "value": v} for size, values in groups.items() for v in values]
    )
    with settings(NO_COALESCE_SETTINGS):
        actual = rows(
            compute_exact_medians(spark.createDataFrame(table), ["size"], "value")
        )
    assert actual == [
        (size, statistics.median(values), size) for size, values in groups.items()
    ]


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(2).sample(range(1000), 500)
    chain = nodes[:200]
    star = nodes[200:490]
    ring = nodes[490:499]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [(nodes[-1], nodes[-1]), edges[0]]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert rows(find_component_roots(edges_df)) == sorted(expected)


@pytest.mark.parametrize("limit", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_is_broadcast_only_within_size_limits(
    spark, settings, plan_of, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(scratch, limit, 49)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            scratch.broadcast_if_small(spark.range(50)), "id"
        )
        assert len(joined.collect()) == 50
        assert ("Broadcast" in plan_of(joined)) == (limit is None)


def test_temporary_table_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with scratch.temporary_table(spark.range(1).coalesce(1)) as table:
        path = Path(table.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_without_checkpoint_dir_raises_config_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
