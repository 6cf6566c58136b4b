"""Exact running totals, ranks and medians within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id, zeroifnull

from dailybars.operators.frames import join_skewed
from dailybars.scratch import materialize


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount within its group.

    A plain window would sort an entire group in one task. Instead, the rows are split into
    range partitions of similar size. Each partition computes its own running sum and adds the
    totals of the preceding partitions. ``order`` must be unique within a group.
    """
    range_partitioned = df.repartitionByRange(*groups, *order)
    # Materialize because range boundaries are sampled and would change on recomputation.
    materialized = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    group_window = Window.partitionBy(*groups).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = materialized.groupBy(*groups, "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = partition_totals.select(
        *groups,
        "_slice",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in amounts),
    )

    partition_window = Window.partitionBy(*groups, "_slice").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        join_skewed(materialized, offsets, [*groups, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def compute_exact_medians(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` per group. The column must have no nulls."""
    value_counts = df.groupBy(*groups, value_col).agg(count("*").alias("copies"))
    ranked = with_running_totals(
        value_counts, groups, [value_col], {"rows": col("copies")}
    )
    running_count = col("running_rows")
    group_size = col("total_rows")
    contains_midpoint = (2 * running_count >= group_size) & (
        2 * (running_count - col("copies")) <= group_size
    )
    middle_values = ranked.filter(contains_midpoint).groupBy(*groups)
    return middle_values.agg(
        avg(value_col).alias("median"), F.max(group_size).alias("value_count")
    )
