"""Generic DataFrame utilities with no market-specific logic."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from dailybars.errors import MissingColumnError
from dailybars.functions.names import quoted


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, in a form that the optimizer can prune."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` if a required column is missing. Names are case-sensitive."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnError(f"the input has no column named {', '.join(missing)}")


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any is missing."""
    require_columns(df.columns, columns)
    return df.selectExpr(*map(quoted, columns))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing a null or NaN. Unlike ``dropna``, this allows predicate pushdown."""
    predicates = [f"{quoted(name)} IS NOT NULL" for name in df.columns]
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.filter(
        " AND ".join(
            [*predicates, *(f"NOT isnan({quoted(name)})" for name in float_columns)]
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark inlines a regular column's expression into every filter that references it. It does not
    inline the output of a generator.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(values)))


def join_skewed(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    The join is null-safe, so it hashes different expressions than a ``groupBy`` on the same keys.
    Both sides therefore come directly from a shuffle, even if ``lookup_df`` is an aggregate.
    Adaptive query execution (AQE) requires this to split a skewed partition across tasks.
    """
    key_aliases = {key: f"_joined_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return skewed_df.join(
        lookup_df.withColumnsRenamed(key_aliases), conditions, how
    ).drop(*key_aliases.values())


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition compute-heavy rows across all cores; Spark would partition them by data size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
