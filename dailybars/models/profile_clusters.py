"""Cluster securities by their hourly trading profiles.

A single k-means run can converge to a poor local optimum, and restarts on the full dataset are
expensive. Spark therefore first reduces the data to a fixed number of micro-clusters. Their
weighted centroids are clustered with many random restarts, and the best result is refined over
all securities.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    lit,
    map_from_entries,
    sequence,
    struct,
    substring,
    transform,
    zeroifnull,
    zip_with,
)

from dailybars.functions.bars import is_valid_bar
from dailybars.operators.frames import with_columns_evaluated_once, empty_frame
from dailybars.scratch import materialize

HOURS = 24
_CONDENSED_PER_CLUSTER = 16
_N_RESTARTS = 100
# Refinement stops once at most this fraction of securities would be reassigned.
_CONVERGENCE_TOLERANCE = 0.001


def cluster_profiles(
    bars: DataFrame, num_clusters: int = 4, min_bars: int = 50, seed: int = 0
) -> DataFrame:
    """Return each security's cluster and its squared distance to the centroid.

    A profile is the fraction of a security's valid bars in each hour. Clusters are labelled by
    their smallest ISIN. With fewer distinct profiles than ``num_clusters``, each forms its own
    cluster.
    """
    profiles = materialize(
        build_hourly_profiles(bars).filter(col("bar_count") >= min_bars)
    )
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if not num_clusters:
        schema = "isin string, bar_count bigint, cluster_label string, squared_distance double"
        return empty_frame(bars.sparkSession, schema)

    centroids, summaries = _refine_centroids(
        profiles, _initialize_centroids(profiles, num_clusters, seed), num_clusters
    )
    labels, means = (
        create_map(
            *(lit(item) for row in summaries for item in (row.cluster, row[name]))
        )
        for name in ("label", "mean")
    )
    return _assign_clusters(profiles, centroids).select(
        "isin",
        "bar_count",
        labels[col("cluster")].alias("cluster_label"),
        _squared_distance(means[col("cluster")]).alias("squared_distance"),
    )


def build_hourly_profiles(bars: DataFrame) -> DataFrame:
    """Return each security's ``bar_count`` and ``profile``, its fraction of valid bars per hour."""
    hour = substring("bar_time", 1, 2).try_cast("int").alias("hour")
    hourly_counts = bars.filter(is_valid_bar()).groupBy("isin", hour).count()
    securities = hourly_counts.groupBy("isin").agg(
        F.sum("count").alias("bar_count"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    profile = transform(
        sequence(lit(0), lit(HOURS - 1)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("bar_count"),
    )
    return securities.select("isin", "bar_count", profile.alias("profile"))


def _initialize_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    # The default block solver fails if there are fewer distinct profiles than centroids.
    kmeans = KMeans(
        k=num_clusters * _CONDENSED_PER_CLUSTER, maxIter=3, seed=seed, solver="row"
    )
    model = kmeans.fit(features)
    points = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(points)])
    points, weights = points[weights > 0], weights[weights > 0]
    rng = np.random.default_rng(seed)
    runs = (
        _run_weighted_kmeans(points, weights, num_clusters, rng)
        for _ in range(_N_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
        cost = new_cost
        assignments = squared_distances(centroids).argmin(axis=1)
        member_weights = (np.unique(assignments)[:, None] == assignments) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return cost, centroids


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm to convergence and return the centroids and per-cluster summaries."""
    summaries = _summarize_clusters(profiles, centroids, centroids)
    while True:
        next_centroids = np.array([row.mean for row in summaries])
        if len(summaries) < num_clusters:
            next_centroids = np.vstack(
                [next_centroids, max(row.farthest for row in summaries).profile]
            )
        next_summaries = _summarize_clusters(profiles, next_centroids, centroids)
        reassigned_fraction = sum(row.moved for row in next_summaries) / sum(
            row.members for row in next_summaries
        )
        if (
            len(summaries) == num_clusters
            and reassigned_fraction <= _CONVERGENCE_TOLERANCE
        ):
            return centroids, summaries
        centroids, summaries = next_centroids, next_summaries


def _summarize_clusters(
    profiles: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> list[Row]:
    assigned = _assign_clusters(profiles, centroids).withColumn(
        "former", _nearest_centroid(previous_centroids)["cluster"]
    )
    summaries = assigned.groupBy("cluster").agg(
        count("*").alias("members"),
        count_if(col("cluster") != col("former")).alias("moved"),
        F.min("isin").alias("label"),
        array(*(avg(col("profile")[hour]) for hour in range(HOURS))).alias("mean"),
        F.max(struct("distance", "profile")).alias("farthest"),
    )
    return sorted(summaries.collect())


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    return with_columns_evaluated_once(
        profiles, {"nearest": _nearest_centroid(centroids)}
    ).select("*", "nearest.*")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def score_centroid(centroid: Column, index: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("distance"), index.alias("cluster")
        )

    return array_min(transform(array(*map(lit, centroids)), score_centroid))


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
