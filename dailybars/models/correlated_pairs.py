"""Find highly correlated security pairs with locality-sensitive hashing (LSH).

Random hyperplanes (Charikar, 2002) serve two purposes: hashing similar vectors to the same small
bucket in at least one band, and giving each vector a compact signature. Only signatures are
shuffled to the buckets, and exact similarity is computed only for pairs with a small Hamming
distance. Oversized buckets are split into slices, and each pair of slices forms a separate tile,
which bounds task size without dropping candidates.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from dailybars.models.return_vectors import ReturnVectors, dot, build_return_vectors
from dailybars.operators.frames import empty_frame, join_skewed
from dailybars.scratch import broadcast_if_small, materialize

_SIGNATURE_BITS = 512
_BUCKET_SIZE = 8
_ROWS_PER_GROUP = 20_000
_TILE_KEY = ("bucket", "row_slice", "column_slice")
_HASHED_SCHEMA = "isin string, signature array<bigint>, buckets array<bigint>"
_PAIR_SCHEMA = "isin_a string, isin_b string"


def find_correlated_pairs(
    bars: DataFrame,
    threshold: float = 0.8,
    min_returns: int = 30,
    false_negative_rate: float = 1e-4,
    slice_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return pairs whose centred return vectors have cosine similarity of at least ``threshold``.

    Each pair includes its exact ``correlation``. A pair at the threshold is missed with a
    probability of about ``false_negative_rate``; more similar pairs are missed far less often.
    """
    vectors = build_return_vectors(bars, min_returns)
    pairs = find_candidate_pairs(
        vectors, threshold, false_negative_rate, slice_size, seed
    )
    for side in "ab":
        side_vectors = vectors.rows.toDF(
            *(f"{name}_{side}" for name in vectors.rows.columns)
        )
        pairs = join_skewed(pairs, side_vectors, [f"isin_{side}"])
    norm_product = sqrt(col("squared_length_a") * col("squared_length_b"))
    cosine = least(dot(col("vector_a"), col("vector_b")) / norm_product, lit(1.0))
    scored_pairs = pairs.select("isin_a", "isin_b", cosine.alias("correlation"))
    return scored_pairs.filter(col("correlation") >= threshold)


def find_candidate_pairs(
    vectors: ReturnVectors,
    threshold: float,
    false_negative_rate: float,
    slice_size: int,
    seed: int,
) -> DataFrame:
    """Return distinct LSH candidate pairs for exact comparison, with ``isin_a`` < ``isin_b``."""
    if vectors.moving < 2:
        return empty_frame(vectors.rows.sparkSession, _PAIR_SCHEMA)
    # Probability that a hyperplane separates a pair at the threshold. The false negative budget
    # is split evenly between banding and signature filtering.
    separation_prob = math.acos(min(threshold, 0.999)) / math.pi
    band_bits = max(2, math.ceil(math.log2(vectors.moving / _BUCKET_SIZE)))
    num_bands = math.ceil(
        math.log(false_negative_rate / 2)
        / math.log1p(-((1 - separation_prob) ** band_bits))
    )
    mean = _SIGNATURE_BITS * separation_prob
    max_distance = NormalDist(
        mean + 1, math.sqrt(mean * (1 - separation_prob))
    ).inv_cdf(1 - false_negative_rate / 2)
    rng = np.random.default_rng(seed)
    hash_vectors = partial(
        _compute_lsh_hashes,
        band_planes=rng.standard_normal((num_bands, band_bits, vectors.days)),
        signature_planes=rng.standard_normal((_SIGNATURE_BITS, vectors.days)),
    )

    nonzero_vectors = vectors.rows.filter(col("squared_length") > 0).select(
        "isin", "vector"
    )
    hashed = materialize(nonzero_vectors.mapInArrow(hash_vectors, _HASHED_SCHEMA))
    bucket_members = hashed.select(
        "isin", "signature", explode("buckets").alias("bucket")
    )
    group_id = pmod(
        xxhash64(*_TILE_KEY), math.ceil(vectors.moving * num_bands / _ROWS_PER_GROUP)
    )
    tile_groups = (
        _replicate_to_tiles(bucket_members, slice_size)
        .withColumn("group", group_id)
        .groupBy("group")
    )
    candidates = tile_groups.applyInArrow(
        lambda tiles: _find_pairs_by_hamming_distance(tiles, max_distance), _PAIR_SCHEMA
    )
    ordered_pairs = candidates.select(
        least(*candidates.columns), greatest(*candidates.columns)
    )
    return ordered_pairs.toDF(*candidates.columns).distinct()


def _replicate_to_tiles(bucket_members: DataFrame, slice_size: int) -> DataFrame:
    """Split buckets into slices and replicate each row to every tile that includes its slice."""
    slice_counts = bucket_members.groupBy("bucket").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    oversized_buckets = broadcast_if_small(slice_counts.filter(col("slices") > 1))
    sliced = (
        join_skewed(bucket_members, oversized_buckets, ["bucket"], "left")
        .fillna({"slices": 1})
        .withColumn("own_slice", pmod(xxhash64("isin"), col("slices")))
        .withColumn("other_slice", explode(sequence(lit(0), col("slices") - 1)))
    )
    return sliced.select(
        "bucket",
        least("own_slice", "other_slice").alias("row_slice"),
        greatest("own_slice", "other_slice").alias("column_slice"),
        "own_slice",
        "isin",
        "signature",
    )


def _compute_lsh_hashes(
    batches: Iterator[pa.RecordBatch],
    band_planes: np.ndarray,
    signature_planes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    bit_values = 1 << np.arange(band_planes.shape[1])
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        buckets = [
            (band_index << len(band)) + (vectors @ band.T > 0) @ bit_values
            for band_index, band in enumerate(band_planes)
        ]
        signatures = np.packbits(vectors @ signature_planes.T > 0, axis=1).view(
            np.int64
        )
        columns = [batch["isin"], list(signatures), list(np.column_stack(buckets))]
        yield pa.record_batch(columns, names=["isin", "signature", "buckets"])


def _find_pairs_by_hamming_distance(tiles: pa.Table, max_distance: float) -> pa.Table:
    """Return pairs within each tile whose signatures differ in at most ``max_distance`` bits."""
    tiles = tiles.sort_by([(name, "ascending") for name in (*_TILE_KEY, "own_slice")])
    keys = np.column_stack([tiles[name].to_numpy() for name in _TILE_KEY])
    tile_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    signatures = _to_matrix(tiles["signature"].combine_chunks()).view(np.uint64)
    tile_ends = np.repeat(
        [*tile_starts[1:], len(keys)], np.diff([*tile_starts, len(keys)])
    )
    slices = tiles["own_slice"].to_numpy()
    is_diagonal = keys[:, 1] == keys[:, 2]

    # Compare each row with the rows at offsets 1, 2, ..., vectorized across all tiles.
    indices = np.arange(len(keys))
    offset = 1
    matches = [np.zeros((2, 0), np.int64)]
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        eligible = indices[
            is_diagonal[indices] | (slices[indices] != slices[indices + offset])
        ]
        distances = np.bitwise_count(
            signatures[eligible] ^ signatures[eligible + offset]
        ).sum(axis=1)
        matches.append(eligible[distances <= max_distance] + np.array([[0], [offset]]))
        offset += 1
    left, right = np.hstack(matches)
    return pa.table(
        {"isin_a": tiles["isin"].take(left), "isin_b": tiles["isin"].take(right)}
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
