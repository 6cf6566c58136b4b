"""Word shingle sets and prefix-filter signatures for near-duplicate detection.

Shingles are stored as 64-bit hashes, and each set is identified by a 128-bit digest of its hashes.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_128_digest

from dailybars.errors import ConfigError
from dailybars.llm.batches import Words, to_list_array, map_column, lengths_to_offsets

_LOW_BITS_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for two sets to match.

    A shingle is in frequency class k if the number of sets containing it exceeds k - 1 of the
    ``class_limits``. The limits affect only the cost of a search, never its results.
    """

    words: int = 5
    percent: int = 80
    class_limits: Sequence[int] = (16, 1024)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ConfigError(
                "shingles need a word or more, and the percent must be 1 to 100"
            )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, share: float = 1.0
) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and ``shingles`` of its shingle set.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle
    of all its words, and a text with no words yields none. ``shingles`` contains only the hashes in
    the lowest ``share`` of the hash range.
    """
    max_hash = min(int(share * 2**64) - 2**63, _LOW_BITS_MASK)

    def shingle_batch(batch: pa.Array) -> list[pa.Array | np.ndarray]:
        words = Words.of(batch)
        lowercased = Words(words.ids, words.offsets, pc.ascii_lower(words.vocabulary))
        hashes = lowercased.window_hashes(shingle_size)
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingle_sets = [
            _sorted_unique(hashes[i : i + count])
            for i, count in zip(words.offsets, counts)
        ]
        sizes = np.array([len(s) for s in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        in_sample = shingles <= max_hash
        return [
            sizes,
            pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            to_list_array(
                shingles[in_sample],
                lengths_to_offsets(in_sample)[lengths_to_offsets(sizes)],
            ),
        ]

    return map_column(
        texts, "text", shingle_batch, "size long, digest binary, shingles array<long>"
    )


def compute_prefix_signatures(
    size: int,
    shingles: Sequence[int],
    frequency_classes: Sequence[int],
    config: SimilarityConfig,
) -> dict[int, int]:
    """Map prefix-filter signatures to overlap bounds. Any two matching sets share a signature.

    Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). ``shingles`` lists
    the set's shingles that also occur in other sets, rarest first. A signature combines k shingles
    of class k. A set that shares no signature with a prefix contains at most k - 1 of its shingles
    in each class, so the prefix is extended until such a set would miss too many to match.

    To limit the number of combinations, each class is hash-partitioned into groups, whose count
    depends on the size of the pair's smaller set. The upper bound on the overlap is valid at the
    first signature that a pair shares.
    """
    min_overlap = config.least_overlap(size)
    size_buckets = (
        1 << power for power in range(min_overlap.bit_length() - 1, size.bit_length())
    )
    overlap_bounds: dict[int, int] = {}
    for n_groups in {_group_count(min_size, config) for min_size in size_buckets}:
        groups = defaultdict(list)
        max_overlap = len(shingles)
        for shingle, k in zip(shingles, frequency_classes):
            if max_overlap < min_overlap:
                break
            k = k if n_groups else 1
            group = groups[k, shingle % n_groups] if k > 1 else []
            for others in combinations(group, k - 1):
                signature = sum(others, shingle) & _LOW_BITS_MASK
                overlap_bounds[signature] = max(
                    overlap_bounds.get(signature, 0), max_overlap
                )
            group.append(shingle)
            max_overlap -= len(group) >= k
    return overlap_bounds


def _group_count(min_size: int, config: SimilarityConfig) -> int:
    """Return groups per class for sets of at least ``min_size``, or 0 if too small to combine."""
    min_overlap = config.least_overlap(min_size)
    extension_per_group = max(sum(range(len(config.class_limits) + 1)), 1)
    return min(min_size - min_overlap, (min_overlap - 1) // extension_per_group)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return (
        sorted_values[np.append(True, ~is_duplicate)]
        if is_duplicate.any()
        else sorted_values
    )
