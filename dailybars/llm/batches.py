"""Vectorized NumPy processing of text columns in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_SIZE = 1 << 21
MAX_CACHED_SIZE = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_column(
    df: DataFrame,
    column_name: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep_input: bool = False,
) -> DataFrame:
    """Replace a string, binary or array column with the columns ``func`` derives from it."""
    passthrough_fields = [
        field for field in df.schema if keep_input or field.name != column_name
    ]
    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column_name):
            columns = [
                *(batch[field.name] for field in passthrough_fields),
                *func(batch[column_name]),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return df.mapInArrow(process_batches, output_schema)


def broadcast_function(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast a function that holds a vocabulary, so its caches are reused across tasks."""
    broadcast = spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(func)))
    return lambda *args: broadcast.value(*args)


@dataclass(frozen=True)
class _PickledByValue:
    """Unpickles to the object in ``pickled``, as a plain broadcast cannot serialize a closure."""

    pickled: bytes

    def __reduce__(self):
        return cloudpickle.loads, (self.pickled,)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column_name: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_size`` bytes or list elements of a column.

    A slice can exceed the limit by at most one value.
    """
    for batch in batches:
        values = batch[column_name]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
            // slice_size
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must have no nulls."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    data = pa.concat_arrays([values]).buffers()[2] or b""
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array of each segment's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


class WordCache:
    """Memoizes a list of integers per word. The cache is cleared once it exceeds its size limit."""

    def __init__(self, compute: Callable[[list[bytes]], Sequence[bytes]]):
        self._compute = compute
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened int32 values for ``words`` and the per-word offsets into them."""
        if self._size > MAX_CACHED_SIZE:
            self._known, self._size = {}, 0
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(map(self._known.get, distinct_words), pa.large_binary())
        if results.null_count:
            is_miss = results.is_null()
            uncached_words = distinct_words[
                is_miss.to_numpy(zero_copy_only=False)
            ].tolist()
            computed = self._compute(uncached_words)
            self._known.update(zip(uncached_words, computed))
            self._size += sum(map(len, uncached_words))
            results = pc.replace_with_mask(
                results, is_miss, pa.array(computed, results.type)
            )
        data, offsets = flatten_bytes(results.take(encoded.indices))
        return data.view(np.int32), offsets // 4


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text i has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        has_words = pc.not_equal(pc.list_element(word_lists, 0), "")
        counts = pc.if_else(has_words, pc.list_value_length(word_lists), 0).to_numpy()
        encoded = word_lists.filter(has_words).flatten().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(), lengths_to_offsets(counts), encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def window_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncated at its text's end."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64).take(
            self.ids
        )
        hashes = word_hashes.copy()
        remaining = self.remaining()
        for step in range(1, ngram_size):
            hashes ^= hashes >> 29
            hashes *= _HASH_MULTIPLIER
            hashes[:-step] += word_hashes[step:] * (remaining[:-step] > step)
        return hashes.view(np.int64)

    def in_repeated_windows(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text that are covered by n-grams repeated within that text."""
        starts = np.flatnonzero(self.remaining() >= ngram_size)
        text_indices = self.owners()
        hashes = text_indices[starts].view(np.uint64)
        for step in range(ngram_size):
            hashes = hashes * _HASH_MULTIPLIER + self.ids[starts + step].astype(
                np.uint64
            )
        sorted_hashes = np.sort(hashes)
        starts = starts[
            pd.Series(hashes).isin(
                sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            )
        ]

        # Only the few n-grams with matching hashes need an exact word-by-word comparison.
        ngram_ids = text_indices[starts]
        for step in range(ngram_size):
            ngram_ids = pd.factorize(
                ngram_ids * len(self.vocabulary) + self.ids[starts + step]
            )[0]
        starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(self.ids), bool)
        for step in range(ngram_size):
            is_covered[starts + step] = True
        return self.sums(is_covered)
