"""Pack token ids into fixed-length sequences with little padding and no unnecessary splits.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than a sequence are split. Segments are hash-partitioned into shards of a fixed expected size, which
is their only shuffle, and each shard is packed using best-fit decreasing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from dailybars.errors import ConfigError
from dailybars.llm.batches import (
    to_binary_array,
    slice_batches,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    broadcast_function,
)
from dailybars.llm.bpe import ByteBpe
from dailybars.llm.documents import doc_id, whole_text
from dailybars.scratch import materialize
from dailybars.sources.storage import escape_glob

_SEGMENT_SCHEMA = "doc_id long, first_token long, length long, ids binary"
_SEQUENCE_SCHEMA = (
    "shard long, sequence long, length int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, first_tokens array<long>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``end_token`` terminates each document and is also used for padding. Each shard holds about
    ``shard_bytes`` of input text.
    """

    length: int = 2048
    end_token: str = "<|endoftext|>"
    shard_bytes: int = 4 << 20


def pack_sequences(
    docs: DataFrame, tokenizer: ByteBpe, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence, keyed by ``shard`` and ``sequence``.

    ``input_ids`` and ``position_ids`` each hold ``length`` little-endian unsigned integers, 16-bit
    if the values fit and 32-bit otherwise. The first ``n_tokens`` are text and the rest padding.
    Positions restart at 0 in each segment and are 0 in the padding. Segment i lies between
    ``cu_seqlens[i]`` and ``cu_seqlens[i + 1]``, and starts at token ``first_tokens[i]`` of
    document ``doc_ids[i]``.

    A null or empty text produces only the end token. Duplicate rows and rows with null ids are all
    packed. Segments of equal length are ordered by id, so with unique ids the result does not
    depend on how the input is partitioned.
    """
    if config.length < 1 or config.end_token not in tokenizer.special_ids:
        raise ConfigError(
            "packing needs a positive length and a special token to end documents"
        )
    eos_id = tokenizer.special_ids[config.end_token]
    id_dtype = _unsigned_dtype(tokenizer.size)
    texts = docs.select(doc_id(), whole_text())
    encoder = broadcast_function(docs.sparkSession, tokenizer.encoder())

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids, offsets = encoder(batch["text"])
            ids_with_eos = np.insert(token_ids.astype(id_dtype), offsets[1:], eos_id)
            yield _split_into_segments(
                batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, config.length
            )

    def pack_segments(shard_segments: pa.Table) -> pa.Table:
        return _pack_shard(shard_segments, config.length, eos_id, id_dtype)

    sharded = _with_shards(
        texts.mapInArrow(tokenize_and_split, _SEGMENT_SCHEMA), texts, config.shard_bytes
    )
    return sharded.groupBy("shard").applyInArrow(pack_segments, _SEQUENCE_SCHEMA)


def write_sequences(
    docs: DataFrame,
    tokenizer: ByteBpe,
    output_dir: str,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Write the output of ``pack_sequences`` to a new Parquet directory and read it back."""
    packed = pack_sequences(docs, tokenizer, config)
    packed.write.option("parquet.enable.dictionary", "false").parquet(output_dir)
    return docs.sparkSession.read.schema(packed.schema).parquet(escape_glob(output_dir))


def as_matrix(sequences: pa.Table, column: str) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` for a data loader, one matrix row per sequence."""
    if not len(sequences):
        return np.zeros((0, 0), np.uint16)
    data, offsets = flatten_bytes(sequences[column].combine_chunks())
    seq_length = sequences["length"][0].as_py()
    return data.view(f"<u{offsets[1] // seq_length}").reshape(-1, seq_length)


def assign_best_fit_bins(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin that fits it, and return the bin ids."""
    open_bins = _BinCapacityTree(capacity)
    bin_ids = []
    n_bins = 0
    for length in lengths:
        best_fit = open_bins.take_tightest(length)
        free_space, bin_id = best_fit or (capacity, n_bins)
        n_bins += best_fit is None
        bin_ids.append(bin_id)
        if free_space > length:
            open_bins.put(free_space - length, bin_id)
    return bin_ids


class _BinCapacityTree:
    """A segment tree of bins indexed by free space. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, free_space: int, bin_id: int) -> None:
        self._bins.setdefault(free_space, []).append(bin_id)
        self._update(free_space)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        if self._most[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required_space)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bin_id

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _with_shards(segments: DataFrame, texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column by hashing each segment.

    Duplicate rows hash to the same shard. If rows sharing an id could fill a shard, the hash is
    salted with the segment's position. The salt is materialized first, because a retried task may
    generate different values.
    """
    size = F.sum(octet_length("text") + 1).alias("size")
    id_stats = texts.groupBy("doc_id").agg(size, count("*").alias("rows"))
    duplicate_bytes = when(col("rows") > 1, col("size"))
    total_bytes, max_duplicate_bytes = (
        id_stats.agg(F.sum("size"), F.max(duplicate_bytes)).fillna(0).first()
    )
    if max_duplicate_bytes > shard_bytes:
        segments = materialize(
            segments.withColumn("position", monotonically_increasing_id())
        )
    shard = pmod(xxhash64(*segments.columns), total_bytes // shard_bytes + 1)
    return segments.withColumn("shard", shard).drop("position")


def _unsigned_dtype(n_values: int) -> str:
    return "<u2" if n_values <= 1 << 16 else "<u4"


def _build_position_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def _split_into_segments(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split documents into segments of at most ``max_length`` tokens."""
    segment_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), segment_counts)
    starts = _build_position_ids(segment_counts) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "first_token": starts,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )


def _pack_shard(
    segments: pa.Table, seq_length: int, pad_id: int, id_dtype: str
) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "first_token", "ids")]
    segments = segments.sort_by([("length", "descending"), *tiebreakers])
    bin_ids = np.array(assign_best_fit_bins(segments["length"].to_pylist(), seq_length))
    segments = segments.take(np.argsort(bin_ids, kind="stable"))
    lengths = segments["length"].to_numpy()
    segments_per_bin = np.bincount(bin_ids)
    bin_offsets = lengths_to_offsets(segments_per_bin)
    token_offsets = lengths_to_offsets(lengths)
    tokens_per_bin = np.diff(token_offsets[bin_offsets])

    is_text = np.arange(seq_length) < tokens_per_bin[:, None]
    input_ids = np.full(is_text.shape, pad_id, id_dtype)
    input_ids[is_text] = flatten_bytes(segments["ids"].combine_chunks())[0].view(
        id_dtype
    )
    position_ids = np.zeros(is_text.shape, _unsigned_dtype(seq_length))
    position_ids[is_text] = _build_position_ids(lengths)
    segment_ends = token_offsets[1:] - np.repeat(
        token_offsets[bin_offsets[:-1]], segments_per_bin
    )
    cu_seqlens = np.insert(segment_ends, bin_offsets[:-1], 0).astype(np.int32)

    seq_indices = np.arange(len(tokens_per_bin) + 1)
    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], len(tokens_per_bin)),
            "sequence": seq_indices[:-1],
            "length": np.full(len(tokens_per_bin), seq_length, np.int32),
            "n_tokens": tokens_per_bin.astype(np.int32),
            "input_ids": to_binary_array(input_ids.ravel(), seq_indices * seq_length),
            "position_ids": to_binary_array(
                position_ids.ravel(), seq_indices * seq_length
            ),
            "cu_seqlens": to_list_array(cu_seqlens, bin_offsets + seq_indices),
            "doc_ids": to_list_array(segments["doc_id"].combine_chunks(), bin_offsets),
            "first_tokens": to_list_array(
                segments["first_token"].combine_chunks(), bin_offsets
            ),
        }
    )
