"""Text fingerprinting and containment scoring using content-defined chunking.

Based on Xia et al., "FastCDC" (2016). A chunk ends where the gear hash of the last 16 bytes falls
below a threshold, so an insertion only shifts nearby boundaries. The threshold is strict until a
chunk reaches its target size and lenient afterwards, which keeps sizes close to the target.

A fingerprint is the sorted set of a text's chunks, each packed into a long with a digest in the
high 52 bits and the byte length in the low 12. Comparing fingerprints requires no Python UDF.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from dailybars.errors import ConfigError
from dailybars.llm.batches import slice_batches, flatten_bytes, to_list_array
from dailybars.llm.documents import whole_text

_LENGTH_MASK = (1 << 12) - 1
_GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes.

    Only a text's last chunk can be shorter than ``least``.
    """

    least: int = 16
    normal: int = 32
    most: int = 128

    def __post_init__(self):
        if not 16 <= self.least <= self.normal <= self.most <= _LENGTH_MASK:
            raise ConfigError(
                f"chunk sizes must ascend from 16 to at most {_LENGTH_MASK}"
            )


def fingerprint_texts(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
    sizes: ChunkSizes = ChunkSizes(),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of ``text`` for each row.

    ``column_mapping`` can map other text columns to their output column names. Identical texts
    have identical fingerprints, and null or empty text has an empty one. Duplicate rows are kept.
    """
    column_mapping = dict(column_mapping or {"text": "fingerprint"})
    passthrough_fields = [df.schema[name] for name in keep]
    fingerprint_fields = [
        StructField(name, ArrayType(LongType())) for name in column_mapping.values()
    ]
    output_schema = StructType(passthrough_fields + fingerprint_fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in keep]
            for name in column_mapping:
                slices = slice_batches([batch], name)
                columns.append(
                    pa.concat_arrays(
                        [_compute_fingerprints(s[name], sizes) for s in slices]
                    )
                )
            yield pa.record_batch(columns, names=output_schema.names)

    return df.select(*keep, *map(whole_text, column_mapping)).mapInArrow(
        process_batches, output_schema
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the length-weighted fraction of a text's distinct chunks that also occur in ``other``.

    An empty text is considered contained only in another empty text.
    """
    overlap_ratio = try_divide(
        _total_chunk_length(array_intersect(fingerprint, other)),
        _total_chunk_length(fingerprint),
    )
    return when(size(fingerprint) == 0, (size(other) == 0).cast("double")).otherwise(
        overlap_ratio
    )


def fingerprint_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string, with 13 digest digits and 3 length digits per chunk."""
    hex_chunks = transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def _total_chunk_length(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = 2 * hash + gear[byte]`` at each byte.

    The recurrence is vectorized by doubling the window on each pass.
    """
    hashes = _GEAR.take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _compute_fingerprints(texts: pa.Array, sizes: ChunkSizes) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    hashes, raw = _gear_hashes(data), data.tobytes()
    min_size = sizes.least
    target_size = sizes.normal
    max_size = sizes.most
    # Flag i marks a candidate chunk boundary before byte i.
    find_strict = (b"\0" + (hashes < (1 << 15) // target_size).tobytes()).find
    find_lenient = (b"\0" + (hashes < (1 << 17) // target_size).tobytes()).find

    chunks, chunk_offsets = [], [0]
    for start, text_end in pairwise(offsets.tolist()):
        distinct_chunks = set()
        while start < text_end:
            end = find_strict(1, start + min_size, start + target_size)
            if end < 0:
                end = find_lenient(1, start + target_size, start + max_size)
            end = min(start + max_size if end < 0 else end, text_end)
            distinct_chunks.add(
                xxh3_64_intdigest(raw[start:end]) & ~_LENGTH_MASK | end - start
            )
            start = end
        chunks += sorted(distinct_chunks)
        chunk_offsets.append(len(chunks))
    return to_list_array(
        np.array(chunks, np.uint64).view(np.int64), np.array(chunk_offsets)
    )
