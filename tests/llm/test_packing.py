import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from dailybars.errors import ConfigError
from dailybars.llm import queries
from dailybars.llm.packing import (
    PackingConfig,
    as_matrix,
    assign_best_fit_bins,
    pack_sequences,
    write_sequences,
)
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

END = 50256


def unpack_segments(table) -> Counter:
    """Validate the position IDs and padding of packed sequences and return their segments."""
    segments = Counter()
    matrices = (
        as_matrix(table, name).tolist() for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        bounds, padding = row["cu_seqlens"], row["length"] - row["n_tokens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert ids[bounds[-1] :] == [END] * padding
        assert (
            positions
            == [pos for a, b in pairwise(bounds) for pos in range(b - a)]
            + [0] * padding
        )
        segment_tokens = (tuple(ids[start:end]) for start, end in pairwise(bounds))
        segments.update(
            zip(row["doc_ids"], row["first_tokens"], segment_tokens, strict=True)
        )
    return segments


def expected_segments(input_rows, encode, length: int) -> Counter:
    encoded_docs = [(doc_id, [*encode(text), END]) for doc_id, text in input_rows]
    return Counter(
        (doc_id, offset, tuple(ids[offset : offset + length]))
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), length)
    )


def test_query_preserves_all_tokens_with_low_padding(
    spark, corpus_dir, corpus, library_ids
):
    table = queries.packed_sequences(spark, corpus_dir).toArrow()
    input_rows = [(doc["doc_id"], doc["text"]) for doc in corpus]
    assert unpack_segments(table) == expected_segments(input_rows, library_ids, 2048)
    assert sum(table["n_tokens"].to_pylist()) > 0.98 * 2048 * len(table)


def test_writes_edge_case_rows_without_data_loss(
    spark, byte_bpe, library_ids, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    input_rows = [*enumerate(texts), (4, "one"), (4, "other"), (None, "nobody's")]
    output_dir = str(tmp_path / "packed")
    write_sequences(
        documents(spark, input_rows),
        byte_bpe,
        output_dir,
        PackingConfig(16, shard_bytes=20_000),
    )
    assert unpack_segments(pq.read_table(output_dir)) == expected_segments(
        input_rows, library_ids, 16
    )


def test_tie_breaking_is_independent_of_partitioning(spark, byte_bpe):
    docs = documents(spark, [" a" * (i % 5) + " b" for i in range(60)])
    config = PackingConfig(8, shard_bytes=150)
    baseline, repartitioned = (
        pack_sequences(df, byte_bpe, config) for df in (docs, docs.repartition(5))
    )
    assert rows(baseline) == rows(repartitioned)


def test_duplicate_rows_are_distributed_across_shards(spark, byte_bpe):
    docs = documents(spark, [(7, generate_prose(7, 20))] * 800).coalesce(1)
    packed = pack_sequences(docs, byte_bpe, PackingConfig(128, shard_bytes=10_000))
    shard_counts = Counter(rows(packed, "shard"))
    assert max(shard_counts.values()) < shard_counts.total() / 4


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_matches_linear_scan(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=400), reverse=True
    )
    free_space = []
    for length, bin_id in zip(
        lengths, assign_best_fit_bins(lengths, capacity), strict=True
    ):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        assert free_space[bin_id] == min(
            space for space in free_space if space >= length
        )
        free_space[bin_id] -= length


def test_empty_input_returns_no_sequences(spark, byte_bpe, tmp_path):
    assert (
        rows(write_sequences(documents(spark, []), byte_bpe, str(tmp_path / "packed")))
        == []
    )


def test_rejects_unknown_end_token(spark, byte_bpe):
    with pytest.raises(ConfigError):
        pack_sequences(documents(spark, []), byte_bpe, PackingConfig(end_token="</s>"))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_rows_across_arrow_batches_are_sharded_evenly(
    spark, settings, byte_bpe, doc_id
):
    docs = documents(spark, [(doc_id, "one two three")] * 600)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        packed = pack_sequences(
            docs, byte_bpe, PackingConfig(length=16, shard_bytes=700)
        )
        tokens_per_shard = [
            tokens for _, tokens in packed.groupBy("shard").sum("n_tokens").collect()
        ]
    assert sum(tokens_per_shard) == 600 * 4
    assert max(tokens_per_shard) < 100 * 4
