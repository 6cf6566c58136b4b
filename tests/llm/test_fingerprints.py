import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_intdigest

from dailybars.errors import ConfigError
from dailybars.llm.fingerprints import (
    ChunkSizes,
    containment,
    fingerprint_hex,
    fingerprint_texts,
)
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

GEAR = [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)]


def reference_chunks(text: str | None) -> set[bytes]:
    """Return the distinct content-defined chunks, computing the Gear hash byte by byte."""
    chunks, chunk, rolling_hash = set(), b"", 0
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (2 * rolling_hash + GEAR[byte]) % 2**16
        threshold = (
            0 if len(chunk) < 16 else 2**16 // 64 if len(chunk) < 32 else 2**16 // 16
        )
        if rolling_hash < threshold or len(chunk) == 128:
            chunks.add(chunk)
            chunk, rolling_hash = b"", 0
    return chunks | {chunk} - {b""}


def compute_containment(spark, pairs: list[tuple]) -> list[float]:
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    fingerprints = fingerprint_texts(pairs_df, {"a": "a", "b": "b"}, keep=["n"])
    return [
        score
        for _, score in rows(fingerprints.select("n", containment(col("a"), col("b"))))
    ]


def test_fingerprints_match_reference_chunking(spark, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in corpus),
        generate_prose(1, 60_000),
    ]
    input_rows = [(None, "nobody's"), *enumerate(texts), (999, "twice"), (999, "twice")]
    fingerprints = fingerprint_texts(
        documents(spark, input_rows).withColumn("fingerprint", lit(1))
    )

    def expected_hex(text):
        parts = (
            f"{xxh3_64_intdigest(chunk) >> 12:013x}{len(chunk):03x}"
            for chunk in reference_chunks(text)
        )
        return "".join(sorted(parts))

    result = fingerprints.select("doc_id", fingerprint_hex(col("fingerprint")))
    assert rows(result) == [(doc_id, expected_hex(text)) for doc_id, text in input_rows]


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_prose(1, 600)
    other = generate_prose(2, 600)
    pairs = [
        (text, "x" + text),
        (text, other + text + other),
        (text + other, text),
        (text, other),
    ]
    scores = compute_containment(spark, pairs)
    chunk_sets = [
        (reference_chunks(a) & reference_chunks(b), reference_chunks(a))
        for a, b in pairs
    ]
    assert scores == [
        sum(map(len, shared)) / sum(map(len, chunks)) for shared, chunks in chunk_sets
    ]
    assert scores == pytest.approx([1, 1, 0.5, 0], abs=0.07)


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_containment(
        spark, [("", None), (None, "a"), ("a", ""), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_empty_input_returns_no_rows(spark):
    assert rows(fingerprint_texts(documents(spark, []))) == []


def test_rejects_out_of_order_chunk_sizes():
    with pytest.raises(ConfigError):
        ChunkSizes(64, 32, 128)
