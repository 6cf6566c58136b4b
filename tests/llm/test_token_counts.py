import pytest
from pyspark.sql.functions import col, explode, lit
from sentencepiece import SentencePieceProcessor

from dailybars.llm import queries
from dailybars.llm.merging import tokenizer_path
from dailybars.llm.token_counts import (
    PieceBpe,
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
)
from tests.compare import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_strings,
    generate_prose,
)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceBpe.load(tokenizer_path(queries.PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def count():
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_TOKENIZER))
    return lambda text: len(model.encode(text))


def test_query_matches_sentencepiece(spark, corpus_dir, corpus, count):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    result = queries.token_counts(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert any(row.over_limit for row in result)
    for row in result:
        text = texts[row.doc_id]
        prefix_length = row.chars_within_limit
        assert row[1:4] == (len(text.encode()), count(text), count(text) > 4096)
        assert count(text[:prefix_length]) <= 4096
        assert prefix_length == len(text) or count(text[: prefix_length + 1]) > 4096


def test_prefix_counts_match_encoding_each_prefix_separately(spark, tokenizer, count):
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_strings(2, 1500), generate_prose(3, 150)]
    result = count_prefix_tokens(documents(spark, texts), tokenizer)
    expected = [
        [count((text or "")[:end]) for end in range(len(text or "") + 1)]
        for text in texts
    ]
    assert rows(result, "doc_id", "prefix_tokens") == list(enumerate(expected))


def test_prefix_lookups_handle_non_monotonic_token_counts(spark, tokenizer, count):
    text = "An extraordinary international understanding"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    limits = range(-1, len(text) + 3)
    prefix_tokens = col("prefix_tokens")
    limit = col("limit")
    limits_df = count_prefix_tokens(documents(spark, [text]), tokenizer).withColumn(
        "limit", explode(lit(list(limits)))
    )
    lookup_columns = longest_prefix_within(prefix_tokens, limit), tokens_in_prefix(
        prefix_tokens, limit
    )
    assert rows(limits_df.select(limit, *lookup_columns)) == [
        (
            limit,
            max(
                (end for end, n_tokens in enumerate(counts) if n_tokens <= limit),
                default=None,
            ),
            count(text[: max(limit, 0)]),
        )
        for limit in limits
    ]


def test_counts_tokens_for_long_texts_duplicate_rows_and_null_ids(
    spark, tokenizer, count
):
    input_rows = [
        (None, "x"),
        (1, generate_prose(4, 400_000)),
        (2, "ab" * 20_000),
        (3, "twice"),
        (3, "twice"),
    ]
    result = count_prefix_tokens(documents(spark, input_rows), tokenizer)
    assert rows(result, "doc_id", "n_tokens") == [
        (doc_id, count(text)) for doc_id, text in input_rows
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert rows(count_prefix_tokens(documents(spark, []), tokenizer)) == []
