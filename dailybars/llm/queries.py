"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``pages``, and ``labels`` for a subset of the documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from dailybars.llm import bpe, quality_classifier, secret_scan
from dailybars.llm.jaccard import find_near_duplicate_groups
from dailybars.llm.merging import tokenizer_path
from dailybars.llm.mixing import CorpusMixture
from dailybars.llm.packing import write_sequences
from dailybars.llm.quality_rules import evaluate_quality_rules
from dailybars.llm.token_counts import (
    PieceBpe,
    longest_prefix_within,
    count_prefix_tokens,
)
from dailybars.llm.url_filter import UrlRule, classify_urls, label_pages
from dailybars.scratch import materialize, scratch_folder
from dailybars.sources.dataset import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_SCORE = 0.7
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, write them to shared storage and read them back."""
    docs = load_table(spark, data_dir, "documents")
    tokenizer = bpe.ByteBpe.load(tokenizer_path(BYTE_TOKENIZER))
    return write_sequences(docs, tokenizer, scratch_folder(spark, "sequences"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return find_near_duplicate_groups(load_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, flag context window overflow and report how many characters fit."""
    tokenizer = PieceBpe.load(tokenizer_path(PIECE_TOKENIZER))
    counts = count_prefix_tokens(load_table(spark, data_dir, "documents"), tokenizer)
    chars_within_limit = longest_prefix_within(
        col("prefix_tokens"), lit(CONTEXT_TOKENS)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        chars_within_limit.alias("chars_within_limit"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of regex matches."""
    docs = load_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.build_training_samples(docs))
    pattern_kinds = secret_scan.SECRET_KINDS[:-1]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and the text."""
    tokenizer = bpe.ByteBpe.load(tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(load_table(spark, data_dir, "documents"), tokenizer).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document when source weights cycle through 5, 2 and 1."""
    return CorpusMixture(
        load_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation."""
    pages = load_table(spark, data_dir, "pages")
    return classify_urls(pages, label_pages(pages), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate lines and ``kept`` flag."""
    return evaluate_quality_rules(load_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier, holding a quarter out of training."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    features = materialize(quality_classifier.extract_text_features(docs))
    training = features.filter(~is_held_out)
    positives = training.join(
        labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi"
    )
    model = quality_classifier.fit_quality_model(training, positives)
    return quality_classifier.score_documents(features, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
