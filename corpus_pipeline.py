"""Pipeline that converts raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve the input schema. Handling of nulls, duplicate rows and empty
tables is documented on each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from dailybars.llm import bpe, secret_scan
from dailybars.llm.jaccard import drop_near_duplicates
from dailybars.llm.merging import tokenizer_path
from dailybars.llm.mixing import CorpusMixture
from dailybars.llm.quality_rules import apply_quality_rules
from dailybars.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS
from dailybars.scratch import materialize, temporary_tables
from dailybars.session import unless_configured
from dailybars.sources.dataset import load_table

# Small Arrow batches leave more memory for the tokenizer's caches. Session settings take priority.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop short, repetitive or boilerplate-heavy documents."""
    return apply_quality_rules(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    model = secret_scan.fit_secret_model(secret_scan.build_training_samples(docs))
    return secret_scan.redact_secrets(docs, model)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. A document may appear up to three times, in part or not at all."""
    return CorpusMixture(docs, SOURCE_WEIGHTS).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning the token ids plus digests of the ids and the decoded text."""
    for key, value in _SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return bpe.round_trip(docs, bpe.ByteBpe.load(tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_copy),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with temporary_tables(spark) as write_temp_table:
        for _, stage in upstream_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        with unless_configured(spark, _SMALL_ARROW_BATCH_CONF):
            return materialize(last_stage(spark, docs, sf_dir))
