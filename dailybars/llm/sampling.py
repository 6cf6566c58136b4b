"""Deterministic, size-limited sampling of classifier training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


def sample_training_documents(df: DataFrame, max_documents: int) -> DataFrame:
    """Return the rows whose ``doc_id`` hash is among the ``max_documents`` smallest."""
    id_hash = xxhash64("doc_id")
    smallest_hashes = (
        df.select(id_hash.alias("draw")).orderBy("draw").limit(max_documents)
    )
    return df.filter(id_hash <= lit(smallest_hashes.agg(F.max("draw")).first()[0]))
