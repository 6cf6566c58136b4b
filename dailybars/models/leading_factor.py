"""Extract the leading common factor from the securities' daily returns."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from dailybars.models.return_vectors import ReturnVectors, dot, build_return_vectors

# Caps the days-by-days Gram matrix at 128 MiB, which covers about 16 years of trading days.
MAX_GRAM_DAYS = 4096


def compute_leading_factor(
    bars: DataFrame, min_returns: int = 20, max_gram_days: int = MAX_GRAM_DAYS
) -> DataFrame:
    """Compute each security's factor ``loading`` and explained variance ratio.

    The factor is the first right singular vector of the securities-by-days matrix, so its size
    depends only on the number of days. Its sign is chosen so the sum of loadings is non-negative.
    """
    vectors = build_return_vectors(bars, min_returns)
    loading = lit(0.0)
    if vectors.moving:
        loading = dot(
            col("vector"), lit(_first_singular_vector(vectors, max_gram_days))
        )
        if vectors.rows.agg(F.sum(loading)).first()[0] < 0:
            loading = -loading
    explained_share = try_divide(col("loading") * col("loading"), "squared_length")
    loadings = vectors.rows.withColumn("loading", loading)
    return loadings.select("isin", "loading", explained_share.alias("explained_share"))


def _first_singular_vector(vectors: ReturnVectors, max_gram_days: int) -> np.ndarray:
    rows = vectors.rows.select(array_to_vector(col("vector")).alias("vector"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(rows), numCols=vectors.days)
    if vectors.days > max_gram_days:
        return matrix.computeSVD(1).V.toArray()[:, 0]
    return np.linalg.eigh(matrix.computeGramianMatrix().toArray()).eigenvectors[:, -1]
