"""A document quality classifier trained on positive and unlabelled (PU) data, with no negatives.

The unlabelled data is a mixture of positive (high-quality) and negative text. Its positive
fraction, the class prior, is found by best bin estimation with an initial model (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021). The negative risk is then the risk on
unlabelled data minus the prior-weighted risk on positives, clamped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). The model that minimises the
PU risk gives a better estimate of the prior, and is refitted once with that estimate.

The features describe a text's structure rather than its vocabulary, so one model works for all
languages that separate words with spaces.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, exp, floor, lit, when

from dailybars.llm.batches import Words, to_list_array, map_column
from dailybars.llm.documents import doc_id, whole_text
from dailybars.llm.sampling import sample_training_documents
from dailybars.scratch import temporary_table

_CHARACTER_PATTERNS = (r"\PL", r"\p{Lu}", r"\pN", r"[!?]", r"[^\pL\pN\pM.,;:!?'\"()-]")
_WORD_PATTERNS = (r"^\PL+$", r"[.!?]$", r"^.{20}")
N_FEATURES = len(_CHARACTER_PATTERNS) + len(_WORD_PATTERNS) + 6
_SCORE_BINS = 50
_PRIOR_ESTIMATES = 2
_GRADIENT_STEPS = 400
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A logistic model. ``prior`` is the estimated fraction of positives in the unlabelled data."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    bias: float = 0.0
    prior: float | None = None

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher means more likely to be high quality."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``features``, treating null text as empty."""
    texts = docs.select(doc_id(), whole_text())
    return map_column(texts, "text", _compute_features, "features array<float>")


def score_documents(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from ``extract_text_features``.

    Texts without words score 0.
    """
    has_words = element_at("features", -1) > 0
    score = when(has_words, model.score(col("features"))).otherwise(0.0)
    return features.select("doc_id", score.alias("score"))


def fit_quality_model(
    unlabelled: DataFrame, positives: DataFrame, max_documents: int = 20_000
) -> QualityModel:
    """Fit a model on two outputs of ``extract_text_features``.

    ``unlabelled`` may include the positives. Weights are fitted on at most ``max_documents``
    deduplicated rows from each input; the prior is estimated on all rows. If either input is
    empty, every text with words scores 0.5.
    """
    with temporary_table(positives.select("doc_id", "features")) as positive_df:
        x_positive, x_unlabelled = _collect_feature_matrix(
            positive_df, max_documents
        ), _collect_feature_matrix(unlabelled, max_documents)
        if not len(x_positive) or not len(x_unlabelled):
            return QualityModel()
        mean = x_positive.mean(axis=0)
        scale = x_unlabelled.std(axis=0) + 0.05
        x_positive, x_unlabelled = (
            np.c_[(x - mean) / scale, np.ones(len(x))]
            for x in (x_positive, x_unlabelled)
        )

        def build_model(params: np.ndarray, prior: float | None = None) -> QualityModel:
            weights = params[:-1] / scale
            bias = float(params[-1] - weights @ mean)
            return QualityModel(tuple(weights.tolist()), bias, prior)

        params = _run_gradient_descent(
            partial(_logistic_loss_gradient, x_positive, x_unlabelled),
            np.zeros(N_FEATURES + 1),
        )
        for _ in range(_PRIOR_ESTIMATES):
            prior = _estimate_class_prior(build_model(params), unlabelled, positive_df)
            params = _run_gradient_descent(
                partial(_pu_risk_gradient, x_positive, x_unlabelled, prior), params
            )
    return build_model(params, prior)


def _collect_feature_matrix(features: DataFrame, max_documents: int) -> np.ndarray:
    sample = (
        sample_training_documents(features, max_documents)
        .select("doc_id", "features")
        .distinct()
    )
    rows = sample.orderBy("doc_id", "features").limit(max_documents).toArrow()
    return (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )


def _estimate_class_prior(
    model: QualityModel, unlabelled: DataFrame, positives: DataFrame
) -> float:
    """Estimate the class prior using best bin estimation.

    For a score threshold that only positives reach, the fraction of unlabelled rows above it
    equals the prior times the fraction of positives above it.
    """

    def compute_tail_fractions(features: DataFrame) -> tuple[np.ndarray, int]:
        score_bin = floor(model.score(col("features")) * _SCORE_BINS)
        counts = np.zeros(_SCORE_BINS + 1)
        for bin_index, count in features.groupBy(score_bin).count().collect():
            counts[bin_index] = count
        return np.cumsum(counts[::-1]) / counts.sum(), counts.sum()

    (unlabelled_tail, n_unlabelled), (positive_tail, n_positive) = (
        compute_tail_fractions(unlabelled),
        compute_tail_fractions(positives),
    )
    # With 90% confidence, both fractions are within this margin of their true values.
    margin = sum(math.sqrt(math.log(40) / (2 * n)) for n in (n_unlabelled, n_positive))
    unlabelled_tail = unlabelled_tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return min(float(unlabelled_tail[best_bin] / positive_tail[best_bin]), 1.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logistic_loss_gradient(
    good: np.ndarray, mixed: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient for positive (``good``) vs. unlabelled (``mixed``) rows."""
    positive_grad = (_sigmoid(good @ weights) - 1) @ good / len(good)
    return positive_grad + _sigmoid(mixed @ weights) @ mixed / len(mixed)


def _pu_risk_gradient(
    good: np.ndarray, mixed: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of ``prior * positive_risk + max(0, negative_risk)`` under sigmoid loss."""
    positive_scores = _sigmoid(good @ weights)
    unlabelled_scores = _sigmoid(mixed @ weights)
    positive_grad = prior * (positive_scores * (1 - positive_scores)) @ good / len(good)
    unlabelled_grad = (unlabelled_scores * (1 - unlabelled_scores)) @ mixed / len(mixed)
    negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
    return -positive_grad + (unlabelled_grad - positive_grad) * (negative_risk > 0)


def _run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray], initial_weights: np.ndarray
) -> np.ndarray:
    """Run gradient descent with momentum and linear learning rate decay.

    The last weight is the bias, which is not regularised.
    """
    weights = initial_weights.copy()
    velocity = np.zeros(len(initial_weights))
    for learning_rate in np.linspace(1.0, 0.0, _GRADIENT_STEPS):
        velocity = (
            0.9 * velocity + gradient(weights) + _REG_PARAM * np.append(weights[:-1], 0)
        )
        weights -= learning_rate * velocity
    return weights


def _compute_features(texts: pa.Array) -> list[pa.Array]:
    """Compute character-class, word-pattern and repetition ratios, then two log-length features."""
    words = Words.of(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.sums(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(sum_per_text(pc.utf8_length(words.vocabulary)), 1)
    is_adjacent_repeat = (words.ids == np.roll(words.ids, -1)) & (words.remaining() > 1)
    columns = [
        *(
            sum_per_text(pc.count_substring_regex(words.vocabulary, pattern)) / n_chars
            for pattern in _CHARACTER_PATTERNS
        ),
        *(
            sum_per_text(pc.match_substring_regex(words.vocabulary, pattern)) / n_words
            for pattern in _WORD_PATTERNS
        ),
        words.sums(is_adjacent_repeat) / n_words,
        words.in_repeated_windows(3) / n_words,
        *(counts / n_words for counts in _count_distinct_and_top_words(words)),
        np.log(n_chars / n_words),
        np.log1p(words.counts),
    ]
    matrix = np.column_stack(columns).astype(np.float32)
    return [to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * N_FEATURES)]


def _count_distinct_and_top_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    doc_word_keys, counts = np.unique(
        words.owners() << 32 | words.ids, return_counts=True
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, doc_word_keys >> 32, counts)
    return np.bincount(doc_word_keys >> 32, minlength=len(max_counts)), max_counts
