import shutil
import zlib

import pandas as pd
import pytest

from dailybars.llm import queries
from dailybars.llm.quality_classifier import (
    fit_quality_model,
    score_documents,
    extract_text_features,
)
from dailybars.llm.sampling import sample_training_documents
from dailybars.scratch import materialize
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose, split_words


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_corrupted_text(seed: int) -> str:
    """Generate text with one of three types of corruption, selected by the seed."""
    words = generate_prose(seed, 80).split()
    return [" @@ ".join(words), " ".join(words[:4] * 20), "?? ".join(words).upper()][
        seed % 3
    ]


def test_held_out_documents_are_classified_correctly(spark, data_root):
    scores = queries.quality_scores(spark, str(data_root / "sf0.01")).toPandas()
    assert scores.score.between(0, 1).all()
    assert (scores.held_out == scores.doc_id.map(is_held_out)).all()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.01/labels.parquet")
    )
    recalls = (holdout.predicted == holdout.quality).groupby(holdout.quality).mean()
    assert recalls[1] >= 0.97 and recalls[0] >= 0.9


def test_only_positive_training_labels_affect_scores(spark, corpus_dir, tmp_path):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    held_out = labels.doc_id.map(is_held_out)
    labels.loc[held_out, "quality"] ^= 1
    labels[labels.quality == 1].to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)
    before, after = (
        rows(queries.quality_scores(spark, str(d))) for d in (corpus_dir, tmp_path)
    )
    assert before == after


@pytest.mark.parametrize("n_good", [300, 540])
def test_estimates_prior_and_detects_corrupted_text_without_negative_labels(
    spark, n_good
):
    texts = [
        (
            generate_prose(n, 60 + n % 50)
            if n < n_good or n >= 600
            else make_corrupted_text(n)
        )
        for n in range(900)
    ]
    features = materialize(extract_text_features(documents(spark, texts)))
    unlabelled = features.where("doc_id < 600")
    model = fit_quality_model(
        unlabelled, features.where("doc_id >= 600"), max_documents=400
    )
    assert model.prior == pytest.approx(n_good / 600, abs=0.04)
    scores = rows(score_documents(unlabelled, model))
    assert sum((score >= 0.7) != (doc_id < n_good) for doc_id, score in scores) <= 6


def test_edge_case_rows_get_valid_scores_even_without_training_rows(spark):
    input_rows = [
        (None, "nobody's"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(99, generate_prose(1, 200_000))] * 2,
    ]
    features = materialize(extract_text_features(documents(spark, input_rows)))
    untrained_model = fit_quality_model(features, features.limit(0))
    assert rows(score_documents(features, untrained_model)) == [
        (doc_id, 0.5 if split_words(text) else 0) for doc_id, text in input_rows
    ]
    scores = rows(
        score_documents(features, fit_quality_model(features, features)), "score"
    )
    assert len(scores) == len(input_rows) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_empty_input_returns_no_rows(spark):
    features = extract_text_features(documents(spark, []))
    assert rows(score_documents(features, fit_quality_model(features, features))) == []


def test_training_sample_is_bounded_and_deterministic(spark):
    ids = spark.range(500).toDF("doc_id")
    sample = rows(sample_training_documents(ids, 40))
    assert len(sample) == 40 and sample == rows(
        sample_training_documents(ids.repartition(3), 40)
    )
