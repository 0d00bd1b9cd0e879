"""Tests for the additive model and quality scoring on held-out rows."""

import numpy as np
import pytest

from logwarden.llm import quality
from logwarden.llm.additive_model import fit_additive_model
from tests.llm.corpora import documents, edge_case_rows, generate_prose


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(8).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(features[:4000], labels[:4000], pairs=pairs)
        return model, np.mean((model.chances(features[4000:]) > 0.5) == labels[4000:])

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables and accuracy > 0.93 and fit_and_evaluate(0)[1] < 0.6


def test_predicted_probabilities_fit_nonlinear_target():
    rng = np.random.default_rng(9)
    features = rng.uniform(-3, 3, (30_000, 2))
    true_probs = 1 / (
        1 + np.exp(-2 * np.sin(2 * features[:, 0]) - 0.5 * features[:, 1])
    )
    model = fit_additive_model(
        features[:25_000], (rng.random(30_000) < true_probs)[:25_000].astype(float)
    )
    assert np.abs(model.chances(features[25_000:]) - true_probs[25_000:]).mean() < 0.04


def test_features_match_hand_computed_values(spark):
    features_df = quality.extract_features(
        documents(spark, [(1, "go go go Far\n\n12 $\n12 $"), (2, None)])
    )
    by_id = {
        row.doc_id: dict(zip(quality.FEATURES, row.features))
        for row in features_df.collect()
    }
    expected = {
        "digits": 4 / 23,
        "symbols": 2 / 23,
        "word_length": 15 / 8,
        "distinct_words": 4 / 8,
        "commonest_word": 3 / 8,
        "doubled_words": 2 / 8,
        "distinct_lines": 2 / 3,
    }
    assert {name: by_id[1][name] for name in expected} == pytest.approx(expected)
    assert not any(by_id[2].values())


def test_corrupted_texts_score_low(spark):
    # Corrupt some texts to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:5] * 60,
    ]
    rows = [(n, generate_prose(n, 40 + n % 50)) for n in range(600)]
    rows = [
        (n, text if n % 4 else corruptions[n % 3](text)) for n, text in rows
    ] + edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
    ]
    scores = quality.score_quality(
        documents(spark, rows), make_labels_df(spark, labels), sample_rows=300
    )
    actual = scores.collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    held_out = [row for row in actual if row.doc_id in range(400, 600)]
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in held_out]) > 0.98


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs = documents(spark, [(n, generate_prose(n, 9)) for n in range(9)])
    untrained_scores = quality.score_quality(docs, make_labels_df(spark, [])).collect()
    assert {row.score for row in untrained_scores} == {0.5}
    negative_labels = make_labels_df(spark, [(n, 0) for n in range(9)])
    assert not any(
        row.predicted for row in quality.score_quality(docs, negative_labels).collect()
    )
    assert quality.score_quality(documents(spark, []), negative_labels).collect() == []
