"""Tests for the kernel quality classifier and its calibration."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from armslength.llm import quality
from tests.llm import corpora


def make_labels(spark, values):
    return corpora.table(
        spark, enumerate(values), doc_id=pa.int64(), quality=pa.int32()
    )


def score_texts(spark, model, texts):
    rows = corpora.make_documents(spark, texts).select(model.score()).collect()
    return np.array([score for (score,) in rows])


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = quality.FourierFeatures.draw(scales, 40_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.025
    )


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_fit_matches_min_max_formula(bins):
    totals, counts = np.array(bins, float).T
    ends = range(1, len(bins) + 1)
    expected = [
        max(
            min(totals[a:b].sum() / counts[a:b].sum() for b in ends[i:])
            for a in range(i + 1)
        )
        for i in range(len(bins))
    ]
    assert quality.fit_isotonic(totals, counts) == pytest.approx(expected)


def test_learns_nonlinear_decision_boundary(spark):
    # Only medium-length texts get a positive label.
    lengths = [10, 100, 1_000] * 30
    texts = [corpora.prose(i, n + i % 7) for i, n in enumerate(lengths)]
    labels = [int(n == 100) for n in lengths]
    model = quality.fit_quality_model(
        corpora.make_documents(spark, texts), make_labels(spark, labels)
    )

    held_out_scores = score_texts(
        spark, model, [corpora.prose("new", n) for n in (12, 103, 990)]
    )
    assert (held_out_scores >= quality.MIN_SCORE).tolist() == [False, True, False]
    edge_case_scores = score_texts(spark, model, corpora.EDGE_CASE_TEXTS)
    assert (
        (0 <= edge_case_scores) & (edge_case_scores <= 1)
    ).all() and edge_case_scores[0] == edge_case_scores[1]

    z = model.features(np.array(list(quality.text_statistics(pa.array(texts)))))
    ridge_weights = np.linalg.solve(
        z.T @ z + 0.1 * np.eye(z.shape[1]), z.T @ (labels - np.mean(labels))
    )
    assert model.weights == pytest.approx(ridge_weights, abs=1e-8)


def test_scores_are_calibrated_under_noisy_labels(spark):
    texts = [
        corpora.prose(i, 60) if i % 2 else corpora.junk(i, 60) for i in range(1_200)
    ]
    positive_probs = np.where(np.arange(1_200) % 2, 0.8, 0.2)
    noisy_labels = (
        (np.random.default_rng(0).random(1_200) < positive_probs).astype(int).tolist()
    )
    model = quality.fit_quality_model(
        corpora.make_documents(spark, texts), make_labels(spark, noisy_labels)
    )
    held_out_texts = [
        make_text(-i, 60)
        for make_text in (corpora.prose, corpora.junk)
        for i in range(1, 101)
    ]
    scores_by_class = score_texts(spark, model, held_out_texts).reshape(2, -1)
    assert scores_by_class.mean(axis=1) == pytest.approx([0.8, 0.2], abs=0.06)


@pytest.mark.parametrize("values, expected", [([1, 1], 1.0), ([0], 0.0), ([None], 0.5)])
def test_single_class_or_missing_labels_give_constant_score(spark, values, expected):
    model = quality.fit_quality_model(
        corpora.make_documents(spark, ["a b", None]), make_labels(spark, values)
    )
    assert score_texts(spark, model, ["a b", "other", None]).tolist() == [expected] * 3
