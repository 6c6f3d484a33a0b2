"""Tests for domain posteriors and the sampling rates fitted to target token totals."""

import numpy as np
import pyarrow as pa
import pytest

from armslength.llm import mixing
from tests.llm import corpora


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en"] * 6 + ["de"] * 3 + ["es"]
    rows = [
        (i, corpora.prose(i, 20 + i % 30, langs[i % 10]), langs[i % 10])
        for i in range(1_000)
    ]
    bilingual_texts = [
        f"{corpora.prose(i, 3, 'en')} {corpora.prose(i, 3, 'es')}" for i in range(100)
    ]
    rows += [
        (1_000 + i, text, None)
        for i, text in enumerate([*bilingual_texts, *corpora.EDGE_CASE_TEXTS])
    ]
    return corpora.table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), domain=pa.string()
    )


@pytest.fixture(scope="module")
def classifier(docs):
    return mixing.fit_domain_classifier(docs, docs.filter("doc_id >= 500"))


def totals(rows, weight_column):
    return sum(
        row[weight_column] * row.n_tokens * np.array(row.posterior) for row in rows
    )


def test_expected_token_totals_match_domain_weights(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"de": 2, "en": 1, "es": 1}, tokens=30_000
    )
    rows = mixing.sample_copy_counts(
        corpora.with_conflicting_columns(docs), mixture
    ).collect()

    held_out_rows = [row for row in rows if row.doc_id < 500]
    assert all(
        classifier.domains[np.argmax(row.posterior)] == row.domain
        for row in held_out_rows
    )
    assert sum(0.1 < row.posterior[1] < 0.9 for row in rows if row.domain is None) > 30
    assert all(
        sum(row.posterior) == pytest.approx(1) and 0 <= row.rate <= 4 for row in rows
    )
    assert totals(rows, "rate") == pytest.approx([15_000, 7_500, 7_500], rel=1e-3)
    assert totals(rows, "rate") == pytest.approx(list(mixture.expected.values()))
    assert totals(rows, "copies") == pytest.approx([15_000, 7_500, 7_500], rel=0.15)
    assert all(abs(row.copies - row.rate) < 1 and row.luck == "my luck" for row in rows)

    resampled_df = mixing.resample(docs.repartition(3), mixture)
    assert resampled_df.columns == docs.columns
    expected_ids = [row.doc_id for row in rows for _ in range(row.copies)]
    assert sorted(row.doc_id for row in resampled_df.collect()) == sorted(expected_ids)


def test_infeasible_targets_give_closest_feasible_totals(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"de": 1, "es": 4}, tokens=25_000, max_rate=1
    )
    rows = mixing.sample_copy_counts(docs, mixture).collect()
    available_tokens = sum(row.n_tokens * np.array(row.posterior) for row in rows)
    residual = (totals(rows, "rate") - list(mixture.target.values())) / available_tokens
    assert mixture.expected["es"] < 0.25 * mixture.target["es"]
    # At the optimum, a projected gradient step leaves every rate unchanged.
    for row in rows:
        projected_rate = np.clip(row.rate - residual @ row.posterior, 0, 1)
        assert projected_rate == pytest.approx(row.rate, abs=0.02)


def test_default_targets_use_square_root_scaling_within_max_rate(docs, classifier):
    mixture = mixing.fit_mixture(
        docs.filter("domain IS NOT NULL"), classifier, max_rate=1
    )
    token_counts = np.array([11_100, 19_500, 3_900])
    assert list(mixture.expected.values()) == pytest.approx(
        np.sqrt(token_counts * 3_900), rel=0.01
    )


def test_raises_when_optimizer_does_not_converge(docs, classifier):
    with pytest.raises(RuntimeError, match="did not settle"):
        mixing.fit_mixture(docs, classifier, max_steps=1)


def test_rare_domain_is_fully_sampled_without_shrinking_mixture(docs, classifier):
    imbalanced_df = docs.filter("domain IN ('de', 'en') OR doc_id = 9")
    mixture = mixing.fit_mixture(imbalanced_df, classifier, max_rate=1)
    de_tokens, en_tokens, es_tokens = mixture.expected.values()
    assert (de_tokens, en_tokens) == pytest.approx(
        (11_100, (11_100 * 19_500) ** 0.5), rel=0.01
    )
    assert es_tokens == pytest.approx(29, abs=2)


def test_unseen_words_fall_back_to_prior_unless_hashes_collide(spark, classifier):
    texts = [None, *[f"unseen{i}" for i in range(200)]]
    rows = (
        corpora.make_documents(spark, texts)
        .select(classifier.membership()["posterior"])
        .collect()
    )
    matches_prior = [
        posterior == pytest.approx([0.3, 0.6, 0.1]) for (posterior,) in rows
    ]
    assert matches_prior[0] and sum(matches_prior) > 150


def test_rejects_weight_for_unknown_domain(docs, classifier):
    with pytest.raises(ValueError, match="fr"):
        mixing.fit_mixture(docs, classifier, {"fr": 1})


def test_smallest_domains_beyond_limit_are_grouped_as_other(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_DOMAINS", 1)
    model = mixing.fit_domain_classifier(docs, docs)
    assert model.domains == ("en", "other")
    rows = (
        docs.filter("doc_id < 10")
        .select("domain", model.membership().alias("own"))
        .collect()
    )
    assert all((row.own.posterior[0] > 0.5) == (row.domain == "en") for row in rows)
