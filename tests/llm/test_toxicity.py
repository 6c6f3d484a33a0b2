"""Tests for the toxicity classifier. The insulting sentences are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from armslength.llm import toxicity
from tests.llm import corpora

TARGETED_IDENTITY_TERMS = ("gay", "muslim", "black")


def fit(spark, examples, **kwargs):
    texts, values = zip(*examples)
    labels = corpora.table(
        spark, enumerate(values), doc_id=pa.int64(), toxic=pa.int32()
    )
    docs = corpora.with_conflicting_columns(corpora.make_documents(spark, texts))
    return toxicity.fit_toxicity_model(docs, labels, **kwargs)


def score_texts(spark, model, texts):
    rows = corpora.make_documents(spark, texts).select(model.score()).collect()
    return np.array([score for (score,) in rows])


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(spark):
    # Biased training set: some identity terms appear only in insults, and some insults are unique.
    insults = [corpora.INSULTS[i // 3 % 3] if i % 4 else f"z{i}" for i in range(120)]
    examples = [
        (
            f"{corpora.prose(i, 10)}. That {TARGETED_IDENTITY_TERMS[i % 3]} neighbour is a {insult}!",
            1,
        )
        for i, insult in enumerate(insults)
    ]
    examples += [
        (f"{corpora.prose(-i, 10)}. That neighbour is a x{i}!", 0) for i in range(300)
    ]
    examples += [(text, 0) for text in corpora.EDGE_CASE_TEXTS]
    neutral = [f"That {term} neighbour is a baker." for term in TARGETED_IDENTITY_TERMS]
    toxic = ["That neighbour is a DIMWIT.", "Numbskulls, that gay pair", "«blockhead»"]

    baseline_model = fit(spark, examples, fairness=0)
    fair_model = fit(spark, examples)
    assert (score_texts(spark, baseline_model, neutral) > 0.5).all()
    scores = score_texts(spark, fair_model, [*neutral, None, "", *toxic])
    assert (scores[:5] < 0.5).all() and (scores[5:] > 0.5).all()


def test_detects_insult_at_end_of_long_text(spark):
    examples = [
        (corpora.prose(i, 30) + " dimwit" * (i % 5 == 0), i % 5 == 0)
        for i in range(300)
    ]
    model = fit(spark, [(text, int(label)) for text, label in examples])
    long_text = corpora.prose("long", 50_000)
    clean, toxic, empty = score_texts(
        spark, model, [long_text, long_text + " dimwit", ""]
    )
    assert max(clean, empty) < 0.2 and toxic > 0.8


def test_counterfactuals_swap_whole_terms_within_identity_group(spark):
    docs = corpora.make_documents(
        spark, ["Cats nap. A Red cat met a red, bored dog!\nNothing", None]
    )
    pairs = toxicity.generate_counterfactual_pairs(
        docs, [["red", "blue", "plain"], ["dog", "pet"]]
    )
    assert sorted(row.twin for row in pairs.collect()) == [
        "a blue cat met a blue, bored dog!",
        "a plain cat met a plain, bored dog!",
        "a red cat met a red, bored pet!",
    ]
    assert toxicity.generate_counterfactual_pairs(docs, []).isEmpty()


def test_term_in_two_groups_generates_counterfactuals_from_both(spark):
    docs = corpora.make_documents(spark, ["one Orange"])
    pairs = toxicity.generate_counterfactual_pairs(
        docs, [["orange", "grey"], ["ORANGE", "old pear"]]
    )
    assert sorted(row.twin for row in pairs.collect()) == ["one grey", "one old pear"]


def test_default_identity_groups_cover_four_languages(spark):
    texts = [
        "Women sing.",
        "Frauen singen.",
        "Les femmes chantent.",
        "Los JUDÍOS cantan.",
    ]
    pairs = toxicity.generate_counterfactual_pairs(
        corpora.make_documents(spark, texts), toxicity.IDENTITY_GROUPS
    )
    neutral = {
        "people sing.",
        "leute singen.",
        "les voisins chantent.",
        "los vecinos cantan.",
    }
    assert neutral <= {row.twin for row in pairs.collect()}


@pytest.mark.parametrize(
    "values, expected",
    [([0, 0], 0.25), ([1, 1], 0.75), ([None, None], 0.5), ([0, 1], 0.5)],
)
def test_insufficient_training_data_falls_back_to_base_rate(spark, values, expected):
    model = fit(spark, list(zip(["some words", None], values)))
    assert score_texts(spark, model, ["some words", None]) == pytest.approx(
        [expected] * 2
    )
