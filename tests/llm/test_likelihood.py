"""Tests for the subword lattice and document scores, checked against brute-force segmentation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from armslength.llm import lattice, likelihood
from tests.comparing import assert_same_rows
from tests.llm import corpora

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    "é".encode(),
    b" a",
    b"ab",
    b"aba",
    b" abab",
    b"bb",
]
LOG_P = np.log(np.arange(1, len(PIECES) + 1) / 70)
TRIE = lattice.build_trie(PIECES)


def segmentations(data, pieces):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in pieces:
            yield from (
                [data[:size], *rest] for rest in segmentations(data[size:], pieces)
            )


def weighted_segmentations(word, log_p):
    paths = segmentations(b" " + word.encode(), log_p)
    return [(path, math.exp(sum(log_p[piece] for piece in path))) for path in paths]


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    marginals, expected_counts = [], Counter()
    for word_count, word in enumerate(words, 1):
        paths = weighted_segmentations(word, dict(zip(PIECES, LOG_P)))
        marginals.append(sum(p for _, p in paths))
        for path, p in paths:
            for piece in path:
                expected_counts[piece] += word_count * p / marginals[-1]
    assert lattice.log_marginals(pa.array(words), TRIE, LOG_P) == pytest.approx(
        np.log(marginals)
    )
    actual_counts = lattice.expected_uses(
        pa.array(words), np.arange(1, len(words) + 1), TRIE, LOG_P
    )
    assert actual_counts == pytest.approx([expected_counts[piece] for piece in PIECES])


def test_very_long_word_does_not_underflow():
    (actual,) = lattice.log_marginals(pa.array(["a" * 70_000]), TRIE, LOG_P)
    assert actual == pytest.approx(
        np.logaddexp(LOG_P[0] + LOG_P[1], LOG_P[6]) + 69_999 * LOG_P[1]
    )


def test_chunking_long_words_preserves_all_segmentations(monkeypatch):
    random_word = "".join(random.Random(0).choices("abé", k=15_000))
    words = pa.array(["ab", random_word, "ab" * 9_000, "b" * 8_192])
    word_counts = np.arange(1, 5)

    def compute_lattice_stats():
        piece_counts = lattice.expected_uses(words, word_counts, TRIE, LOG_P)
        return [*lattice.log_marginals(words, TRIE, LOG_P), *piece_counts]

    chunked_stats = compute_lattice_stats()
    monkeypatch.setattr(lattice, "_RUN_BYTES", 10**6)
    assert chunked_stats == pytest.approx(compute_lattice_stats(), rel=1e-7)


def test_score_sums_word_and_end_token_log_probabilities(spark, pieces):
    texts = ["The cat SAT", "the hat", "née ꙮ", None]
    docs = corpora.make_documents(spark, texts)
    word_counts = likelihood.count_words(
        docs.withColumn("held_out", col("doc_id") == 2)
    )
    model = likelihood.fit_subword_model(word_counts, 3, pieces, refits=2)
    assert np.exp(model.log_p).sum() + math.exp(model.log_end) == pytest.approx(1)

    log_p = dict(zip(model.pieces, model.log_p))
    expected = [
        math.log10(math.exp(model.log_end))
        + sum(
            math.log10(sum(p for _, p in weighted_segmentations(w, log_p)))
            for w in words
        )
        for words in ((text or "").lower().split() for text in texts)
    ]
    scored_df = likelihood.score_likelihood(docs, pieces, col("doc_id") == 2)
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)


def test_broadcast_and_join_lookups_give_same_scores(spark, pieces, as_if_large):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *map(corpora.prose, range(10)),
        ("y" * 80 + " ") * 40,
    ]
    docs = corpora.make_documents(spark, texts)
    docs = corpora.with_conflicting_columns(docs.union(docs.filter("doc_id = 9")))
    broadcast_result, join_result = (
        likelihood.score_likelihood(
            docs, pieces, refits=0, frequent_words=limit
        ).toArrow()
        for limit in (10_000, 15)
    )
    assert broadcast_result.num_rows == len(texts) + 1
    assert_same_rows(join_result, broadcast_result)


def test_refitting_scores_held_out_text_above_baseline_and_low_quality_text(
    spark, pieces
):
    texts = [corpora.prose(1), corpora.junk(1), *map(corpora.prose, range(2, 300))]
    docs = corpora.make_documents(spark, texts)

    def score_held_out(refits):
        scored_df = likelihood.score_likelihood(
            docs, pieces, col("doc_id") < 2, refits=refits
        )
        return [row.score for row in sorted(scored_df.filter("held_out").collect())]

    (baseline_score, _), (refit_score, low_quality_score) = score_held_out(
        0
    ), score_held_out(2)
    assert max(baseline_score, low_quality_score) < refit_score < 0
