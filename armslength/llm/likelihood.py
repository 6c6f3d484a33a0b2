"""Score texts by their marginal probability under a unigram subword model.

The pieces and their initial scores come from an existing vocabulary. A word's probability is the
sum over all its segmentations, computed with the forward algorithm in log space (Kudo, "Subword
regularization", 2018). No piece spans whitespace, so a text's probability is the product over its
words and an end-of-text token.

This factorization lets Spark count words, evaluate the lattice once per distinct word, and map the
scores back to the texts. Scores for the most frequent words are broadcast. The rest are joined, so
there is no limit on the number of distinct words.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from armslength.llm.batches import (
    map_blocks,
    apply_text_udf,
    share,
    sum_batches,
    whole_text,
)
from armslength.llm.lattice import build_trie, expected_uses, log_marginals
from armslength.llm.vocabularies import Vocabulary
from armslength.llm.words import split_words
from armslength.operators.skew import join_large, salted_join
from armslength.sources.storage import materialize

MAX_FREQUENT_WORDS = 500_000

_MAX_FREQUENT_WORD_BYTES = 64
_SUBWORD_PATTERN = re.compile(rb" ?[^\s]*")
_FALLBACK_PROBABILITY = 1e-7


@dataclass(frozen=True)
class SubwordModel:
    """Natural log probabilities of ``pieces`` and the end-of-text token, jointly normalized."""

    pieces: tuple[bytes, ...]
    log_p: np.ndarray
    log_end: float


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    *,
    refits: int = 2,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on rows that are not ``held_out`` and score every row. ASCII letters are lowercased.

    Returns ``doc_id``, ``held_out`` and ``score``, the text's log10 probability under the subword
    model. ``base_score`` is a word-level baseline with add-one smoothing, whose tokens are the
    words plus an end-of-text token. ``n_tokens`` is the text's token count, ``n_known`` is how many
    of those were seen in training, and ``train_tokens`` is the total number of training tokens.
    An empty text has only the end-of-text token. Duplicate rows are each counted and scored.
    Without training rows, the vocabulary's original scores are used.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    word_counts = count_words(texts)
    n_train_texts = texts.filter("NOT held_out").count()
    model = fit_subword_model(word_counts, n_train_texts, vocabulary, refits)
    n_train_words, n_distinct = word_counts.agg(
        F.sum("n_train"), count_if(col("n_train") > 0)
    ).first()
    train_tokens = (n_train_words or 0) + n_train_texts
    vocab_size = n_distinct + (n_train_texts > 0)

    scored_words = word_counts.withColumn(
        "log_p", word_log_probability(word_counts, model)
    )
    totals = _sum_word_scores(texts, materialize(scored_words), frequent_words)
    n_tokens = col("n_words") + 1
    log_normalizer = math.log(train_tokens + vocab_size + 1)
    base_log_p = (
        col("log_counts") + math.log1p(n_train_texts) - n_tokens * log_normalizer
    )
    return totals.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known") + int(n_train_texts > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (base_log_p / math.log(10)).alias("base_score"),
        ((col("log_p") + model.log_end) / math.log(10)).alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return materialized counts per ``word``: ``n`` overall and ``n_train`` in training rows."""
    full_texts = texts.select(whole_text().alias("text"), "held_out")
    partial_counts = map_blocks(
        full_texts, _count_words_in_blocks, "word STRING, n BIGINT, n_train BIGINT"
    )
    totals = [F.sum(name).alias(name) for name in ("n", "n_train")]
    return materialize(partial_counts.groupBy("word").agg(*totals))


def fit_subword_model(
    word_counts: DataFrame, n_texts: int, vocabulary: Vocabulary, refits: int
) -> SubwordModel:
    """Fit the vocabulary's scores to the ``word_counts`` from ``n_texts`` training texts.

    The pieces are lowercased but otherwise unchanged, and every single byte is added as a fallback
    so that any word can be segmented. Runs ``refits`` expectation-maximization iterations over all
    words, using the vocabulary's scores as a prior with a total weight of one count per piece.
    """
    piece_probs = Counter()
    single_bytes = {bytes([byte]): _FALLBACK_PROBABILITY for byte in range(256)}
    for piece, probability in (
        *vocabulary.piece_probabilities().items(),
        *single_bytes.items(),
    ):
        if _SUBWORD_PATTERN.fullmatch(piece):
            piece_probs[piece.lower()] += probability
    pieces = tuple(piece_probs)
    prior = np.array(list(piece_probs.values())) * len(pieces) / piece_probs.total()

    trie = share(word_counts.sparkSession, build_trie(pieces))
    train_counts = word_counts.filter("n_train > 0").select("word", "n_train")
    model = _build_model_from_counts(pieces, prior, 1)
    for _ in range(refits):
        expected_counts = sum_batches(
            train_counts,
            partial(_compute_expected_counts, trie, model.log_p),
            prior.shape,
        )
        model = _build_model_from_counts(pieces, prior + expected_counts, 1 + n_texts)
    return model


def word_log_probability(words: DataFrame, model: SubwordModel) -> Column:
    """Return the natural log of the marginal probability of each ``word``."""
    trie = share(words.sparkSession, build_trie(model.pieces))
    log_p = model.log_p
    return apply_text_udf(
        lambda block: log_marginals(block, trie.value, log_p).tolist(), "DOUBLE", "word"
    )


def _sum_word_scores(
    texts: DataFrame, words: DataFrame, frequent_words: int
) -> DataFrame:
    """Compute ``n_words`` and the sums of ``known``, ``log_counts`` and ``log_p`` per text."""
    base_terms = {
        "known": expr("CAST(n_train > 0 AS BIGINT)"),
        "log_counts": log1p("n_train"),
    }
    score_cols = [*base_terms, "log_p"]
    words = words.withColumns(base_terms)
    frequent_scores = (
        _get_most_frequent_words(words, frequent_words)
        .select("word", *score_cols)
        .toArrow()
    )
    broadcast_scores = share(texts.sparkSession, frequent_scores.combine_chunks())
    partial_sums = apply_text_udf(
        lambda block: _sum_frequent_word_scores(broadcast_scores.value, block),
        "n_words BIGINT, known BIGINT, log_counts DOUBLE, log_p DOUBLE, rare ARRAY<STRING>",
    )
    rows = (
        texts.select("doc_id", "held_out", partial_sums.alias("own"))
        .select("*", "own.*")
        .drop("own")
    )
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))

    rare_words = rows.select("row", explode("rare").alias("word"))
    rare_scores = salted_join(rare_words, words.select("word", *score_cols), ["word"])
    rare_sums = rare_scores.groupBy("row").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in score_cols]
    )
    totals = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in score_cols}
    return join_large(rows, rare_sums, ["row"], "left").withColumns(totals)


def _get_most_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words, using a histogram to avoid a sort."""
    short_words = words.filter(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    frequency_bin = floor(4 * log2("n"))
    min_bin, running_total = math.inf, 0
    for bin_id, count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + count) <= limit:
            min_bin = bin_id
    return short_words.filter(frequency_bin >= min_bin)


def _build_model_from_counts(
    pieces: tuple[bytes, ...], piece_counts: np.ndarray, end_count: int
) -> SubwordModel:
    total = piece_counts.sum() + end_count
    return SubwordModel(
        pieces, np.log(piece_counts / total), math.log(end_count / total)
    )


def _count_words_in_blocks(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        words = split_words(pc.ascii_lower(block["text"]))
        word_ids = np.concatenate(words.by_text)
        held_out = np.repeat(
            block["held_out"].to_pylist(), [len(ids) for ids in words.by_text]
        )
        n_train = np.bincount(word_ids[~held_out], minlength=len(words.distinct))
        yield pa.record_batch(
            {"word": words.distinct, "n": np.bincount(word_ids), "n_train": n_train}
        )


def _compute_expected_counts(
    trie: Broadcast, log_p: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    return expected_uses(batch["word"], batch["n_train"].to_numpy(), trie.value, log_p)


def _sum_frequent_word_scores(
    frequent_scores: pa.Table, texts: pa.Array
) -> Iterator[tuple]:
    """Yield each text's word count, its sums from ``frequent_scores``, and its unmatched words."""
    words = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(words.distinct, frequent_scores["word"].combine_chunks())
    scores = [
        column.take(indices).fill_null(0).to_numpy()
        for column in frequent_scores.columns[1:]
    ]
    scores = np.column_stack(scores)
    is_rare = indices.is_null().to_numpy(zero_copy_only=False)
    id_to_word = words.distinct.to_numpy(zero_copy_only=False)
    for word_ids in words.by_text:
        known, log_counts, log_p = scores.take(word_ids, axis=0).sum(axis=0)
        yield len(word_ids), int(known), log_counts, log_p, id_to_word[
            word_ids[is_rare[word_ids]]
        ]
