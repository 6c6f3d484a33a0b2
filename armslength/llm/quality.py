"""A quality classifier using Gaussian-kernel ridge regression on text statistics.

Random Fourier features approximate the kernel (Rahimi and Recht, "Random features for large-scale
kernel machines", 2007), so the fit is one small linear system whose terms are summed per partition.
Isotonic regression then calibrates the ridge scores into probabilities. It is fitted on
leave-one-out scores, which ridge regression gives in closed form, to avoid label leakage.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, greatest, lit, stddev_pop

from armslength.llm.batches import to_matrix, apply_text_udf, sum_batches
from armslength.llm.examples import sample_labelled_texts
from armslength.llm.words import (
    WHITE_SPACE,
    as_bytes,
    line_counts,
    count_repeated_trigram_words,
    split_words,
)
from armslength.sources.storage import materialize

MIN_SCORE = 0.3

# The fraction of a text in each of these character classes is one of its statistics.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    WHITE_SPACE,
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>[]{}@^_~=+/\\`",
)
_CHARACTER_CLASS_MASK = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)], float
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7

# Floor on the standard deviation, so a near-constant statistic cannot dominate kernel distances.
_MIN_SPREAD = 0.05
_CALIBRATION_BINS = 1_000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` features for a kernel with one length scale per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on ``features``, with an isotonic curve mapping scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Empty texts are scored normally."""
        return apply_text_udf(self._scores, "DOUBLE", text)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        ridge_scores = (
            self.features(np.array(list(text_statistics(texts)))) @ self.weights
        )
        return np.interp(ridge_scores, self.knots, self.chances)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    n_features: int = 384,
    bandwidth: float = 1.0,
    ridge_penalty: float = 0.1,
    max_examples: int = 200_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model for the 0/1 ``label_col`` on at most ``max_examples`` labelled documents.

    The kernel's length scale is ``bandwidth`` times the typical distance of an example from the
    centroid. If all labels are equal, every text scores that value. With no labels, it scores 0.5.
    """
    statistics = apply_text_udf(text_statistics, "ARRAY<DOUBLE>").alias("statistics")
    texts = sample_labelled_texts(docs, labels, label_col, max_examples)
    examples = materialize(texts.select(statistics, col("label").cast("double")))

    stddev_exprs = [stddev_pop(col("statistics")[i]) for i in range(_NUM_STATISTICS)]
    base_rate, stddevs = examples.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*[greatest(stddev, lit(_MIN_SPREAD)) for stddev in stddev_exprs]),
    ).first()
    length_scales = bandwidth * math.sqrt(_NUM_STATISTICS) * np.array(stddevs)
    fourier = FourierFeatures.draw(length_scales, n_features, seed)

    def build_features_and_targets(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        centred_labels = batch["label"].to_numpy() - base_rate
        return fourier(to_matrix(batch["statistics"], _NUM_STATISTICS)), centred_labels

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        z, y = build_features_and_targets(batch)
        return np.vstack([z.T @ z, y @ z])

    sums = sum_batches(examples, build_normal_equations, (n_features + 1, n_features))
    inverse = np.linalg.inv(sums[:-1] + ridge_penalty * np.eye(n_features))
    weights = inverse @ sums[-1]

    def bin_leave_one_out_scores(batch: pa.RecordBatch) -> np.ndarray:
        z, y = build_features_and_targets(batch)
        leverage = ((z @ inverse) * z).sum(axis=1)
        loo_scores = (z @ weights - leverage * y) / (1 - leverage)
        scaled_scores = np.clip((loo_scores + base_rate + 0.5) / 2, 0, 1)
        bins = (scaled_scores * (_CALIBRATION_BINS - 1)).astype(int)
        bin_weights = (None, loo_scores, batch["label"].to_numpy())
        return np.array(
            [np.bincount(bins, values, _CALIBRATION_BINS) for values in bin_weights]
        )

    binned = sum_batches(examples, bin_leave_one_out_scores, (3, _CALIBRATION_BINS))
    counts, score_sums, positives = binned[:, binned[0] > 0]
    if not len(counts):
        return QualityModel(fourier, weights, np.zeros(1), np.array([base_rate]))
    return QualityModel(
        fourier, weights, score_sums / counts, fit_isotonic(positives, counts)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents scoring at least ``min_score``. Duplicate rows are all kept or all dropped."""
    return docs.filter(model.score() >= min_score)


def text_statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's character class and repetition ratios, word count and mean word length.

    Ratios are square-root transformed and lengths are log transformed to stabilize their variance.
    """
    for text, word_ids in zip(as_bytes(texts), split_words(texts).by_text):
        n_bytes = max(len(text), 1)
        n_words = max(len(word_ids), 1)
        n_lines, n_dup_lines = line_counts(text)
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _CHARACTER_CLASS_MASK
        )
        repetition = [
            np.count_nonzero(np.diff(np.sort(word_ids)) == 0) / n_words,
            np.count_nonzero(np.diff(word_ids) == 0) / n_words,
            count_repeated_trigram_words(word_ids) / n_words,
            n_dup_lines / max(n_lines, 1),
        ]
        sqrt_ratios = np.sqrt(
            [*(class_counts / n_bytes), *repetition, n_lines / n_words]
        )
        yield np.append(sqrt_ratios, np.log1p([len(word_ids), len(text) / n_words]))


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a nondecreasing sequence to ``totals / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_totals, pool_counts, pool_sizes = np.array(pools).T
    return np.repeat(pool_totals / pool_counts, pool_sizes.astype(int))
