"""NumPy kernels that run inside Spark tasks on pre-partitioned data."""

import sys
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def logistic_sums(
    models: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient and information matrix per model as one flat vector.

    The input columns are fold, weight, label and features, in that order. Model k holds out fold k.
    """
    sums = 0.0
    for batch in batches:
        fold, weight, label, *features = (column.to_numpy() for column in batch.columns)
        design, sign = np.array(features), 2 * label - 1
        batch_stats = []
        for holdout_fold, coefficients in models.items():
            train_weight = weight * (fold != holdout_fold)
            margin = sign * (coefficients @ design)
            exp_term = np.exp(-np.abs(margin))
            loss = np.log1p(exp_term) + np.maximum(-margin, 0)
            error_prob = np.where(margin > 0, exp_term, 1.0) / (1 + exp_term)
            scaled = design * (np.sqrt(train_weight * exp_term) / (1 + exp_term))
            batch_stats += [
                [train_weight @ loss],
                design @ (train_weight * sign * error_prob),
                (scaled @ scaled.T).ravel(),
            ]
        sums = sums + np.concatenate(batch_stats)
    if np.ndim(sums):
        yield pa.record_batch({"position": np.arange(len(sums)), "total": sums})


def label_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each node's ``leader`` to the smallest node in its connected component.

    ``batches`` must contain all edges of the graph.
    """
    edge_arrays = [
        np.array([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    a, b = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "leader": nodes[parent]})


def first_of_each(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch independently, keeping the first row per ``key``."""
    for batch in batches:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices
        yield batch.take(np.unique(codes.to_numpy(), return_index=True)[1])


def draw_poisson_resamples(block: pa.Table, replicates: int) -> pa.Table:
    """Compute the ``size`` and ``total`` per bootstrap replicate for one block of a ``series``.

    A value shared by n units gets a single Poisson(n) weight, which is equivalent to summing an
    independent Poisson(1) weight for each unit.
    """
    block = block.sort_by("value")
    rng = np.random.default_rng(block["block_seed"][0].as_py() % 2**64)
    weights = rng.poisson(block["n"].to_numpy(), (replicates, block.num_rows))
    return pa.table(
        {
            "series": block["series"].take(np.zeros(replicates, dtype=int)),
            "replicate": np.arange(replicates),
            "size": weights.sum(axis=1),
            "total": weights @ block["value"].to_numpy(),
        }
    )


def reshuffle_p_value(strata: list[Mapping[str, int]]) -> float:
    """Return the exact two-sided p-value of a stratified permutation test on treated payers.

    The treated payer count is a sum of one hypergeometric variable per stratum, so its null
    distribution is their convolution and no permutations need to be sampled.
    """
    min_count = 0
    pmf = np.ones(1)
    expected = Fraction(0)
    observed = 0
    for stratum in strata:
        size, treated, payers = (
            int(stratum[name]) for name in ("size", "treated", "payers")
        )
        stratum_min, stratum_pmf = _hypergeometric_pmf(size, treated, payers)
        length = len(pmf) + len(stratum_pmf) - 1
        fft_size = 1 << length.bit_length()
        pmf = np.fft.irfft(
            np.fft.rfft(pmf, fft_size) * np.fft.rfft(stratum_pmf, fft_size)
        )[:length]
        min_count += stratum_min
        expected += Fraction(treated * payers, size)
        observed += int(stratum["treated_payers"])
    deviation = abs(observed - expected)
    lower = (expected - deviation) // 1
    upper = -((-expected - deviation) // 1)
    counts = min_count + np.arange(len(pmf))
    return float(np.clip(pmf[(counts <= lower) | (counts >= upper)].sum(), 0.0, 1.0))


def _hypergeometric_pmf(size: int, treated: int, payers: int) -> tuple[int, np.ndarray]:
    """Return the starting count and the PMF, truncating tails negligible at double precision."""
    mean = treated * payers / size
    half_width = 12 * (mean * (1 - treated / size) * (1 - payers / size)) ** 0.5 + 40
    min_count = max(0, treated + payers - size, int(mean - half_width))
    k = np.arange(min_count, min(treated, payers, int(mean + half_width)), dtype=float)
    ratios = (
        (payers - k) * (treated - k) / ((k + 1) * (size - payers - treated + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    weights = np.exp(log_weights - log_weights.max())
    return min_count, weights / weights.sum()
