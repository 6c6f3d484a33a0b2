"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the
domains. A document with t tokens, posterior p and sampling rate r is expected to add r * t * p
tokens to the domains. Accelerated projected gradient descent (Beck and Teboulle, 2009) finds
nonnegative rates that minimize the squared error between these totals and the targets. It starts
from uniform rates, so it changes them no more than the targets require.

Each step is one pass over the token counts and posteriors. Tasks recompute a document's rate from
the small residual vectors of earlier steps, so no per-document state is written or can be lost.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, desc, explode, floor, lit

from armslength.functions.randomness import uniform
from armslength.llm.batches import map_blocks, to_matrix, apply_text_udf, sum_batches
from armslength.llm.examples import sample_labelled_texts
from armslength.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from armslength.llm.words import hash_strings, split_words
from armslength.sources.storage import materialize

MAX_DOMAINS = 100
OTHER_DOMAIN = "other"

# Domains with at most this combined share of the tokens may be exhausted without shrinking the mix.
SCARCE_SHARE = 0.05

_BUCKETS = 1 << 16
_SMOOTHING = 0.1
_MEMBERSHIP = "n_tokens BIGINT, posterior ARRAY<DOUBLE>"


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words: a ``log_prior`` and a column of ``log_odds`` per domain."""

    domains: tuple[str, ...]
    log_prior: np.ndarray
    log_odds: np.ndarray

    def membership(self, text: Column | str = "text") -> Column:
        """Return a struct of the word count, ``n_tokens``, and the ``posterior`` over ``domains``.

        For a text without words, the posterior equals the prior.
        """
        return apply_text_udf(self.classify, _MEMBERSHIP, text)

    def classify(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the word count and domain posterior of each text in a block."""
        for buckets in _hash_words(texts):
            # Words are highly correlated. Without damping, even mixed texts get extreme posteriors.
            distinct, counts = np.unique(buckets, return_counts=True)
            logits = (
                self.log_prior
                + counts @ self.log_odds[distinct] / max(len(buckets), 1) ** 0.5
            )
            odds = np.exp(logits - logits.max())
            yield len(buckets), odds / odds.sum()


@dataclass(frozen=True)
class DescentHistory:
    """Gradient descent history from which any document's sampling rate can be recomputed."""

    start_rate: float
    max_rate: float
    residuals: np.ndarray

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the sampling rate for each document's posterior."""
        return self._replay(posteriors)[0]

    def totals(self, batch: pa.RecordBatch) -> np.ndarray:
        """Sum the rates, lookahead rates and squared updates per domain, weighted by tokens."""
        posteriors = to_matrix(batch["posterior"], self.residuals.shape[1])
        rates, lookahead, updates = self._replay(posteriors)
        return (
            np.array([rates, lookahead, updates**2]) * batch["n_tokens"].to_numpy()
        ) @ posteriors

    def _replay(
        self, posteriors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replay the descent and return each document's rate, lookahead rate and last update."""
        rates = lookahead = np.full(len(posteriors), self.start_rate, float)
        updates = np.zeros(len(posteriors))
        for step, residual in enumerate(self.residuals):
            new_rates = np.clip(lookahead - posteriors @ residual, 0, self.max_rate)
            updates = new_rates - lookahead
            rates, lookahead = new_rates, new_rates + step / (step + 3) * (
                new_rates - rates
            )
        return rates, lookahead, updates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the ``target`` and ``expected`` token counts per domain."""

    classifier: DomainClassifier
    descent: DescentHistory
    target: dict[str, float]
    expected: dict[str, float]

    def rating(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's ``n_tokens``, ``posterior`` and sampling ``rate``."""
        return apply_text_udf(self._ratings, f"{_MEMBERSHIP}, rate DOUBLE", text)

    def _ratings(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, float]]:
        token_counts, posteriors = zip(*self.classifier.classify(texts))
        return zip(token_counts, posteriors, self.descent.rates(np.array(posteriors)))


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "domain",
    *,
    max_examples: int = 50_000,
) -> DomainClassifier:
    """Train a classifier for ``label_col`` on at most ``max_examples`` labelled documents.

    The ``MAX_DOMAINS`` most frequent domains keep their names, and the rest are grouped under
    ``OTHER_DOMAIN``. If there are no examples, that is the only domain.
    """
    texts = sample_labelled_texts(docs, labels, label_col, max_examples)
    examples = materialize(texts.withColumn("label", col("label").cast("string")))
    top_domains = (
        examples.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(MAX_DOMAINS)
    )
    domain_sizes = Counter(dict(sorted(top_domains)))
    if (n_other := examples.count() - domain_sizes.total()) or not domain_sizes:
        domain_sizes[OTHER_DOMAIN] += max(n_other, 1)

    partial_counts = map_blocks(
        examples,
        partial(_count_words_by_domain, tuple(domain_sizes)),
        "cell BIGINT, n BIGINT",
    )
    cell_ids, cell_counts = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros((_BUCKETS, len(domain_sizes)))
    counts.flat[cell_ids.to_numpy()] = cell_counts.to_numpy()
    # Smooth towards the overall distribution so unseen words do not favour the smallest domain.
    overall_probs = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + _BUCKETS)
    domain_probs = counts / np.maximum(counts.sum(axis=0), 1)
    log_odds = np.log((1 - _SMOOTHING) * domain_probs + _SMOOTHING * overall_probs)
    return DomainClassifier(
        tuple(domain_sizes), np.log(list(domain_sizes.values())), log_odds
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 1_000,
) -> Mixture:
    """Fit rates from 0 to ``max_rate`` that divide ``tokens`` among the domains by ``weights``.

    Domains missing from ``weights`` get zero weight. By default a domain's weight is its size to
    the power 1 / ``temperature``, and ``tokens`` is the corpus size, capped by what the domains can
    supply. Only domains totalling at most ``SCARCE_SHARE`` of the tokens may fall short, and they
    contribute as much as they can. Infeasible targets give the closest achievable totals, which are
    reported in ``expected``.

    The descent converges when a step changes the rates by less than ``tolerance`` relative to their
    initial value. Raises ``RuntimeError`` if it does not converge within ``max_steps``.
    """
    n_domains = len(classifier.domains)
    memberships = materialize(
        docs.select(classifier.membership().alias("own")).select("own.*")
    )
    token_sums = [
        F.sum(col("n_tokens") * col("posterior")[i]) for i in range(n_domains)
    ]
    domain_tokens = np.array(
        [total or 0.0 for total in memberships.agg(*token_sums).first()]
    )

    shares = _compute_target_shares(
        classifier.domains, domain_tokens, weights, temperature
    )
    target = (
        _compute_max_feasible_targets(shares, domain_tokens, max_rate)
        if tokens is None
        else shares * tokens
    )
    corpus_tokens = max(domain_tokens.sum(), 1.0)
    descent = DescentHistory(
        min(target.sum() / corpus_tokens, max_rate), max_rate, np.zeros((0, n_domains))
    )

    lookahead_totals = descent.start_rate * domain_tokens
    for _ in range(max_steps):
        # Weighting each domain's squared error by 1 / domain_tokens bounds the curvature by 1, so a
        # step size of 1 is always safe.
        residual = (lookahead_totals - target) / np.maximum(domain_tokens, 1.0)
        descent = replace(descent, residuals=np.vstack([descent.residuals, residual]))
        totals, lookahead_totals, squared_updates = sum_batches(
            memberships, descent.totals, (3, n_domains)
        )
        if (
            np.sqrt(squared_updates.sum() / corpus_tokens)
            <= tolerance * descent.start_rate
        ):
            by_domain = [
                dict(zip(classifier.domains, values.tolist()))
                for values in (target, totals)
            ]
            return Mixture(classifier, descent, *by_domain)
    raise RuntimeError(f"The rates did not settle in {max_steps} steps.")


def sample_copy_counts(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posterior``, ``rate`` and the number of ``copies`` to include in the mix.

    ``copies`` is the stochastically rounded rate, so its expected value is the rate. Rounding is
    keyed on ``doc_id`` and ``text``, so rows that match on both get the same count.
    """
    return unpack_rows(
        _with_copy_counts(docs, mixture, seed),
        "n_tokens",
        "posterior",
        "rate",
        "copies",
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row, unchanged, the number of times given by ``sample_copy_counts``."""
    exploded_copies = explode(array_repeat(lit(True), col("copies")))
    return unpack_rows(
        _with_copy_counts(docs, mixture, seed).select(ROW_COLUMN, exploded_copies)
    )


def _with_copy_counts(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    rounding_noise = uniform(seed, "mixing", "doc_id", "text")
    with_rates = pack_rows(docs, luck=rounding_noise, own=mixture.rating()).select(
        "*", "own.*"
    )
    return with_rates.withColumn("copies", floor(col("rate") + col("luck")).cast("int"))


def _compute_target_shares(
    domains: tuple[str, ...],
    domain_tokens: np.ndarray,
    weights: Mapping[str, float] | None,
    temperature: float,
) -> np.ndarray:
    if not domain_tokens.any():
        return np.zeros(len(domains))
    if weights is None:
        raw_weights = domain_tokens ** (1 / temperature)
    elif unknown := set(weights) - set(domains):
        raise ValueError(f"No example is labelled {sorted(unknown)}.")
    else:
        raw_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    if raw_weights.min() < 0 or not raw_weights.sum() > 0:
        raise ValueError("The weights must not be negative, and one must be positive.")
    return raw_weights / raw_weights.sum()


def _compute_max_feasible_targets(
    shares: np.ndarray, domain_tokens: np.ndarray, max_rate: float
) -> np.ndarray:
    """Scale the token targets until a major domain is exhausted or the corpus size is reached."""
    active = np.flatnonzero(shares)
    exhausted_at = max_rate * domain_tokens[active] / shares[active]
    order = np.argsort(exhausted_at)
    is_major = (
        np.cumsum(domain_tokens[active][order])
        > SCARCE_SHARE * domain_tokens[active].sum()
    )
    token_budget = exhausted_at[order][is_major].min(initial=domain_tokens.sum())
    return np.minimum(shares * token_budget, max_rate * domain_tokens)


def _count_words_by_domain(
    domains: tuple[str, ...], blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero word counts by flattened (hash bucket, domain) index."""
    domain_to_id = {domain: index for index, domain in enumerate(domains)}
    counts = np.zeros(_BUCKETS * len(domains), np.int64)
    for block in blocks:
        for buckets, label in zip(
            _hash_words(block["text"]), block["label"].to_pylist()
        ):
            domain_id = domain_to_id[label if label in domain_to_id else OTHER_DOMAIN]
            np.add.at(counts, buckets * len(domains) + domain_id, 1)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    buckets = (hash_strings(words.distinct) % _BUCKETS).astype(np.int64)
    return (buckets[word_ids] for word_ids in words.by_text)
