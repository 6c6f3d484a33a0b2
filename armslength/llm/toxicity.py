"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

In labelled data, identity terms often appear only in insults, so a standard classifier learns to
flag the terms themselves. To counter this, each labelled sentence with an identity term is paired
with counterfactuals that swap the term, and the loss penalizes the logit difference (Garg et al.,
"Counterfactual fairness in text classification through robustness", 2019).

The model is logistic regression on the presence of words and word prefixes, so the logit
difference is the dot product of the weights and the pair's feature difference. That vector is added
to the training data once per label, giving a loss of 2 log(2 cosh(d / 2)) for logit difference d.
This is minimal at d = 0 and grows like |d|, so Spark's built-in solver can fit the regularized model.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    from_json,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)
from pyspark.sql.pandas.types import to_arrow_type

from armslength.llm.batches import map_blocks, apply_text_udf
from armslength.llm.examples import sample_labelled_texts
from armslength.llm.words import as_bytes, hash_strings, split_words
from armslength.sources.storage import materialize

MIN_TOXIC_SCORE = 0.5

# Interchangeable identity terms in English, German, French and Spanish. Each group ends with a
# neutral term, so the model cannot satisfy the penalty by flagging all identity terms equally.
IDENTITY_GROUPS = (
    "gay lesbian bisexual queer transgender heterosexual straight ordinary".split(),
    "muslim jewish christian catholic hindu buddhist sikh atheist typical".split(),
    "black white asian african arab latino mexican chinese indian local".split(),
    "muslims jews christians catholics hindus buddhists sikhs neighbours".split(),
    "gays lesbians asians africans arabs latinos immigrants residents".split(),
    "disabled deaf blind autistic elderly average".split(),
    "women men girls boys people".split(),
    "woman man girl boy person".split(),
    "schwule lesbische muslimische jüdische schwarze türkische behinderte gewöhnliche".split(),
    "muslime juden christen lesben ausländer einwanderer frauen männer leute".split(),
    "homosexuel musulman juif chrétien noir blanc arabe handicapé ordinaire".split(),
    "homosexuels lesbiennes musulmans juifs noirs arabes immigrés femmes hommes voisins".split(),
    "gay musulmán judío cristiano gitano árabe discapacitado corriente".split(),
    "gais lesbianas musulmanes judíos gitanos inmigrantes mujeres hombres vecinos".split(),
)

_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
_PUNCTUATION_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_PREFIX_BYTES = np.arange(4, 9)
_MIN_DOCUMENT_FREQUENCY = 3
_MAX_ITERATIONS = 2_000

# The intercept is an explicit feature so that counterfactual pairs can omit it. A large value
# reduces its regularization penalty.
_INTERCEPT = 5.0


@dataclass(frozen=True)
class TermFeatures:
    """The model's vocabulary of ``terms`` and the feature value each takes when present."""

    terms: np.ndarray
    values: np.ndarray

    def present(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted vocabulary indices of the terms present in each text."""
        terms, word_ids_by_text = _extract_terms(texts)
        term_indices = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        return _iter_feature_indices(
            term_indices.reshape(terms.shape), word_ids_by_text
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is ``intercept`` plus the ``weights`` of the terms present."""

    features: TermFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Empty texts use only the intercept."""
        return apply_text_udf(self._scores, "DOUBLE", text)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        logits = [
            self.intercept + self.weights[indices].sum()
            for indices in self.features.present(texts)
        ]
        return np.exp(-np.logaddexp(0, -np.array(logits)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    fairness: float = 1.0,
    penalty: float = 1.0,
    max_terms: int = 20_000,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a classifier for the 0/1 ``label_col`` on at most ``max_examples`` labelled documents.

    ``fairness`` is the total weight of the counterfactual pairs relative to that of the examples.
    ``penalty`` is the elastic net strength, in units of examples. The model uses the ``max_terms``
    most discriminative terms. With only one class or no labels, it always predicts the smoothed
    base rate.
    """
    examples = materialize(sample_labelled_texts(docs, labels, label_col, max_examples))
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_toxic in (0, num_examples):
        empty_features = TermFeatures(np.zeros(0, np.int64), np.zeros(0))
        return ToxicityModel(
            empty_features,
            np.zeros(0),
            np.log((num_toxic + 1) / (num_examples - num_toxic + 1)),
        )

    features = _select_terms(examples, num_toxic, num_examples - num_toxic, max_terms)
    train_df = examples.selectExpr(
        "text", "string(NULL) AS twin", "double(label)", "1D AS weight"
    )
    pairs = materialize(generate_counterfactual_pairs(examples, identity_groups))
    total_weight = num_examples
    if fairness and (num_pairs := pairs.count()):
        weight = lit(fairness * num_examples / (2 * num_pairs))
        train_df = train_df.union(
            pairs.select("sentence", "twin", explode(lit([0.0, 1.0])), weight)
        )
        total_weight += fairness * num_examples

    schema = train_df.select("label", "weight").schema.add("features", VectorUDT())
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        elasticNetParam=0.5,
        # Without counterfactuals the intercept feature is constant, so the solver would ignore it.
        fitIntercept=total_weight == num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-5,
    ).fit(
        materialize(
            map_blocks(train_df, partial(_build_training_vectors, features), schema)
        )
    )
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The toxicity model did not converge in {_MAX_ITERATIONS} iterations."
        )
    weights = lr_model.coefficients.toArray() * np.append(features.values, _INTERCEPT)
    return ToxicityModel(features, weights[:-1], weights[-1] + lr_model.intercept)


def generate_counterfactual_pairs(
    texts: DataFrame, identity_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each distinct lowercased ``sentence`` containing an identity term with its counterfactuals.

    Each counterfactual (``twin``) replaces all whole-word occurrences of one term with another
    term from any group it belongs to.
    """
    groups = [{term.lower() for term in group} for group in identity_groups]
    substitutes = {
        term: sorted(
            {other for group in groups if term in group for other in group} - {term}
        )
        for term in sorted(set().union(*groups))
    }
    word_start = r"(?<![\p{L}\p{N}])"
    word_end = r"(?![\p{L}\p{N}])"
    identity_pattern = word_start + _build_terms_pattern(substitutes) + word_end
    substitute_map = from_json(
        lit(json.dumps(substitutes)), "MAP<STRING, ARRAY<STRING>>"
    )
    term_pattern = concat(lit(word_start + r"\Q"), "term", lit(r"\E" + word_end))
    terms = array_distinct(regexp_extract_all("sentence", lit(identity_pattern), 0))
    return (
        texts.select(explode(split(lower("text"), _SENTENCE_BREAK)).alias("sentence"))
        .where(col("sentence").rlike(identity_pattern))
        .distinct()
        .withColumn("term", explode(terms))
        .withColumn("other", explode(substitute_map[col("term")]))
        .select(
            "sentence",
            regexp_replace("sentence", term_pattern, col("other")).alias("twin"),
        )
    )


def _build_terms_pattern(terms: Iterable[str]) -> str:
    """Build a regex matching any of ``terms``, grouped by first letter to reduce backtracking."""
    branches = [
        f"{re.escape(initial)}(?:{'|'.join(re.escape(term[1:]) for term in group)})"
        for initial, group in groupby(sorted(terms), lambda term: term[0])
    ]
    return f"(?:{'|'.join(branches) or '(?!)'})"


def _select_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> TermFeatures:
    """Select the top terms by chi-square, using absolute log-count ratios as feature values.

    This scaling reduces the regularization of discriminative terms (Wang and Manning, 2012).
    """
    counts = map_blocks(
        examples, _count_document_frequencies, "term BIGINT, n BIGINT, n_toxic BIGINT"
    )
    counts = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    doc_freq = col("n")
    toxic_freq = col("n_toxic")
    num_examples = num_toxic + num_clean
    chi_square = (toxic_freq - doc_freq * num_toxic / num_examples) ** 2 / (
        doc_freq * (num_examples - doc_freq + 1)
    )
    log_ratio = log(
        (toxic_freq / num_toxic + 2 / num_examples)
        / ((doc_freq - toxic_freq) / num_clean + 2 / num_examples)
    )
    top_terms = (
        counts.where(doc_freq >= _MIN_DOCUMENT_FREQUENCY)
        .orderBy(chi_square.desc(), "term")
        .limit(max_terms)
    )
    feature_table = top_terms.select("term", F.abs(log_ratio)).toArrow()
    return TermFeatures(*(column.to_numpy() for column in feature_table.columns))


def _count_document_frequencies(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per block, both overall and among toxic texts."""
    for block in blocks:
        terms, word_ids_by_text = _extract_terms(block["text"])
        encoded = pa.array(terms.ravel()).dictionary_encode()
        counts = np.zeros((2, len(encoded.dictionary)), np.int64)
        indices_by_text = _iter_feature_indices(
            encoded.indices.to_numpy().reshape(terms.shape), word_ids_by_text
        )
        for indices, label in zip(indices_by_text, block["label"].to_pylist()):
            counts[int(label == 1), indices] += 1
        yield pa.record_batch(
            {"term": encoded.dictionary, "n": sum(counts), "n_toxic": counts[1]}
        )


def _build_training_vectors(
    features: TermFeatures, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build sparse vectors: features plus intercept for examples, feature differences for pairs."""
    values = np.append(features.values, _INTERCEPT)
    sparse_type = 0
    for block in blocks:
        index_iterators = map(
            features.present, (block["text"], block["twin"].fill_null(""))
        )
        vectors = []
        for text_indices, counterfactual_indices, is_pair in zip(
            *index_iterators, block["twin"].is_valid().to_pylist()
        ):
            indices = (
                np.setxor1d(text_indices, counterfactual_indices)
                if is_pair
                else np.append(text_indices, len(values) - 1)
            )
            signs = np.where(np.isin(indices, counterfactual_indices), -1, 1)
            vectors.append(
                (
                    sparse_type,
                    len(values),
                    indices.astype(np.int32),
                    signs * values[indices],
                )
            )
        column = pa.array(vectors, to_arrow_type(VectorUDT()))
        yield block.select(["label", "weight"]).append_column("features", column)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a term matrix (hash and byte prefixes per distinct word) and each text's row indices."""
    cleaned_texts = [text.translate(_PUNCTUATION_AS_SPACE) for text in as_bytes(texts)]
    words = split_words(pa.array(cleaned_texts, texts.type))
    normalized_words = pc.utf8_lower(pc.utf8_trim(words.distinct, "«»‹›“”„‘’¿¡…–—"))
    word_hashes = hash_strings(normalized_words)[:, None]
    masks = np.array([256**size - 1 for size in _PREFIX_BYTES.tolist()], np.uint64)
    prefixes = as_bytes(normalized_words).astype("S8").view("<u8")[:, None] & masks
    is_long_enough = (
        pc.binary_length(normalized_words).to_numpy()[:, None] >= _PREFIX_BYTES
    )
    terms = np.hstack([word_hashes, np.where(is_long_enough, prefixes, word_hashes)])
    return terms.view(np.int64), words.by_text


def _iter_feature_indices(
    term_indices: np.ndarray, word_ids_by_text: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct, non-negative ``term_indices`` for the words in each text."""
    for word_ids in word_ids_by_text:
        indices = np.sort(term_indices.take(word_ids, axis=0), axis=None)
        yield indices[np.diff(indices, prepend=-1) > 0]
