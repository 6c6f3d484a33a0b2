"""Quality filters that reject texts whose tokenizer fertility is an outlier for their language.

Each text is tokenized with public vocabularies to compute characters per token, tokens per word,
byte fallback rate and token entropy. Typical values vary widely between languages, so the accepted
ranges (bands) are derived from per-language quartiles, which are robust to a minority of bad texts.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    percentile,
    struct,
    transform,
    when,
)

from armslength.llm.batches import apply_text_udf, share
from armslength.llm.rows import pack_rows, unpack_rows, with_struct_fields
from armslength.llm.vocabularies import Tokenizer, Vocabulary
from armslength.llm.words import (
    TokenizedTexts,
    as_bytes,
    line_counts,
    count_repeated_trigram_words,
    split_words,
)
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class BandConfig(NamedTuple):
    """A band's minimum ``margin`` beyond the quartiles, and default bounds if none are fitted."""

    margin: float
    low: float
    high: float


BAND_CONFIGS = {
    "chars_per_token": BandConfig(margin=0.3, low=0.4, high=12.0),
    "tokens_per_word": BandConfig(margin=0.75, low=0.0, high=math.inf),
    "fallback_share": BandConfig(margin=0.05, low=0.0, high=0.7),
    "entropy_bits": BandConfig(margin=1.5, low=3.0, high=math.inf),
    # Unlike Shannon entropy, collision (order-2 Renyi) entropy does not grow with text length.
    "collision_bits": BandConfig(margin=1.0, low=2.0, high=math.inf),
}

_SYMBOLS = b"#*$%&|<>"
_NO_SCRIPT = "NONE"
_BAND_DIGITS = 3

# BPE merging is quadratic in word length, so longer words are tokenized in chunks of this size.
_RUN_CHARACTERS = 200

_PROFILE_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, script STRING, "
    "fertility ARRAY<STRUCT<vocabulary: STRING, measure: STRING, value: DOUBLE>>"
)


def profile_texts(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add each text's counts, dominant ``script``, ``fertility`` metrics and ``base_failed`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated trigrams). ``base_failed`` marks texts too short or too repetitive to evaluate
    further. A text without words fails, and all its counts and metrics are 0.
    """
    broadcast_vocabs = share(docs.sparkSession, vocabularies)
    tokenizers: dict[str, Tokenizer] = {}

    def profile_block(texts: pa.Array) -> Iterator[tuple]:
        if not tokenizers:
            tokenizers.update(
                {vocab.name: vocab.tokenizer() for vocab in broadcast_vocabs.value}
            )
        return _compute_profiles(tokenizers, texts)

    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(
        docs, apply_text_udf(profile_block, _PROFILE_SCHEMA)
    ).withColumn("base_failed", expr(failed_expr))


def fit_bands(
    profiles: DataFrame, *, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Fit the accepted ``bands`` for each ``scope``: a script and language pair, or a whole script.

    A band extends ``iqr_multiplier`` interquartile ranges beyond the quartiles of the texts that
    pass the base rules. Metrics are rounded to three decimals and pre-aggregated, so no task holds
    all rows for a language. Scopes with fewer than ``min_documents`` passing texts get no bands.
    ``profiles`` must have a ``lang`` column.
    """
    scopes = array_distinct(array(_scope_key(col("lang")), _scope_key(lit(None))))
    valid_profiles = profiles.filter("NOT base_failed")
    metrics = valid_profiles.select(explode(scopes).alias("scope"), "fertility")
    group_cols = ["scope", "vocabulary", "measure"]
    quartiles = (
        metrics.select("scope", inline("fertility"))
        .groupBy(*group_cols, F.round("value", _BAND_DIGITS).alias("value"))
        .agg(count("*").alias("n"))
        .groupBy(*group_cols)
        .agg(
            percentile("value", [0.25, 0.75], col("n")).alias("q"),
            F.sum("n").alias("n"),
        )
        .filter(col("n") >= min_documents)
    )
    q1, q3 = col("q")[0], col("q")[1]
    margin = greatest(
        iqr_multiplier * (q3 - q1), _get_band_setting(col("measure"), "margin")
    )
    band = struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    entry = struct(concat_ws(" ", "vocabulary", "measure"), band)
    return materialize(
        quartiles.groupBy("scope").agg(
            map_from_entries(collect_list(entry)).alias("bands")
        )
    )


def apply_bands(profiles: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``out_of_band`` metric names, and ``kept``, true if there are none and base rules pass.

    Each text is checked against the bands for its language and script. If ``lang`` is null or has
    no bands, this falls back to the script's bands, then to the wide defaults in ``BAND_CONFIGS``.
    Bounds are inclusive.
    """
    annotated = pack_rows(
        profiles,
        language=_scope_key(col("lang")),
        script=_scope_key(lit(None)),
        fertility=col("fertility"),
        base_failed=col("base_failed"),
    )
    num_scopes = bands.count()
    for scope in ("language", "script"):
        annotated = join_lookup(
            annotated, bands.toDF(scope, f"{scope}_bands"), [scope], "left", num_scopes
        )

    def get_violation(metric: Column) -> Column:
        name = concat_ws(" ", metric.vocabulary, metric.measure)
        band = coalesce("language_bands", "script_bands")[name]
        bounds = [
            coalesce(band[bound], _get_band_setting(metric.measure, bound))
            for bound in ("low", "high")
        ]
        return when(~metric.value.between(*bounds), name)

    annotated = annotated.withColumn(
        "out_of_band", array_compact(transform("fertility", get_violation))
    )
    annotated = annotated.withColumn(
        "kept", expr("NOT base_failed AND size(out_of_band) = 0")
    )
    return unpack_rows(annotated, "kept", "out_of_band")


def _scope_key(language: Column) -> Column:
    return concat_ws("/", "script", language.cast("string"))


def _get_band_setting(measure: Column, field: str) -> Column:
    return coalesce(
        *[
            when(measure == name, getattr(config, field))
            for name, config in BAND_CONFIGS.items()
        ]
    )


def _compute_profiles(
    tokenizers: dict[str, Tokenizer], texts: pa.Array
) -> Iterator[tuple]:
    words = split_words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    script_names, script_ids = _detect_scripts(words.distinct)
    tokenized = [_tokenize_texts(tokenizer, words) for tokenizer in tokenizers.values()]
    for text, word_ids, *tokens_by_vocab in zip(
        as_bytes(texts), words.by_text, *tokenized
    ):
        num_chars = int(lengths[word_ids].sum())
        num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
        chars_by_script = np.bincount(
            script_ids[word_ids], lengths[word_ids], minlength=1
        )
        chars_by_script[0] = 0
        metrics = [
            (name, *metric)
            for (name, tokenizer), tokens in zip(tokenizers.items(), tokens_by_vocab)
            for metric in zip(
                BAND_CONFIGS,
                _compute_fertility_metrics(
                    tokens, tokenizer.fallback, len(word_ids), num_chars
                ),
            )
        ]
        counts = (
            len(word_ids),
            num_chars,
            num_symbols,
            line_counts(text)[1],
            count_repeated_trigram_words(word_ids),
        )
        yield *counts, script_names[chars_by_script.argmax()], metrics


def _compute_fertility_metrics(
    tokens: np.ndarray, fallback: np.ndarray, num_words: int, num_chars: int
) -> list[float]:
    if not (num_tokens := len(tokens)):
        return [0.0] * len(BAND_CONFIGS)
    distinct_tokens, counts = np.unique(tokens, return_counts=True)
    entropy = np.log2(num_tokens) - counts @ np.log2(counts) / num_tokens
    collision_entropy = np.log2(
        (num_tokens * (num_tokens - 1) + 1) / (counts @ (counts - 1) + 1)
    )
    return [
        num_chars / num_tokens,
        num_tokens / num_words,
        counts @ fallback[distinct_tokens] / num_tokens,
        entropy,
        collision_entropy,
    ]


def _tokenize_texts(
    tokenizer: Tokenizer, words: TokenizedTexts
) -> Iterator[np.ndarray]:
    """Yield the token IDs for each text, tokenizing each distinct word only once."""
    distinct_words = words.distinct.to_numpy(zero_copy_only=False)
    encoded = tokenizer.encode([word[:_RUN_CHARACTERS] for word in distinct_words])
    for word_id in np.flatnonzero(
        pc.utf8_length(words.distinct).to_numpy() > _RUN_CHARACTERS
    ):
        starts = range(_RUN_CHARACTERS, len(distinct_words[word_id]), _RUN_CHARACTERS)
        chunk_tokens = tokenizer.encode(
            [
                distinct_words[word_id][start : start + _RUN_CHARACTERS]
                for start in starts
            ]
        )
        encoded[word_id].extend(chain.from_iterable(chunk_tokens))
    token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    tokens = np.fromiter(chain.from_iterable(encoded), np.int32)
    ends = np.cumsum(token_counts)
    del distinct_words, encoded
    for word_ids in words.by_text:
        offsets = np.repeat(
            ends[word_ids] - np.cumsum(token_counts[word_ids]), token_counts[word_ids]
        )
        yield tokens[offsets + np.arange(len(offsets))]


def _detect_scripts(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return script names and the script index of each word's first letter (0 if it has none)."""
    first_letters = pc.struct_field(
        pc.extract_regex(words, r"(?P<letter>\pL)"), "letter"
    )
    letters = first_letters.fill_null("").dictionary_encode()
    scripts = [
        unicodedata.name(letter, _NO_SCRIPT).split()[0] if letter else _NO_SCRIPT
        for letter in letters.dictionary.to_pylist()
    ]
    names = [_NO_SCRIPT, *sorted(set(scripts) - {_NO_SCRIPT})]
    return (
        names,
        np.array([names.index(script) for script in scripts], int)[
            letters.indices.to_numpy()
        ],
    )
