"""Tests for tokenizer fertility metrics and the acceptance bands used to filter on them."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from armslength.llm import corpus, fertility
from armslength.llm.vocabularies import load_vocabulary
from armslength.sources.storage import materialize
from tests.llm import corpora

RUSSIAN = "мы шли домой через старый парк и долго говорили о книгах городе погоде работе".split()


def make_random_text(words, seed, count=90):
    return " ".join(random.Random(seed).choices(words, k=count))


@pytest.fixture(scope="module")
def vocabularies():
    return [load_vocabulary(name) for name in corpus.FERTILITY_VOCABULARIES]


def test_metrics_match_reference_tokenizer(spark, vocabularies):
    texts = [
        "The quick brown fox, the quick dog",
        "naïve ꙮ 𓀀𓀁 words",
        None,
        "123 " + "ab" * 500,
    ]
    rows = sorted(
        fertility.profile_texts(
            corpora.make_documents(spark, texts), vocabularies
        ).collect()
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    for text, row in zip(texts[:2], rows):
        tokens, words = tokenizer.encode(text), text.split()
        token_probs = [count / len(tokens) for count in Counter(tokens).values()]
        assert [metric.value for metric in row.fertility[:4]] == pytest.approx(
            [
                len("".join(words)) / len(tokens),
                len(tokens) / len(words),
                sum(map(tokenizer.is_byte, tokens)) / len(tokens),
                -sum(p * math.log2(p) for p in token_probs),
            ]
        )
    fallback_rates = [
        [m.value for m in row.fertility if m.measure == "fallback_share"]
        for row in rows
    ]
    assert fallback_rates[0] == [0, 0] and min(fallback_rates[1]) > 0.5
    assert {metric.value for metric in rows[2].fertility} == {0} and rows[2].base_failed
    assert rows[3].word_chars == 1_003 and rows[3].fertility[1].value >= 250
    assert [row.script for row in rows] == ["LATIN", "LATIN", "NONE", "LATIN"]


def test_applies_bands_by_language_or_script(spark, vocabularies, at_any_size):
    baseline = [
        (corpora.prose(i, 80 + i, lang), lang)
        for i in range(40)
        for lang in ("en", "es")
    ]
    # Synthetic texts, deliberately corrupted for this test.
    glyphs = [chr(0x13000 + i) * 3 for i in range(90)]
    mojibake = (
        corpora.prose("m", 150, "es")
        .encode()
        .decode("latin-1")
        .encode()
        .decode("latin-1")
    )
    cases = {
        "no language": (corpora.prose("x"), None, True),
        "rare language": (corpora.prose("y"), "xx", True),
        "rare script": (make_random_text(RUSSIAN, 1), "ru", True),
        "very long": (corpora.prose("z", 20_000), "en", True),
        "menu": (" | ".join(corpora.prose("w").split()), "en", False),
        "mojibake": (mojibake, "es", False),
        "no vocabulary": (make_random_text(glyphs, 2), "en", False),
        "short": (corpora.prose("v", 49), "en", False),
        "null": (None, None, False),
    }
    rows = [("usual", *doc) for doc in baseline] + [
        (name, *case[:2]) for name, case in cases.items()
    ]
    docs = corpora.table(
        spark, rows, case=pa.string(), text=pa.string(), lang=pa.string()
    )
    docs = corpora.with_conflicting_columns(docs)
    profiles = materialize(fertility.profile_texts(docs, vocabularies))
    bands = fertility.fit_bands(profiles)
    results = fertility.apply_bands(profiles, bands).collect()

    assert {row.scope for row in bands.collect()} == {"LATIN", "LATIN/en", "LATIN/es"}
    assert len(results) == len(rows) and {row.language for row in results} == {
        "my language"
    }
    keep_flags = {(row.case, row.kept) for row in results}
    assert keep_flags == {
        ("usual", True),
        *[(name, case[2]) for name, case in cases.items()],
    }


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("words.txt")
