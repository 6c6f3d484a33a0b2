"""Tests for benchmark n-gram matching, checked against a brute-force search."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from armslength.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpora

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = st.lists(
    st.sampled_from(["a ", "A, ", "b_", "é-", "É ", "ab\n"]), max_size=16
).map("".join)


def words_of(text):
    return [word.encode().lower() for word in WORD.findall(text)]


def make_numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def make_benchmark(spark, rows):
    return corpora.table(spark, rows, **corpora.SCHEMAS["benchmark"])


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4), TEXTS, TEXTS, st.integers(1, 7))
def test_matcher_agrees_with_brute_force(items, prefix, suffix, ngram_size):
    text = prefix + "".join(items[:1])[3:] + suffix
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        ]
        for word_start in (
            i for i in range(len(words)) if words[i : i + width] in ngrams
        ):
            matched_positions.update(range(word_start, word_start + width))
            matched_ids.add(str(item_id))

    matcher = WindowMatcher(
        [(str(i), item) for i, item in enumerate(items)], ngram_size
    )
    ((n_words, spans, item_ids),) = matcher.scan([text.encode()])
    assert (n_words, item_ids) == (len(words), sorted(matched_ids))
    assert [
        i for word_start, word_end, _, _ in spans for i in range(word_start, word_end)
    ] == sorted(matched_positions)
    word_matches = list(WORD.finditer(text))
    assert all(
        (char_start, char_end)
        == (word_matches[word_start].start(), word_matches[word_end - 1].end())
        for word_start, word_end, char_start, char_end in spans
    )


def test_distinguishes_words_sharing_an_automaton_symbol():
    matcher = WindowMatcher(
        [("long", make_numbered_words(0, 300)), ("short", "w0")], 13
    )
    words = make_numbered_words(14, 13).split()
    substitutions = [
        (pos, f"w{word_id}") for pos in range(13) for word_id in range(1, 300)
    ]
    texts = [
        " ".join([*words[:pos], word, *words[pos + 1 :]]).encode()
        for pos, word in substitutions
    ]
    matched_ids = [item_ids for _, _, item_ids in matcher.scan(texts)]
    assert matched_ids == [
        ["long"] if word == words[pos] else [] for pos, word in substitutions
    ]


def test_shared_ngram_reports_all_item_ids():
    matcher = WindowMatcher(
        [(f"{i:04}", f"{make_numbered_words(0, 13)} q{i}") for i in range(3_000)], 13
    )
    ((n_words, spans, item_ids),) = matcher.scan(
        [f"{make_numbered_words(0, 13)} ".encode() * 5_000]
    )
    assert item_ids == [f"{i:04}" for i in range(3_000)]
    assert [span[:2] for span in spans] == [(0, n_words)]


def test_multi_megabyte_benchmark_is_matched_without_a_join(spark):
    items = [(i, make_numbered_words(100 * i, 100)) for i in range(5_000)]
    docs = corpora.make_documents(
        spark, [make_numbered_words(499_987, 13), make_numbered_words(88, 24)]
    )
    result_df = find_contamination(docs, make_benchmark(spark, items))
    assert "Join" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert [row.item_ids for row in sorted(result_df.collect())] == [["4999"], []]


def test_contamination_rule_edge_cases(spark):
    benchmark = make_benchmark(
        spark,
        [
            (10, make_numbered_words(0, 20)),
            (9, "Où est"),
            (9, "où EST"),
            (8, "..."),
            (None, "no id"),
        ],
    )
    expected_by_text = {
        make_numbered_words(3, 13) + " x" * 247: (13, ["10"], True),
        make_numbered_words(3, 13) + " x" * 248: (13, ["10"], False),
        make_numbered_words(3, 12): (0, [], False),
        f"😀 {make_numbered_words(0, 20).upper()}; où,est": (22, ["10", "9"], True),
        "OÙ est noù est": (0, [], False),
        "no id": (2, [], True),
        None: (0, [], False),
    }
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, expected_by_text)
    )
    rows = find_contamination(docs, benchmark).collect()
    assert {
        row.text: (row.n_hit, row.item_ids, row.contaminated) for row in rows
    } == expected_by_text
    assert {(row.scan, row.digest) for row in rows} == {("my scan", "my digest")}
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4, 6]


def test_question_and_answer_columns_are_matched_separately(spark):
    benchmark = spark.sql(
        "SELECT 1 AS item_id, 'Who wrote it?' question, 'Nobody knows' answer"
    )
    docs = corpora.make_documents(
        spark, ["Très bien: NOBODY, knows!", "wrote it nobody"]
    )
    matched, unmatched = sorted(
        find_contamination(docs, benchmark, ["question", "answer"]).collect()
    )
    assert [matched.text[span.start : span.end] for span in matched.spans] == [
        "NOBODY, knows"
    ]
    assert unmatched.spans == []


def test_chunked_benchmark_matches_single_automaton_result(spark, at_any_size):
    rng = random.Random(0)
    benchmark = make_benchmark(
        spark, [(i, make_numbered_words(9 * i, rng.randint(5, 30))) for i in range(12)]
    )
    starts = [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(20)]
    texts = [
        f"{make_numbered_words(first, 40)} x {make_numbered_words(second, 20)}"
        for first, second in starts
    ]
    docs = corpora.make_documents(spark, [*texts, *texts[:1] * 15, None, "clean"])
    expected_df = find_contamination(docs, benchmark)
    chunked_df = find_contamination(docs, benchmark, automaton_bytes=300)
    assert sorted(chunked_df.collect()) == sorted(expected_df.collect())
