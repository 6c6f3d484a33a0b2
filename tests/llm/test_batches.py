"""Tests for the helpers shared by the operators."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from armslength.llm import batches
from armslength.llm.examples import sample_labelled_texts
from armslength.llm.rows import with_struct_fields
from armslength.llm.words import count_repeated_trigram_words, split_words
from tests.llm import corpora


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\v\f\r\x00\x1c\x85 "), min_size=1, max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    vocabulary = words.distinct.to_pylist()
    assert [[vocabulary[i] for i in ids] for ids in words.by_text] == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@given(st.lists(st.sampled_from([0, 1, 2, 2**30]), max_size=30))
def test_repeated_trigram_word_count_matches_brute_force(ids):
    trigrams = list(zip(ids, ids[1:], ids[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    assert count_repeated_trigram_words(np.array(ids, np.int64)) == len(covered)


def test_block_slices_cover_each_text_exactly_once():
    texts = pa.array(["a" * size for size in (0, 3, 50, 0, 4, 4, 4, 9)])
    blocks = [
        texts[row_slice].to_pylist()
        for row_slice in batches.iter_block_slices(texts, 10)
    ]
    assert len(blocks) > 2 and sum(blocks, []) == texts.to_pylist()


def test_tree_aggregation_sums_all_batches(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)

    def count_and_sum(batch):
        return np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    assert batches.sum_batches(
        spark.range(0, 100, 1, 5), count_and_sum, (2,)
    ).tolist() == [100, 4950]


def test_filter_on_udf_output_does_not_reevaluate_udf(spark):
    udf_column = batches.apply_text_udf(
        lambda texts: [(1, 2)] * len(texts), "one INT, two INT"
    )
    filtered_df = with_struct_fields(
        corpora.make_documents(spark, ["a"]), udf_column
    ).filter("one < two")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_struct_fields_replace_existing_columns_case_insensitively(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS SCORE, 3 AS row")
    (row,) = with_struct_fields(
        df, expr("named_struct('score', row + 1, 'more', 5)")
    ).collect()
    assert row.asDict() == {"a.b": 1, "score": 4, "row": 3, "more": 5}


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        invalid_df.select(batches.apply_text_udf(pa.Array.to_pylist, "STRING")).first()[
            0
        ]
        == "a�b"
    )


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = corpora.make_documents(spark, [None, *map(str, range(1, 50))])
    rows = [(0, 0), (0, 1), (1, None), (None, 1), (99, 1), (2, 0)]
    labels = corpora.table(spark, rows, doc_id=pa.int64(), good=pa.int32())
    assert sorted(sample_labelled_texts(docs, labels, "good", 9).collect()) == [
        ("", 1),
        ("2", 0),
    ]
    assert (
        sample_labelled_texts(docs, docs.withColumn("good", lit(1)), "good", 7).count()
        == 7
    )
