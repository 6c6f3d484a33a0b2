"""Tests for the corpus pipeline stages, using documents with known expected outcomes."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from armslength.llm import corpus
from armslength.sources.storage import materialize
from tests.llm import corpora


@pytest.fixture(scope="module")
def after(spark, planted_dir):
    """Return each stage's output rows for an input with duplicates, a null ID and extra columns."""
    docs = corpus.read(spark, planted_dir, "documents")
    null_id_df = docs.filter("doc_id = 9").withColumns(
        {"doc_id": lit(None).cast("long"), "text": lit(corpora.prose("nameless"))}
    )
    docs = corpora.with_conflicting_columns(
        docs.union(docs.filter("doc_id = 10")).union(null_id_df)
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, planted_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def count_by_category(rows):
    """Count rows per document category, excluding edge cases and null IDs."""
    return Counter(
        row.doc_id // 100 for row in rows if row.doc_id is not None and row.doc_id < 700
    )


def test_each_filter_removes_only_its_target_documents(after):
    assert count_by_category(after["input"]) - count_by_category(
        after["quality_classifier"]
    ) == {2: 60}
    assert count_by_category(after["quality_classifier"]) - count_by_category(
        after["simhash_near_dedup"]
    ) == {
        0: 1,
        3: 20,
        4: 2,
    }
    assert count_by_category(after["simhash_near_dedup"]) - count_by_category(
        after["benchmark_decontamination"]
    ) == {5: 6}
    assert None in {row.doc_id for row in after["benchmark_decontamination"]}


def test_mixing_downsamples_largest_language_without_duplicates(after):
    input_rows = after["benchmark_decontamination"]
    mixed_rows = after["source_mixing"]
    input_counts, mixed_counts = (
        Counter(row.lang for row in rows) for rows in (input_rows, mixed_rows)
    )
    assert (
        mixed_counts["en"] < 0.5 * input_counts["en"]
        and mixed_counts["de"] > 0.9 * input_counts["de"]
    )
    assert len({row.doc_id for row in mixed_rows}) == len(mixed_rows)


def test_rows_pass_through_unchanged(after):
    *filtered, sharded = after.values()
    for input_rows, output_rows in zip(filtered, filtered[1:]):
        assert output_rows[0].__fields__ == input_rows[0].__fields__
        assert not Counter(map(repr, output_rows)) - Counter(map(repr, input_rows))
    assert sharded[0].__fields__ == [*filtered[-1][0].__fields__, "shard", "slot"]
    assert Counter(repr(row[:-2]) for row in sharded) == Counter(
        repr(r[:]) for r in filtered[-1]
    )


def test_empty_corpus_produces_no_shards(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert result_df.columns == [*corpora.SCHEMAS["documents"], "shard", "slot"]
    assert result_df.isEmpty()


def test_cli_writes_balanced_shards(spark, planted_dir, tmp_path):
    corpus_pipeline.main([planted_dir, str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert set(count_by_category(rows)) == {0, 1, 6}
