"""Tests for the built-in queries: output schemas, SQL parity and accuracy on held-out documents."""

import zlib
from collections import Counter

import duckdb
import pytest

from armslength.llm import corpus, queries, queries_sql
from armslength.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm import corpora

PREDICTIONS = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.quality_scores: PREDICTIONS,
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.fertility_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.mixing_rates: "doc_id bigint, source string, n_tokens bigint, rate double, copies int",
    queries.lattice_likelihoods: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.surrogate_texts: "doc_id bigint, text string, n_mentions int",
    queries.toxicity_scores: PREDICTIONS,
    queries.warc_round_trip: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint"
    ),
    queries.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    queries.shard_slots: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
}
REFERENCE_SQL = {
    queries.fertility_verdicts: queries_sql.BASE_QUALITY_RULES_SQL,
    queries.lattice_likelihoods: queries_sql.WORD_LIKELIHOODS_SQL,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_HITS_SQL,
}


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in corpora.SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, empty_corpus_dir, query
):
    result = query(spark, empty_corpus_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result.collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert_same_rows(query(spark, data_dir).select(*expected.schema.names), expected)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(spark, sample_dir, query, label):
    labels = corpus.read(spark, sample_dir, "labels")
    rows = query(spark, sample_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == corpus.read(spark, sample_dir, "documents").count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row[label] is not None]
    assert (
        sum(row.predicted == row[label] for row in eval_rows)
        >= 0.96 * len(eval_rows)
        > 0
    )


def test_training_labels_exclude_held_out_documents(spark, planted_dir):
    train_ids = {
        row.doc_id for row in corpus.load_training_labels(spark, planted_dir).collect()
    }
    labelled_ids = [doc_id for doc_id, *_ in corpora.make_synthetic_corpus()["labels"]]
    assert train_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(b"%d" % doc_id) % 5
    }


def test_shard_records_have_expected_size_and_checksum(spark, planted_dir):
    encoded_texts = {
        i: (text or "").encode()
        for i, text, *_ in corpora.make_synthetic_corpus()["documents"]
    }
    rows = queries.shard_slots(spark, planted_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows")
        for doc_id, data in encoded_texts.items()
    ]
    assert {row.shard for row in rows} == set(range(40))


def test_shard_records_are_read_from_shards_with_full_documents(spark, tmp_path):
    # The texts are synthetic.
    texts = [*corpora.EDGE_CASE_TEXTS, *map(corpora.prose, range(80))]
    docs = [(i, text, "en", f"src{i % 3}") for i, text in enumerate(texts)]
    docs += [docs[9], (99, *docs[9][1:]), (None, None, None, None)]
    result = queries.shard_slots(spark, corpora.write_corpus(tmp_path, documents=docs))

    files = result.inputFiles()
    assert files and all("/shard=" in file for file in files)
    stored = spark.read.parquet(files[0].rpartition("/shard=")[0]).collect()
    assert Counter(
        (row.doc_id, row.text, row.lang, row.source) for row in stored
    ) == Counter(docs)
    assert sorted(row.slot * 40 + row.shard for row in stored) == list(range(len(docs)))
    encoded_texts = [(row.text or "").encode() for row in stored]
    assert Counter(map(tuple, result.collect())) == Counter(
        (
            row.doc_id,
            len(data) + 16,
            zlib.crc32(data),
            "rows",
            row.shard,
            row.slot,
            None,
        )
        for row, data in zip(stored, encoded_texts)
    )


@pytest.mark.parametrize("query", [queries.surrogate_texts, queries.shard_slots])
def test_physical_plan_has_no_python_operators(spark, planted_dir, monkeypatch, query):
    plans = []
    write_parquet = type(spark.range(0).write).parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, *args)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", capture_plan_and_write)
    plans.append(
        query(spark, planted_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not [
        word for word in ("Python", "Arrow", "Pandas", "RDD") if word in "".join(plans)
    ]
