"""Tests for the communication matrix and the shuffle based on it."""

import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import current_timestamp, desc, lit

from armslength.llm import corpus, sharding
from armslength.operators import skew
from tests.llm import corpora


def assert_exact_shards(rows, n_shards):
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_matrix_follows_hypergeometric_distribution():
    sources = np.array([3, 1, 2])
    targets = np.array([2, 4])
    rng = np.random.default_rng(0)
    samples = [
        sharding.communication_matrix(sources, targets, rng) for _ in range(3_000)
    ]
    for first_column, count in Counter(
        tuple(matrix[:, 0]) for matrix in samples
    ).items():
        probability = math.prod(map(math.comb, sources, first_column)) / math.comb(6, 2)
        assert count / len(samples) == pytest.approx(probability, abs=0.025)


def test_matrix_has_exact_marginals_for_any_row_count():
    sources = np.array([4 * 10**11, 0, 7, 10**11])
    targets = np.array([10**11] * 5 + [7])
    matrix = sharding.communication_matrix(sources, targets, np.random.default_rng(0))
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == sources).all() and (
        matrix.sum(axis=0) == targets
    ).all()


def test_shuffle_is_uniform_and_depends_only_on_seed_and_rows(spark):
    rows = sorted(sharding.assign_shards(spark.range(0, 20_003, 1, 2), 7).collect())
    assert [row.id for row in rows] == list(range(20_003))
    assert_exact_shards(rows, 7)
    ids, shards, slots = np.array(rows).T
    counts = np.histogramdd(np.column_stack([ids, shards, slots]), [5, 7, 5])[0]
    # Two-sided chi-square test with 136 degrees of freedom: rejects over- and underdispersion.
    assert 85 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 195

    reordered = spark.range(20_003).orderBy(desc("id")).repartition(3)
    assert sorted(sharding.assign_shards(reordered, 7).collect()) == rows
    assert (
        len(set(sharding.assign_shards(reordered, 7, seed=1).collect()) & set(rows))
        < 10
    )


@pytest.mark.parametrize("shards", [1, 3, 500])
def test_preserves_edge_case_rows_and_extra_columns(spark, shards):
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.EDGE_CASE_TEXTS)
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", lit(None)))
    rows = sharding.assign_shards(
        docs.withColumn("Shard", lit("old")), shards
    ).collect()
    assert_exact_shards(rows, shards)
    assert Counter(repr(row[:-2]) for row in rows) == Counter(
        repr(r[:]) for r in docs.collect()
    )


@pytest.mark.parametrize("rows_per_task", [100_000, 50])
def test_heavily_duplicated_rows_do_not_cause_skew(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", rows_per_task)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_task)
    matrix_spy = Mock(wraps=sharding.communication_matrix)
    monkeypatch.setattr(sharding, "communication_matrix", matrix_spy)
    df = spark.range(0, 3_000, 1, 2).selectExpr(
        "if(id < 1000, -1, id) AS id", "map(1, 2) AS tags"
    )
    rows = sharding.assign_shards(df, 4).collect()
    assert_exact_shards(rows, 4)
    dup_counts = Counter(row.shard for row in rows if row.id == -1)
    assert dup_counts.total() == 1_000 and all(
        200 < n < 300 for n in dup_counts.values()
    )
    block_sizes = matrix_spy.call_args.args[0]
    assert block_sizes.max() < 3 * block_sizes.mean()


def test_spark_hash_collisions_are_not_treated_as_duplicates(spark):
    values = [
        ([[1], [2]], 0.0),
        ([[1, 2]], 0.0),
        ([[1, None, 2]], 0.0),
        ([[1, 2]], -0.0),
    ]
    df = corpora.table(
        spark, values * 2, nested=pa.list_(pa.list_(pa.int64())), zero=pa.float64()
    )
    rows = sharding.assign_shards(df, 3).collect()
    assert_exact_shards(rows, 3)
    assert Counter(repr(row[:2]) for row in rows) == Counter(map(repr, values * 2))


@pytest.mark.parametrize("repeated", [False, True])
def test_texts_are_shuffled_once_and_not_partitioned_by_block(
    spark, planted_dir, repeated
):
    docs = corpus.read(spark, planted_dir, "documents")
    sharded = sharding.assign_shards(docs.union(docs) if repeated else docs, 4)
    stack = [sharded._jdf.queryExecution().executedPlan().initialPlan()]
    partitionings = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and "text" in node.schema().catalogString():
            partitionings.append(node.outputPartitioning().toString())
    assert len(partitionings) == 1 and partitionings[0].startswith(
        "hashpartitioning(content"
    )


def test_raises_if_input_changes_between_scans(spark):
    sharded = sharding.assign_shards(
        spark.range(5).withColumn("at", current_timestamp()), 2
    )
    with pytest.raises(SparkRuntimeException, match="changed while"):
        sharded.collect()


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(spark.range(0, 90, 1, 2), 3), f"{tmp_path}/out"
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        sharding.assign_shards(spark.range(1), 0)
