"""Tests for loan file I/O, versioned folders, the warehouse and keyed tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from armslength.plans import inputs
from armslength.sources import keyed_table, storage
from armslength.sources.keyed_table import KeyedTable
from armslength.sources.loan_files import read_loan_files, write_loan_files
from armslength.sources.replay import replay_table
from armslength.sources.tables import LONG, read_table, build_schema
from armslength.sources.warehouse import Relation, Warehouse
from tests.comparing import assert_same_rows

TABLE = Relation("raw", "things")


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    # Synthetic files with the defects found in source deliveries.
    csv_text = '﻿id,note,dti\r\n1,"x, ""y""", 2 \r\n\r\n   \r\n"",z\\,NaN,surplus\r\nTotal: 5\r\n'
    (tmp_path / "first 1+1.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    (tmp_path / "second.csv").write_text('"dti","id"\n"3\\","""4"""\n"dti","id"\n')
    (tmp_path / "third.csv").write_text("id,DTI\n5,6\n")
    result = read_loan_files(spark, str(tmp_path), ["id", "dti"])
    assert sorted(result.loans.collect(), key=str) == [
        ("first 1+1.csv.gz", "1", " 2 "),
        ("first 1+1.csv.gz", "Total: 5", None),
        ("first 1+1.csv.gz", None, "NaN"),
        ("second.csv", '"4"', "3\\"),
        ("second.csv", "id", "dti"),
    ]
    assert result.rejected_files.collect() == [("third.csv", ["dti"])]


def test_preserves_line_breaks_in_quoted_fields(spark, tmp_path):
    # Synthetic files: one mixes CRLF and LF line endings, the other uses only CR.
    csv_text = 'id,note,dti\r\n1,"two\nlines",3\r\n2,"a\r\n\r\n""b"",\n",\r\n3,,"4"\r\n4,x,5\n5,y,6\n'
    (tmp_path / "notes [1].csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    (tmp_path / "old.csv").write_bytes(b"id,note,dti\r6,z,7\r")
    result = read_loan_files(spark, str(tmp_path), ["id", "note", "dti"])
    assert sorted(row[1:] for row in result.loans.collect()) == [
        ("1", "two\nlines", "3"),
        ("2", 'a\r\n\r\n"b",\n', None),
        ("3", None, "4"),
        ("4", "x", "5"),
        ("5", "y", "6"),
    ]
    assert [row.file_name for row in result.rejected_files.collect()] == ["old.csv"]


def test_strips_carriage_return_only_at_end_of_line(spark, tmp_path):
    # Synthetic files. narrow.csv is larger than the parser's buffer.
    lines = "".join(f'{i},"note\r",{i}.5\r\n' for i in range(60_000))
    (tmp_path / "narrow.csv").write_bytes(f"id,note,dti\r\n{lines}".encode())
    (tmp_path / "wide.csv").write_bytes(b'id,other,note,dti\r\n7,,"note\r",7.5\r\n')
    loans_df = read_loan_files(spark, str(tmp_path), ["id", "note", "dti"]).loans
    counts_df = (
        loans_df.selectExpr("note", "dti = id || '.5' AS clean")
        .groupBy("note", "clean")
        .count()
    )
    assert counts_df.collect() == [("note\r", True, 60_001)]


def test_skips_only_empty_or_all_space_lines(spark, tmp_path):
    (tmp_path / "sparse.csv").write_text('id,a,b\n  \n\n ,,\n ,\n" "\n,,\n   ')
    ids = [
        row.id for row in read_loan_files(spark, str(tmp_path), ["id"]).loans.collect()
    ]
    assert ids == [" ", " ", " ", None]


def test_reads_loans_in_single_scan_with_column_pruning(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("id,a,b,dti,c\n1,2,3,4,5\n")
    loans_df = read_loan_files(spark, str(tmp_path), ["id", "dti"]).loans
    assert loans_df.inputFiles() == [(tmp_path / "wide.csv").as_uri()]
    plan = loans_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<_0:string,_3:string,_ragged" in plan


def test_skips_header_once_when_uncompressed_file_spans_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(2000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    ids = read_loan_files(session, str(tmp_path), ["id"]).loans.select("id").collect()
    assert sorted(int(row.id) for row in ids) == list(range(2000))


def test_writing_large_files_in_chunks_preserves_rows(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "loan_file_lines")
    write_loan_files(lines_df, str(tmp_path / "whole"))
    write_loan_files(lines_df, str(tmp_path / "pieces"), lines_per_piece=10)
    (restored_file,) = (tmp_path / "whole").glob("file_name=plain.csv.gz/*/*.gz")
    source_lines = (
        lines_df.filter("file_name = 'plain.csv.gz'").orderBy("line_no").collect()
    )
    expected = "".join(f"{line.line_text}\n" for line in source_lines)
    assert gzip.decompress(restored_file.read_bytes()).decode() == expected
    assert len(list((tmp_path / "pieces").glob("file_name=plain.csv.gz/*/*.gz"))) > 5
    unchunked, chunked = (
        read_loan_files(spark, str(tmp_path / name)) for name in ("whole", "pieces")
    )
    assert_same_rows(chunked.loans, unchunked.loans)
    assert_same_rows(chunked.rejected_files, unchunked.rejected_files)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_steps_cleans_up_only_data_materialized_in_scope(spark):
    def is_stored(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    retained_df = storage.materialize(spark.range(5))
    with storage.temporary_steps():
        temporary_df = storage.materialize(retained_df)
        assert is_stored(temporary_df)
    assert is_stored(retained_df) and not is_stored(temporary_df)


def test_restored_loan_files_and_replays_are_temporary(spark, awkward_dir):
    def list_temp_dirs():
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {
            *checkpoint_dir.glob("*/loan-files-*"),
            *checkpoint_dir.glob("*/replay-*"),
        }

    initial_dirs = list_temp_dirs()
    with storage.temporary_steps():
        inputs.loan_files(spark, awkward_dir)
        replay_table(spark, awkward_dir, "payments")
        assert len(list_temp_dirs() - initial_dirs) == 2
    assert list_temp_dirs() == initial_dirs


def test_export_overwrites_only_previous_export(spark, tmp_path):
    unrelated_file = tmp_path / "_notes.txt"
    unrelated_file.write_text("keep me")
    storage.export(spark.range(0, 30, 1, 3), str(tmp_path))
    with pytest.raises(PySparkException):
        storage.export(spark.range(3).selectExpr("1 / (id - 2) AS id"), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 30
    storage.export(spark.range(5, 7, 1, 1), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), spark.range(5, 7))
    assert list(tmp_path.glob("_*")) == [unrelated_file]


def test_retention_expires_only_versions_written_by_same_instance(spark, tmp_path):
    storage.VersionedFolder(spark, str(tmp_path)).write(spark.range(1))
    folder = storage.VersionedFolder(spark, str(tmp_path), keep=2)
    for _ in range(4):
        folder.write(spark.range(1))
    assert list(folder.versions()) == [1, 4, 5]


def test_write_retries_do_not_expire_previous_version(spark, tmp_path):
    folder = storage.VersionedFolder(spark, str(tmp_path), keep=2)
    for version in (1, 2, 2, 2):
        folder.write(spark.range(1), version)
    assert list(folder.versions()) == [1, 2]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_versioned_folder_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        storage.VersionedFolder(spark, str(tmp_path / "odd [name] {a,b}*"))


def test_keeps_first_successful_write_of_each_version(spark, tmp_path):
    folder = storage.VersionedFolder(spark, str(tmp_path / "v2 odd name, 100%"))
    with pytest.raises(PySparkException):
        folder.write(spark.range(3).selectExpr("1 / (id - 2) AS id"), 4)
    assert folder.latest() is None
    first_path = folder.write(spark.range(1), 4)
    assert folder.write(spark.range(2), 4) == first_path
    assert (
        folder.write(spark.range(3))
        == folder.latest()
        != folder.latest(before=5)
        == first_path
    )
    assert list(folder.versions()) == [4, 5]


def test_publish_replaces_table_atomically(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(TABLE, spark.range(9).selectExpr("id", "'older shape' AS note"))
    warehouse.publish(TABLE, spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.publish(TABLE, spark.range(3).selectExpr("1 / (id - 2) AS id"))
    assert_same_rows(
        spark.sql(f"SELECT * FROM {warehouse.sql_name(TABLE)}"), spark.range(3)
    )
    assert_same_rows(warehouse.attach(TABLE), spark.range(3))


def test_publish_alters_existing_table_without_dropping_it(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    statements = []
    original_sql = spark.sql
    warehouse.publish(TABLE, spark.range(9))
    monkeypatch.setattr(
        spark, "sql", lambda *args: statements.append(args[0]) or original_sql(*args)
    )
    assert warehouse.publish(TABLE, spark.range(3)).count() == 3
    assert [statement.split()[0] for statement in statements] == ["ALTER"]


def test_warehouse_expires_own_versions_and_lists_superseded_versions(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "thrifty").publish(TABLE, spark.range(1))
    warehouse = Warehouse(spark, str(tmp_path), "thrifty", keep=2)
    assert [warehouse.publish(TABLE, spark.range(n)).count() for n in (2, 3, 4)] == [
        2,
        3,
        4,
    ]
    assert [Path(folder).name for folder in warehouse.superseded(TABLE)] == [
        "v1_0000",
        "v3_0000",
    ]


def test_warehouse_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = Path(tmp_path, "raw", "things", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    warehouse = Warehouse(spark, str(tmp_path), "tidy")
    assert [warehouse.publish(TABLE, spark.range(n)).count() for n in (3, 2)] == [3, 2]
    assert unrelated_file.read_text() == "keep me"


def test_warehouse_rejects_invalid_prefixes_and_unbuilt_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, str(tmp_path), "two words")
    with pytest.raises(FileNotFoundError, match="has not been built"):
        Warehouse(spark, str(tmp_path)).attach(TABLE)


@pytest.mark.parametrize("min_batches", [1, 2, 99])
def test_keyed_table_keeps_top_ranked_row_regardless_of_compaction(
    spark, tmp_path, min_batches
):
    schema = build_schema(key=LONG, version=LONG)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], [desc("version")], min_batches
    )
    assert table.read().collect() == []
    table.initialize(spark.createDataFrame([(1, 5), (2, 5), (3, 5)], schema))
    table.initialize(spark.createDataFrame([(9, 9)], schema))
    for batch_id, rows in enumerate(
        [[(1, 7), (1, 6)], [(1, 2), (4, 1)], [(2, 1), (4, 3)]]
    ):
        table.merge(spark.createDataFrame(rows, schema), batch_id)
    assert dict(table.read().collect()) == {1: 7, 2: 5, 3: 5, 4: 3}
    keys_df = spark.createDataFrame([(1,), (4,), (4,), (8,)], "key BIGINT")
    assert sorted(table.lookup(keys_df, before=2).collect()) == [(1, 7), (4, 1)]
    assert table.lookup(keys_df, before=0).collect() == [(1, 5)]


def test_keyed_table_compacts_only_when_changes_reach_threshold(
    spark, tmp_path, monkeypatch
):
    def make_batch(num_rows, version):
        return spark.range(num_rows).selectExpr(
            "xxhash64(id) AS key", f"{version} AS version"
        )

    def list_versions(subdir):
        return sorted(
            int(folder.name[1:-5]) for folder in (tmp_path / subdir).rglob("v*_0000")
        )

    monkeypatch.setattr(keyed_table, "KEPT_HISTORY", 1)
    schema = build_schema(key=LONG, version=LONG)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], [desc("version")], min_batches=1
    )
    table.initialize(make_batch(50_000, 0))
    table.merge(make_batch(5, 3))
    assert (list_versions("snapshots"), list_versions("batches")) == ([-1], [1])
    table.merge(make_batch(20_000, 1))
    table.merge(make_batch(10_000, 2))
    assert (list_versions("snapshots"), list_versions("batches")) == ([2, 3], [3])
    version_counts = dict(table.read().groupBy("version").count().collect())
    assert version_counts == {0: 30_000, 1: 10_000, 2: 9_995, 3: 5}
