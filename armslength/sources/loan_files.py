"""Read and write raw loan files: CSV, usually gzipped, each with its own header.

Spark's CSV source applies one schema to all files by position, which silently misreads a file with
a different column order. This module maps each file's columns using its own header instead.
"""

import csv
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    floor,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    rtrim,
    struct,
    when,
)

from armslength.operators.skew import join_lookup, get_shuffle_partitions
from armslength.sources.storage import resolve_hadoop_path
from armslength.sources.tables import LOAN_COLUMNS, TEXT, empty_table, build_schema

# Bounds on the default lines per chunk when output files are split for parallelism.
MIN_PIECE_LINES = 10_000
MAX_PIECE_LINES = 2_000_000

_HEADER_READERS = 16
_HEADER_BYTES = 1 << 20
_SCHEME_PATTERN = "^[^/]*/+"
_REJECTED_SCHEMA = pa.schema(
    {"file_name": pa.string(), "missing_columns": pa.list_(pa.string())}
)


class IngestResult(NamedTuple):
    """Rows from the valid files, and the ``missing_columns`` of each rejected file."""

    loans: DataFrame
    rejected_files: DataFrame


def read_loan_files(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str] = LOAN_COLUMNS
) -> IngestResult:
    """Read ``columns`` as strings from the CSV files at or under ``paths``.

    Empty fields and missing trailing fields are null; blank lines are skipped. LF and CRLF line
    endings are supported, including inside quoted fields. A quoted CR at the very end of a line's
    last field may be treated as part of the line ending.

    Only the headers are read up front. The files are then parsed in a single scan that selects the
    requested columns. Each file is read by one task, as gzip and multiline CSV are not splittable.
    """
    file_uris = spark.read.text(paths, recursiveFileLookup=True).inputFiles()
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = dict(
            zip(file_uris, pool.map(partial(_read_header, spark), file_uris))
        )
    missing = {
        uri: tuple(c for c in columns if c not in header)
        for uri, header in headers.items()
    }
    column_indices = {
        uri: list(map(headers[uri].index, columns))
        for uri in file_uris
        if not missing[uri]
    }
    rejected = sorted(
        {(_extract_file_name(uri), cols) for uri, cols in missing.items() if cols}
    )
    rejected_table = pa.Table.from_pylist(
        [dict(zip(_REJECTED_SCHEMA.names, row)) for row in rejected], _REJECTED_SCHEMA
    )
    max_columns = max(map(len, headers.values()), default=0)
    return IngestResult(
        _scan_csv_files(spark, column_indices, max_columns, columns),
        spark.createDataFrame(rejected_table),
    )


def write_loan_files(
    lines_df: DataFrame, output_dir: str, lines_per_piece: int | None = None
) -> None:
    """Write (file_name, line_no, line_text) rows as gzipped CSV files in a new ``output_dir``.

    Large files are split into chunks that each repeat the header, so compression and decompression
    can run in parallel. ``read_loan_files`` reports the chunks under the original file name.
    """
    if lines_per_piece is None:
        target_lines = lines_df.count() // (4 * get_shuffle_partitions(lines_df))
        lines_per_piece = min(max(target_lines, MIN_PIECE_LINES), MAX_PIECE_LINES)
    chunked_df = lines_df.withColumn("piece", floor(col("line_no") / lines_per_piece))
    repeated_headers_df = (
        chunked_df.groupBy("file_name", "piece")
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .filter("first.line_no != header.line_no")
        .select("file_name", "piece", "header.*")
    )
    (
        chunked_df.unionByName(repeated_headers_df)
        .repartition(get_shuffle_partitions(lines_df), "file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "line_text")
        .write.partitionBy("file_name", "piece")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(output_dir, compression="gzip")
    )


def _scan_csv_files(
    spark: SparkSession,
    column_indices: dict[str, list[int]],
    max_columns: int,
    columns: Sequence[str],
) -> DataFrame:
    """Read ``columns`` from each file, using the header positions in ``column_indices``."""
    if not column_indices:
        return empty_table(
            spark, build_schema(file_name=TEXT, **dict.fromkeys(columns, TEXT))
        )
    candidate_indices = [
        sorted(set(indices)) for indices in zip(*column_indices.values())
    ]
    fields = [f"_{idx}" for idx in range(max(max_columns, 2))]
    raw_df = spark.read.csv(
        [re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri)) for uri in column_indices],
        build_schema(**dict.fromkeys(fields, TEXT), _ragged=TEXT),
        columnNameOfCorruptRecord="_ragged",
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        recursiveFileLookup=True,
    )
    # The corrupt record column holds the raw text of rows with more or fewer fields than the schema.
    is_blank = [
        btrim(col_name, lit(" \r\n")).eqNullSafe("")
        for col_name in (fields[0], "_ragged")
    ]
    path = regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "")

    file_layouts = {
        "_path": [re.sub(_SCHEME_PATTERN, "", uri) for uri in column_indices],
        "_name": list(map(_extract_file_name, column_indices)),
        "_places": list(column_indices.values()),
    }
    joined_df = join_lookup(
        raw_df.withColumn("_path", path).filter(~(is_blank[0] & is_blank[1])),
        spark.createDataFrame(pa.table(file_layouts)),
        ["_path"],
        "left",
        max_rows=len(column_indices),
    )
    cleaned = {
        idx: _strip_trailing_cr(fields[idx], idx == len(fields) - 1)
        for indices in candidate_indices
        for idx in indices
    }
    column_exprs = [
        coalesce(*[when(col("_places")[i] == idx, cleaned[idx]) for idx in indices])
        for i, indices in enumerate(candidate_indices)
    ]
    file_name = coalesce(
        "_name", raise_error(concat(lit("No header read for "), "_path"))
    )
    return joined_df.select(file_name, *column_exprs).toDF("file_name", *columns)


def _strip_trailing_cr(field: str, is_last_schema_field: bool) -> Column:
    """Strip the carriage return left on a line's last field by CRLF, preserving any others."""
    value = col(field)
    trimmed_line, trimmed_field = (
        rtrim(col_name, lit("\r\n")) for col_name in ("_ragged", field)
    )
    is_last = coalesce(trimmed_line.endswith(trimmed_field), lit(is_last_schema_field))
    stripped = when(value != "\r", left(value, length(value) - 1))
    return when(value.endswith("\r") & is_last, stripped).otherwise(value)


def _read_header(spark: SparkSession, uri: str) -> list[str]:
    """Return the CSV header, or ``[]`` if unparseable, without decompressing the whole file."""
    fs, path = resolve_hadoop_path(spark, unquote(uri))
    hadoop = spark._jvm.org.apache.hadoop
    stream = fs.open(path)
    line = hadoop.io.Text()
    try:
        if codec := hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
            path
        ):
            stream = codec.createInputStream(stream)
        hadoop.util.LineReader(stream, b"\n").readLine(
            line, _HEADER_BYTES, _HEADER_BYTES
        )
        return next(csv.reader([line.toString().removeprefix("\ufeff")]))
    except csv.Error:
        return []
    finally:
        stream.close()


def _extract_file_name(uri: str) -> str:
    """Return the ``file_name=`` partition value in ``uri``, falling back to its base name."""
    partition_match = re.search("/file_name=([^/]*)/piece=", uri)
    name = unquote(
        unquote(partition_match[1]) if partition_match else uri.rpartition("/")[2]
    )
    return "" if name == "__HIVE_DEFAULT_PARTITION__" else name
