"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload. It therefore only emits candidates: each offset that parses as a record, with the offset
of its successor. The real records are those on the successor chain from offset 0. Each task applies
path compression within its own byte range; pointer jumping then follows the chains across ranges.
The number of joins is logarithmic in the number of ranges in the largest file.

Tasks open the files with PyArrow, so they must be on storage it can access: a shared mount,
HDFS, S3, GCS or Azure.
"""

import io
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
)

from armslength.llm.batches import BLOCK_BYTES, limit_arrow_batch_size
from armslength.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    format_record,
    read_record,
    skip_record,
)
from armslength.operators.skew import join_large, join_lookup
from armslength.sources.storage import create_folder, materialize

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 4 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TASK_BYTES = 128 << 20
_BATCH_RECORDS = 10_000
_CANDIDATES_SCHEMA = "file STRING, offset BIGINT, successor BIGINT, exit BIGINT"
_RECORDS_SCHEMA = (
    "file STRING, offset BIGINT, headers MAP<STRING, STRING>, payload BINARY"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    compressed: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a response
    record and the rest as revisit records that refer to it. All other pages are responses, as are
    all rows tied for the smallest ID. Null IDs sort last. A null URL is written as about:blank,
    and spaces and control characters in URLs are percent-encoded.

    Each file is moved to its final name only once complete. A retried task overwrites its own file.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", sha2("payload", 256))
    duplicate_digests = (
        rows.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_file, create_folder(pages.sparkSession, folder), compressed, date
    )
    joined = join_lookup(rows, materialize(duplicate_digests), ["digest"], "left")
    limit_arrow_batch_size(pages.sparkSession)
    joined.mapInArrow(write, "file STRING").write.format("noop").mode("append").save()


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files at or under ``path``.

    The columns are ``file``, ``offset``, ``headers`` (keyed by lowercase name) and ``payload``. A
    compressed file must contain one record per gzip member. A corrupt or truncated record fails the
    read with its file and offset; if ``strict`` is false, the records before it are returned.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = listing.selectExpr("path AS file", "length AS size").filter("size > 0")
    total_size, max_size = files.agg(F.sum("size"), F.max("size")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_size or 0) // _TASK_BYTES
    )

    range_starts = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    ranges = files.withColumn("offset", range_starts).repartition(
        num_partitions, "file", "offset"
    )
    candidates = materialize(
        ranges.mapInArrow(partial(_candidates, range_bytes), _CANDIDATES_SCHEMA)
    )
    entries = _resolve_entry_offsets(
        files, candidates, math.ceil((max_size or 0) / range_bytes)
    )
    entries = entries.repartition(num_partitions, "file", "offset")
    return entries.mapInArrow(
        partial(_read_range_records, range_bytes, strict), _RECORDS_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of the pages in ``records``, resolving each revisit to its original payload.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the response's ``page_id``), ``url``, ``file`` and ``offset``. Size and SHA-256
    digest are computed from the bytes read, and are null for a revisit whose response is missing.
    """
    index = materialize(
        records.selectExpr(
            "try_cast(headers['page-id'] AS BIGINT) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS target",
            "CAST(length(payload) AS BIGINT) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "headers['warc-target-uri'] AS url",
            "file",
            "offset",
        )
    )
    responses = index.filter("record_type = 'response'")
    revisits = index.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    original = struct(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = responses.groupBy("record_id").agg(F.min(original).alias("original"))
    originals = originals.selectExpr("record_id AS target", "original.*")
    resolved = join_lookup(revisits, originals, ["target"], "left", index.count())
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    digest_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return pages.select(*digest_columns, "url", "file", "offset")


def _resolve_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the offset at which each file's record chain enters each byte range."""
    key = ["file", "offset"]
    file_starts = files.select("file", lit(0).cast("long").alias("offset"))
    entries = file_starts.union(candidates.select("file", "exit")).distinct()
    pointers = candidates.select(*key, col("exit").alias("jump"))
    nodes = join_large(entries, pointers, key, "left").withColumn(
        "reached", col("offset") == 0
    )

    # After k iterations, a chain's first 2^k entries are reached and each jump spans 2^k entries.
    for _ in range(max(max_ranges - 1, 0).bit_length()):
        nodes = materialize(nodes)
        next_jumps = nodes.selectExpr("file", "offset AS jump", "jump AS further")
        doubled_jumps = join_large(nodes, next_jumps, ["file", "jump"], "left")
        reachable_jumps = nodes.filter("reached AND jump IS NOT NULL")
        nodes = (
            doubled_jumps.selectExpr("file", "offset", "further AS jump", "reached")
            .union(reachable_jumps.selectExpr("file", "jump", "NULL", "true"))
            .groupBy(*key)
            .agg(F.max("jump").alias("jump"), bool_or("reached").alias("reached"))
        )
    reached = join_large(nodes.filter("reached").select(*key), files, ["file"])
    return reached.filter("offset < size")


def _candidates(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate offsets per range. ``exit`` is where a chain leaves the range or ends."""
    for file, size, start, compressed, stream in _open_streams(batches):
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        successors = {}
        for match in re.finditer(
            re.escape(magic), stream.read(range_bytes + len(magic) - 1)
        ):
            stream.seek(start + match.start())
            if skip_record(stream, size, compressed):
                successors[start + match.start()] = stream.tell()
        exits = dict(successors)
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
        if successors:
            columns = [
                [file] * len(exits),
                [*exits],
                [*successors.values()],
                [*exits.values()],
            ]
            yield pa.record_batch(columns, ["file", "offset", "successor", "exit"])


def _read_range_records(
    range_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read consecutive records from each entry offset to the end of its byte range."""
    string_type = pa.string()
    types = {
        "file": string_type,
        "offset": pa.int64(),
        "headers": pa.map_(string_type, string_type),
    }
    row_type = pa.struct({**types, "payload": pa.binary()})
    rows, buffered_bytes = [], 0
    for file, size, entry, compressed, stream in _open_streams(batches):
        while (offset := stream.tell()) < min(
            size, (entry // range_bytes + 1) * range_bytes
        ):
            record = read_record(stream, size, compressed)
            if record is None and strict:
                raise ValueError(
                    f"{file} is damaged: no whole record begins at byte {offset}."
                )
            if record is None:
                break
            rows.append((file, offset, list(record.fields.items()), record.payload()))
            buffered_bytes += len(record.block)
            if buffered_bytes >= BLOCK_BYTES or len(rows) >= _BATCH_RECORDS:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _open_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, bool, BinaryIO]]:
    """Yield ``(file, size, offset, compressed, stream)`` per row, with the stream at ``offset``."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_arrow_path(row["file"])
        with io.BufferedReader(fs.open_input_file(path), 1 << 20) as stream:
            stream.seek(row["offset"])
            yield row["file"], row["size"], row["offset"], path.endswith(".gz"), stream


def _write_file(
    folder: str, compressed: bool, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, path = _resolve_arrow_path(folder)
    name = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compressed else ''}"
    )
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                stream.write(format_record(*_build_page_record(page, date), compressed))
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"file": [name]})


def _build_page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    """Build the WARC header fields and content block for a page."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str((page_id, page['digest']))).urn}>"

    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": "" if page["page_id"] is None else str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if page["original"] in (None, page["page_id"]):
        return fields, http_header + page["payload"]
    revisit = {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
    return {
        **fields,
        **revisit,
        "WARC-Refers-To": make_record_id(page["original"]),
    }, http_header


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified, unencoded Hadoop path to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))
