"""Tests for writing and reading WARC archives. The forged and corrupt records are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import arrow_udf, col, lit

from armslength.llm import warc
from armslength.llm.warc_format import Record, format_record, read_record, skip_record
from tests.llm import corpora

FORGED_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": "666"}, b"forged", compressed=False
)
CHUNKED_HEADERS = b"\r\ntransfer-encoding: Chunked\r\nServer: a\r\n\r\n"


def make_pages(spark, rows):
    return corpora.table(spark, rows, **corpora.SCHEMAS["pages"])


def resource(payload):
    return format_record({"WARC-Type": "resource"}, payload, compressed=False)


def read_payloads(spark, warc_dir, **kwargs):
    records = warc.read_warc(spark, str(warc_dir), **kwargs).orderBy("file", "offset")
    return [bytes(row.payload) for row in records.collect()]


@pytest.mark.parametrize("compressed", [False, True])
def test_pages_round_trip(spark, tmp_path, compressed, at_any_size):
    dup_html = "é" * 50
    htmls = [
        *corpora.EDGE_CASE_TEXTS,
        FORGED_RECORD.decode() * 30,
        "\r\n\r\n",
        corpora.prose(1, 3_000),
    ]
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (20, None, dup_html),
        (20, "a b\r\nWARC-Type: forged", dup_html),
        (None, "", dup_html),
    ]
    rows += [(30 + i, "http://example.org/copy", dup_html) for i in range(25)]
    warc_dir = tmp_path / "an archive 100%"
    pages = corpora.with_conflicting_columns(make_pages(spark, rows))
    warc.write_warc(pages, str(warc_dir), compressed=compressed)
    index = warc.build_page_index(
        warc.read_warc(spark, str(warc_dir), range_bytes=5_000)
    ).collect()

    def expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == dup_html and page_id != 20
        type_and_ref = ("revisit", 20) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    assert Counter(row[:5] for row in index) == Counter(
        expected_row(i, html) for i, _, html in rows
    )
    urls = {row.url for row in index if row.page_id == 20}
    assert urls == {"about:blank", "a%20b%0D%0AWARC-Type:%20forged"}
    stored = b"".join(file.read_bytes() for file in warc_dir.iterdir())
    assert (gzip.decompress(stored) if compressed else stored).count(
        dup_html.encode()
    ) == 2


def test_record_follows_standard_warc_layout(spark, tmp_path):
    captured_at = datetime(2020, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    pages = make_pages(spark, [(7, "http://a.test/", "hi")])
    warc.write_warc(pages, f"{tmp_path}/a", captured_at=captured_at)
    (file,) = (tmp_path / "a").iterdir()
    header, body = gzip.decompress(file.read_bytes()).decode().split("\r\n\r\n", 1)
    version, *lines = header.split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1" and fields["WARC-Date"] == "2020-01-02T03:04:05Z"
    assert fields["WARC-Record-ID"].startswith("<urn:uuid:")
    assert body.startswith("HTTP/1.1 200 OK\r\n") and body.endswith(
        "\r\n\r\nhi\r\n\r\n"
    )
    assert int(fields["Content-Length"]) == len(body) - 4
    with pytest.raises(FileExistsError):
        warc.write_warc(make_pages(spark, []), f"{tmp_path}/a")


def test_rejects_records_embedded_in_payloads(spark, tmp_path):
    # The last forged record ends with its enclosing record, so a real record follows it.
    payloads = [
        FORGED_RECORD * 12,
        b"WARC/1.1\r\n" * 20,
        b"\x00\xff",
        b"pad" * 90 + FORGED_RECORD[:-4],
        b"end",
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(resource, payloads)))
    # At compression level 0, an embedded gzip member appears verbatim in the file.
    gzip_payloads = [gzip.compress(FORGED_RECORD) * 9, b"after"]
    members = [
        gzip.compress(resource(payload), compresslevel=0) for payload in gzip_payloads
    ]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "c.warc").write_bytes(b"")
    assert read_payloads(spark, tmp_path, range_bytes=131) == payloads + gzip_payloads


def test_rejects_embedded_gzip_file_without_full_decompression():
    gzip_bytes = gzip.compress(bytes(64 << 20))
    tracemalloc.start()
    try:
        assert not skip_record(io.BytesIO(gzip_bytes), len(gzip_bytes), compressed=True)
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_reads_record_with_long_gzip_header():
    with gzip.GzipFile("n" * 10_000, "wb", fileobj=(stream := io.BytesIO())) as member:
        member.write(resource(b"kept"))
    stream.seek(0)
    assert read_record(stream, len(stream.getvalue()), compressed=True).block == b"kept"


@pytest.mark.parametrize(
    "message, payload",
    [
        (b"\r\nServer: a\r\n\r\n\n\nbody", b"\n\nbody"),
        (b"\nServer: a\n\none\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        (b"\r\nServer: a", b""),
        (
            CHUNKED_HEADERS + b"3;note=1\r\none\r\nA\r\n\r\n0\r\n\r\ntwo\r\n0\r\n\r\n",
            b"one\r\n0\r\n\r\ntwo",
        ),
        (CHUNKED_HEADERS + b"0\r\nExpires: never\r\n\r\n", b""),
        (
            CHUNKED_HEADERS + b"<p>joined by the crawler</p>",
            b"<p>joined by the crawler</p>",
        ),
        (CHUNKED_HEADERS + b"3\r\none\r\nff\r\ncut", b"3\r\none\r\nff\r\ncut"),
        (b"\r\n\r\n3\r\none\r\n0\r\n\r\n", b"3\r\none\r\n0\r\n\r\n"),
    ],
)
def test_payload_is_http_body_regardless_of_framing(message, payload):
    record = Record({"content-type": "application/http"}, b"HTTP/1.1 200 OK" + message)
    assert record.payload() == payload


def test_reads_archives_in_nested_directories(spark, tmp_path):
    (tmp_path / "segment" / "warc").mkdir(parents=True)
    (tmp_path / "a.warc").write_bytes(resource(b"top"))
    (tmp_path / "segment" / "warc" / "a.warc").write_bytes(resource(b"nested"))
    assert read_payloads(spark, tmp_path) == [b"top", b"nested"]


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nNote: two\r\n lines\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "cut.warc").write_bytes(
        valid_record + resource(FORGED_RECORD + b"tail")[:-6]
    )
    with pytest.raises(PythonException, match=f"byte {len(valid_record)}"):
        read_payloads(spark, tmp_path)
    assert read_payloads(spark, tmp_path, strict=False) == [b"ok"]


def test_task_retry_does_not_duplicate_output(spark, tmp_path):
    @arrow_udf("STRING")
    def flaky_url(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and ids[0].as_py() > 20_000:
            raise OSError("lost")
        return ids.cast(pa.string())

    pages = spark.range(0, 31_000, 1, 1).select(
        col("id").alias("page_id"), flaky_url("id").alias("url"), lit("x").alias("html")
    )
    warc.write_warc(pages, f"{tmp_path}/a", compressed=False)
    (file,) = (tmp_path / "a").glob("*.warc")
    assert file.read_bytes().count(b"WARC/1.1\r\n") == 31_000
