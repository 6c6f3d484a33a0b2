"""Serialize and parse single WARC records (ISO 28500), uncompressed or as one gzip member each."""

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes at the start of an uncompressed and a gzip-compressed record.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 12

# HTTP framing (RFC 9112). Some servers end their lines with a bare line feed.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_START = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")


class Record(NamedTuple):
    """A WARC record: header ``fields`` keyed by lowercase name, and the content ``block``."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block, or its body if it is HTTP. Complete chunked bodies are decoded."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header_end = _HTTP_HEADER_END.search(self.block)
        if header_end is None:
            return b""
        header = self.block[: header_end.start()]
        body = self.block[header_end.end() :]
        return _decode_chunked_body(body) if _CHUNKED.search(header) else body


def format_record(fields: Mapping[str, str], block: bytes, compressed: bool) -> bytes:
    """Serialize a record. Values in ``fields`` must not contain line breaks."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    record = b"".join(
        [
            _VERSION_LINES[-1],
            "\r\n".join(lines).encode(),
            _RECORD_TERMINATOR,
            block,
            _RECORD_TERMINATOR,
        ]
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(level=4, wbits=31)
    return compressor.compress(record) + compressor.flush()


def read_record(stream: BinaryIO, size: int, compressed: bool) -> Record | None:
    """Read the record at the current position of a stream of ``size`` bytes.

    Return None if no valid record starts there. On success, the stream is positioned where the
    next record should start.
    """
    if compressed:
        member = _inflate(stream)
        record = read_record(member_stream := io.BytesIO(member), len(member), False)
        return record if member_stream.tell() == len(member) else None
    fields = _read_frame(stream, size)
    if fields is None:
        return None
    length = int(fields["content-length"])
    stream.seek(-length - len(_RECORD_TERMINATOR), io.SEEK_CUR)
    return Record(fields, stream.read(length + len(_RECORD_TERMINATOR))[:length])


def skip_record(stream: BinaryIO, size: int, compressed: bool) -> bool:
    """Advance the stream as ``read_record`` does and return whether a valid record was found.

    Uncompressed content blocks are skipped without being loaded.
    """
    parsed = (
        read_record(stream, size, True) if compressed else _read_frame(stream, size)
    )
    return parsed is not None


def _read_frame(stream: BinaryIO, size: int) -> dict[str, str] | None:
    """Parse the header, seek past the content block and validate the record terminator."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or stream.tell() + int(length) > size:
        return None
    stream.seek(int(length), io.SEEK_CUR)
    return (
        fields if stream.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR else None
    )


def _inflate(stream: BinaryIO) -> bytes:
    """Decompress one gzip member. Return empty bytes if it is invalid or lacks the WARC magic."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    try:
        while not decompressor.eof and (chunk := stream.read(_INFLATE_BYTES)):
            content += decompressor.decompress(chunk)
            # Stop early on non-WARC content: a gzip file inside a payload can expand 1000x.
            if not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
                return b""
    except zlib.error:
        return b""
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content) if decompressor.eof else b""


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. A truncated or already decoded body is returned unchanged."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_START.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
    return body
