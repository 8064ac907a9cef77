"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header fields and content block, adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items()],
        f"Content-Length: {len(block)}",
    ]
    return CRLF.join([*map(str.encode, lines), b"", block, b"", b""])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields (with lowercase names) and content block (None if damaged).

    Data between records is skipped. A decompression error yields one final damaged record.
    """
    fields: dict[str, str] = {}
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                length = fields.get("content-length", "")
                block = (
                    stream.read(int(length))
                    if re.fullmatch("[0-9]{1,10}", length)
                    else None
                )
                yield fields, (
                    block if block is not None and len(block) == int(length) else None
                )
                fields = {}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield fields, None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(response: bytes) -> bytes | None:
    """Return the HTTP response body with chunk framing removed, or None if the framing is malformed.

    Chunk extensions and trailers are dropped. Non-HTTP input is returned unchanged.
    """
    if not response.startswith(b"HTTP/"):
        return response
    stream = io.BytesIO(response)
    stream.readline()
    if (
        not _read_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks, offset = [], stream.tell()
    while chunk_header := _CHUNK_HEAD.match(response, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if response[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(response[chunk_header.end() : end])
        offset = end + len(CRLF)
    return None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse ``name: value`` headers up to the first empty line. An indented line continues the previous value."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name is not None and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    return fields
