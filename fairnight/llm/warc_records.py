"""Serialize and parse WARC records (ISO 28500), each compressed separately to allow random access."""

import gzip
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from fairnight.llm.zip_directory import DamagedArchiveError

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


class Record(NamedTuple):
    """A parsed WARC record. ``headers`` is keyed by lowercase name; ``payload`` excludes the HTTP start line and headers."""

    headers: dict[str, str]
    status: int | None
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"]),
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. HTTP chunked transfer encoding is decoded; content encoding is not."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, wbits=31)
        except zlib.error as error:
            raise DamagedArchiveError(
                f"A record cannot be decompressed: {error}"
            ) from error
    version, headers, remainder = _split_head(data)
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(remainder)
    ):
        raise DamagedArchiveError(
            "The index points at something that is no whole WARC record"
        )
    block = remainder[: int(content_length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, None, block)

    start_line, http_headers, body = _split_head(block)
    status_match = re.match(r"HTTP/\S+ +([0-9]{3})", start_line)
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    return Record(
        headers,
        int(status_match[1]) if status_match else None,
        _decode_chunked_body(body) if is_chunked else body,
    )


def _split_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header.decode("utf-8", "replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t\r") for name, _, value in fields},
        b"".join(body),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers decode the body but keep the Transfer-Encoding header, so a non-chunked body is returned unchanged.
    """
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = min(size_match.end() + size, len(body))
    return b"".join(chunks) if size_match else body
