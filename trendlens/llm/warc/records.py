"""Serialize and parse individual WARC 1.1 records containing HTTP responses."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from trendlens.llm.warc.zip_directory import BadPackage

# Standard WARC profile for revisit records whose payload is unchanged.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    # Keyed by lowercase header name.
    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render_record(
    headers: Mapping[str, object], body: bytes, payload_bytes: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _render_headers("HTTP/1.1 200 OK", http_headers) + body
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = (
        _render_headers("WARC/1.1", {**headers, **content_headers})
        + block
        + _BLANK_LINE
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def parse_record(data: bytes) -> Record:
    """Parse an optionally gzipped record. For HTTP messages, the payload is the dechunked body."""
    try:
        if data.startswith(_GZIP_MAGIC):
            data = zlib.decompress(data, GZIP_WINDOW)
        if not data.startswith(b"WARC/"):
            raise ValueError("no version line")
        headers, remainder = _split_headers(data)
        length = int(headers["content-length"])
        if not 0 <= length <= len(remainder):
            raise ValueError("the block is cut off")
    except (zlib.error, KeyError, ValueError) as error:
        raise BadPackage(f"not a whole WARC record: {error}") from error
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, remainder[:length])
    http_headers, body = _split_headers(remainder[:length])
    is_chunked = http_headers.get("transfer-encoding", "").lower() == "chunked"
    return Record(headers, _decode_chunked_body(body) if is_chunked else body)


def _render_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning it unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    try:
        while True:
            line_end = body.index(b"\r\n", pos)
            size = int(body[pos:line_end].partition(b";")[0], 16)
            if size <= 0:
                return b"".join(chunks)
            chunks.append(body[line_end + 2 : line_end + 2 + size])
            pos = line_end + size + 4
    except ValueError:
        return body
