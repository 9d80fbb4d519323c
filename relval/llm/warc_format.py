"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class MalformedDataError(ValueError):
    """Raised when input is not valid WARC, HTTP or gzip data."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic ID derived from ``key_parts``, so that a retried task writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        *(
            payload[start : start + chunk_bytes]
            for start in range(0, len(payload), chunk_bytes)
        ),
        b"",
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripped of any chunked framing, chunk extensions and trailers."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        raise MalformedDataError("unfinished HTTP header")
    offset, chunks = header_end.end(), []
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[offset:]
    while chunk_header := _CHUNK_START.match(message, offset):
        chunk_size = int(chunk_header[1], 16)
        if chunk_size == 0:
            return b"".join(chunks)
        if not (chunk_end := _LINE_END.match(message, chunk_header.end() + chunk_size)):
            break
        chunks.append(message[chunk_header.end() : chunk_end.start()])
        offset = chunk_end.end()
    raise MalformedDataError("broken chunked framing")


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a serialized record, followed by continuation records if its block exceeds ``segment_bytes``."""
    first_segment_number = 1 if len(block) > segment_bytes else None
    yield record(
        {**fields, "WARC-Segment-Number": first_segment_number}, block[:segment_bytes]
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield record(continuation_fields, block[start : start + segment_bytes])


def _read_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def number(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(value)
        if value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive, with field names lowercased."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
            content_length = number(fields.get("content-length"))
            if content_length is None or not 0 <= content_length < 2**31:
                raise MalformedDataError("not a WARC record")
            block = stream.read(content_length)
            if len(block) < content_length:
                raise MalformedDataError("truncated archive")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedDataError("broken compression") from error
