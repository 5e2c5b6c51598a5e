"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

Headers = dict[str, object]

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(_CRLF)
_HEADERS_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_READ_ERRORS = (
    EOFError,
    KeyError,
    MemoryError,
    OSError,
    OverflowError,
    ValueError,
    zlib.error,
)


class MalformedDataError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is the error code."""


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    fields = headers | {"Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header_text.encode(), _CRLF, block, _CRLF, _CRLF])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) per record of a plain or gzipped archive, lowercasing header names."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(line[:20])
            headers = _read_headers(stream)
            block = stream.read(length := int(headers["content-length"]))
            if len(block) != length:
                raise EOFError
            yield headers, block
    except _READ_ERRORS as error:
        raise MalformedDataError("unreadable") from error


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, value = line.split(":", 1)
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def build_chunked_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build a chunked HTTP response, or just its status line and headers if `payload` is None."""
    header_bytes = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    if payload is None:
        return header_bytes
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(
        [
            header_bytes,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]),
        ]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, decoding any chunked transfer encoding."""
    if not (delimiter := _HEADERS_END.search(response)):
        raise MalformedDataError("bad_http")
    if not _CHUNKED_ENCODING_HEADER.search(response, 0, delimiter.start()):
        return response[delimiter.end() :]
    chunks = []
    while delimiter and (
        chunk_header := _CHUNK_HEADER.match(response, delimiter.end())
    ):
        size = min(int(chunk_header[1], 16), len(response))
        if not size:
            return b"".join(chunks)
        chunks.append(response[chunk_header.end() : chunk_header.end() + size])
        delimiter = _CHUNK_END.match(response, chunk_header.end() + size)
    raise MalformedDataError("bad_chunks")
