"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
# Maximum size of a single value in a Spark row.
MAX_BLOCK_BYTES = 2**31 - 2**20

_MAX_LINE_BYTES = 2**24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            CRLF,
            CRLF,
        ]
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and block. Raise ValueError on malformed input."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields, name = {}, None
        while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip(
            "\r\n"
        ):
            if name and line[0] in " \t":
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t\r\n")
        length = int(fields.get("content-length", -1))
        if (
            not 0 <= length <= MAX_BLOCK_BYTES
            or len(block := stream.read(length)) < length
        ):
            raise ValueError("a record does not have its stated length")
        yield fields, block


def format_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTML payload as a chunked HTTP response. Return only the header if the payload is ``None``."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return header
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return header + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, decoding any chunked transfer encoding. Raise ValueError on malformed chunks."""
    header, body = [*_HEADER_END_PATTERN.split(message, maxsplit=1), b""][:2]
    if not _CHUNKED_ENCODING_PATTERN.search(header):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = size_line.end() + size
        if not body.startswith(CRLF, end):
            break
        chunks.append(body[size_line.end() : end])
        offset = end + len(CRLF)
    raise ValueError(
        "the chunks do not have their stated sizes, or the last one is missing"
    )


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the conventional WARC form, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(labelled_digest: str) -> str | None:
    """Convert a labelled base32 or hex SHA-1 digest to lowercase hex. Return ``None`` for any other input."""
    match = re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest.lower()
    )
    return match and (match[2] or base64.b32decode(match[1], casefold=True).hex())
