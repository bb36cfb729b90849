"""Serialize and parse WARC 1.1 records (ISO 28500) and chunked HTTP messages (RFC 9112)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_MAX_HEADER_LINE_BYTES = 16 << 20


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP message is malformed. The error message gives the reason."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and block, buffering one record at a time."""

    def read_line() -> bytes:
        return stream.readline(_MAX_HEADER_LINE_BYTES)

    for version_line in filter(bytes.strip, iter(read_line, b"")):
        if not version_line.startswith(b"WARC/"):
            raise MalformedRecordError("no record starts where one should")
        fields = _parse_header_fields(iter(lambda: read_line().rstrip(b"\r\n"), b""))
        length = parse_int64(fields.get("content-length"))
        if length is None or length < 0:
            raise MalformedRecordError("a record has no length")
        block = bytearray()
        while len(block) < length and (
            chunk := stream.read(min(length - len(block), 1 << 20))
        ):
            block += chunk
        if len(block) < length:
            raise MalformedRecordError("the last record is cut short")
        yield fields, bytes(block)


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if `text` is missing, invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode `payload` with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header_end = _HEADER_END.search(message)
    if header_end is None:
        raise MalformedRecordError("the HTTP header does not end")
    transfer_encoding = _parse_header_fields(
        message[: header_end.start()].splitlines()[1:]
    ).get("transfer-encoding", "")
    body = message[header_end.end() :]
    return (
        _decode_chunked(body)
        if transfer_encoding.rpartition(",")[2].strip().lower() == "chunked"
        else body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, skipping chunk extensions and trailers because they carry no payload."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, offset):
        chunk_end = chunk_header.end() + int(chunk_header[1], 16)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        if chunk_end > len(body) or not (line_end := _LINE_END.match(body, chunk_end)):
            break
        chunks.append(body[chunk_header.end() : chunk_end])
        offset = line_end.end()
    raise MalformedRecordError("the chunk framing is broken")


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name is not None and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
