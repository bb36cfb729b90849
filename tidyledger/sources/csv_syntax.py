"""Detect CSV record and field boundaries. The regex patterns behave identically in Java and Python.

Records end in LF or CRLF, and blank lines are skipped. A field that starts with a double quote may contain
commas, line breaks and escaped (doubled) quotes; an unclosed quote extends to the end of the input.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

_END_OF_INPUT = r"(?![\s\S])"
_QUOTED_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r"[^,\r\n]*+(?:\r(?=[^\n])[^,\r\n]*+)*+"
_BLANK_LINES = rf"(?:[ \t]*+\r?\n)*+(?![ \t]*+\r?{_END_OF_INPUT})"

FIELD = rf'(?:{_QUOTED_PREFIX}"?+)?+{_UNQUOTED}'
# Matches the next record (group 1), along with its leading blank lines and its line terminator.
RECORD = rf'{_BLANK_LINES}([^"\r\n]*+(?=\r?\n)|{FIELD}(?:,{FIELD})*+)\r?(?:\n|{_END_OF_INPUT})'
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{FIELD},)*+{_QUOTED_PREFIX}{_END_OF_INPUT}"

_RECORD_BYTES = re.compile(RECORD.encode())
_QUOTED_BYTES = re.compile(rb'"(?<![^,\n]")[^"]*+(?:""[^"]*+)*+("?)')
_NON_BLANK_LINE = re.compile(rb"^[ \t]*+(?!\r?$)", re.MULTILINE)


def count_records(lines: bytes) -> tuple[int, bool]:
    """Return the number of records that start in `lines`, and whether the input ends inside a quoted field.

    `lines` must consist of complete lines and start outside quotes.
    """
    segments = _QUOTED_BYTES.split(lines)
    ends_inside_quotes = len(segments) > 1 and not segments[-2]
    return len(_NON_BLANK_LINE.findall(b'"'.join(segments[::2]))), ends_inside_quotes


def match_first_record(lines: bytes) -> re.Match[bytes] | None:
    """Match the first record in `lines`. The match ends where the next record may begin."""
    return _RECORD_BYTES.match(lines)


def split_on_record_boundaries(stream: BinaryIO, part_bytes: int) -> Iterator[dict]:
    """Split a seekable stream into record-aligned parts of about `part_bytes` bytes, buffering one part at a time.

    If a quote is never closed, the part that opens it ends mid-field, and the remainder is yielded in fixed-size chunks.
    """
    byte_offset, records_before, header = 0, 0, None
    while True:
        content = stream.read(part_bytes) + stream.readline()
        if byte_offset and not content:
            return
        metadata = {
            "byte_offset": byte_offset,
            "records_before": records_before,
            "header": header,
        }
        if len(content) < part_bytes:
            yield {**metadata, "content": content}
            return
        bom = b"" if byte_offset else BOM_UTF8
        record_count, inside_quotes = count_records(content.removeprefix(bom))
        record_tail = _read_rest_of_record(stream, part_bytes) if inside_quotes else b""
        content += record_tail or b""
        yield {**metadata, "content": content}
        byte_offset += len(content)
        if record_tail is None:
            for index, chunk in enumerate(iter(lambda: stream.read(part_bytes), b"")):
                yield {
                    "byte_offset": byte_offset + index * part_bytes,
                    "records_before": None,
                    "content": chunk,
                }
            return
        if record_count and header is None:
            header = match_first_record(content.removeprefix(bom))[1]
        records_before += record_count


def _read_rest_of_record(stream: BinaryIO, part_bytes: int) -> bytes | None:
    """Read from inside a quoted field to the end of its record.

    If the record never ends, restores the stream position and returns None. Buffering is bounded while
    searching for the end, so a record that exceeds the buffer is read a second time.
    """
    start, bytes_read, buffer = stream.tell(), 0, []
    max_buffer_bytes = max(part_bytes, 1 << 16)
    while line := stream.readline():
        bytes_read += len(line)
        if bytes_read <= max_buffer_bytes:
            buffer.append(line)
        if b'"' in line and not count_records(b'"' + line)[1]:
            if bytes_read <= max_buffer_bytes:
                return b"".join(buffer)
            stream.seek(start)
            return stream.read(bytes_read)
    stream.seek(start)
    return None
