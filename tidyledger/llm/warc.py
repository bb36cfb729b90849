"""Write pages to WARC archives and read archives back as complete records.

A large record is stored as a first segment plus continuation records, which may span files.
The reader streams each file through a task and shuffles only these segments for reassembly.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidyledger.functions.text import quoted
from tidyledger.llm.batches import map_rows
from tidyledger.llm.tables import select_by_key, replicate_rows, row_key, stored
from tidyledger.llm.warc_format import (
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    read_records,
    serialize_record,
    parse_int64,
)
from tidyledger.operators.frames import aggregate, comma_join
from tidyledger.operators.lookup import salted_join
from tidyledger.sources.folders import Folder
from tidyledger.storage import exists, qualify_path, scratch_scope

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_KEY = row_key("page_id", "url", "html")
_PAYLOAD_EXPR = "binary(coalesce(html, ''))"
# Map each record column to its source WARC header field.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_SCHEMA = f"archive string, {comma_join(f'{name} string' for name in _TEXT_FIELDS)}, page_id bigint"
_SEGMENT_SCHEMA = f"{_METADATA_SCHEMA}, origin_id string, segment bigint, total_length bigint, block binary"
RECORD_SCHEMA = f"{_METADATA_SCHEMA}, segments int, payload binary, fault string"


@dataclass(frozen=True)
class ArchiveLayout:
    """Sizes in bytes for HTTP chunks, record segments, compressed files and the smallest payload to deduplicate."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    revisit_bytes: int = 1000
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to `.warc.gz` files in the new folder `path`.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at least
    `revisit_bytes` are deduplicated: the row with the largest ID becomes a response record and the
    rest become revisit records. Null IDs sort lowest, and exactly one of any tied or duplicate rows
    becomes the response. A missing URL defaults to `about:blank`. Other columns are ignored, and
    empty input produces a folder with no archives.

    Files are renamed to their final name only when complete, and a retried task rewrites the same files.
    """
    spark = pages.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    folder = Folder.at(spark, path)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder.filesystem.create_dir(folder.root)
    pages = pages.select("page_id", "url", "html")
    with scratch_scope(spark):
        revisit_plan = _assign_revisit_originals(pages, layout)
        output_df = replicate_rows(
            select_by_key(pages, _KEY, revisit_plan), "copy", "own", revisit_plan
        ).sortWithinPartitions("own", "copy")
        output_df = output_df.selectExpr(
            "page_id",
            "binary(url) AS url",
            f"{_PAYLOAD_EXPR} AS payload",
            "own",
            "copy",
            "original",
        )
        stored(
            map_rows(
                output_df, partial(_write_files, folder, date, layout), "archive string"
            ),
            "archive-names",
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `path`, returning one `RECORD_SCHEMA` row per record.

    Segments are grouped by origin ID, sorted by number, deduplicated and validated against the
    total length. The payload of an HTTP message is its body without transfer framing, verified
    against the record's SHA-1 digest if present. Revisit records have no payload.

    Corrupt data does not fail the job: a corrupt record has a `fault` and no payload, and a
    truncated file yields its readable records plus one row with only the file name and the fault.
    """
    folder = Folder.at(spark, path)
    prefix = qualify_path(spark, path)
    listing = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = listing.selectExpr(f"substr(path, {len(prefix) + 2}) AS archive")
    # Reading the files twice is cheaper than materializing or shuffling all unsegmented records.
    unsegmented = map_rows(
        archives, partial(_read_unsegmented_records, folder), RECORD_SCHEMA
    )
    segments = map_rows(archives, partial(_read_segments, folder), _SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "segment", "archive"
    )
    return unsegmented.union(
        map_rows(sorted_segments, _reassemble_segments, RECORD_SCHEMA)
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that a revisit refers to (null for other records)."""
    original_expr = f"struct({comma_join(map(quoted, columns))}) AS original"
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS key", original_expr
    )
    # To avoid skew, non-revisit records join on their own ID, prefixed with a space so it never matches.
    join_key = "if(record_type = 'revisit', refers_to, concat(' ', record_id))"
    return salted_join(
        records.drop("original"),
        responses.dropDuplicates(["key"]),
        ["key"],
        "left",
        [join_key],
        ["key"],
    )


def _assign_revisit_originals(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return each distinct row's `key` (also aliased as `own`), occurrence count (`copy`) and `original` row key."""
    is_long = f"octet_length({_PAYLOAD_EXPR}) >= {layout.revisit_bytes} AS is_long"
    captures = pages.selectExpr(
        f"{_KEY} AS key",
        "page_id",
        f"unhex(sha2({_PAYLOAD_EXPR}, 256)) AS digest",
        is_long,
    )
    captures = stored(
        aggregate(captures, captures.columns, copy="count(*)"), "captures"
    )
    payloads = aggregate(
        captures.where("is_long"),
        ["digest"],
        original="max(struct(page_id, key)).key",
        n="sum(copy)",
    )
    originals = stored(payloads.where("n > 1").drop("n"), "originals")
    revisit_plan = salted_join(captures, originals, ["digest"], never_null=["digest"])
    return stored(
        revisit_plan.selectExpr("key", "key AS own", "copy", "original"), "revisits"
    )


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_records(
    date: str, layout: ArchiveLayout, page: dict
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, a response record or the segments of a large response."""
    record_id = _make_record_id(date, page["own"], page["copy"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", safe=punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": _compute_payload_digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"] and record_id != (
        original_id := _make_record_id(date, page["original"], 0)
    ):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield serialize_record(fields | revisit_fields, _HTTP_HEADERS)
        return
    block = _HTTP_HEADERS + encode_chunked(page["payload"], layout.chunk_bytes)
    first, *rest = (
        block[offset : offset + layout.segment_bytes]
        for offset in range(0, len(block), layout.segment_bytes)
    )
    yield serialize_record(fields | {"WARC-Segment-Number": 1 if rest else None}, first)
    for segment_number, segment in enumerate(rest, start=2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        yield serialize_record(continuation_fields, segment)


def _write_files(
    folder: Folder, date: str, layout: ArchiveLayout, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write a partition to archives, compressing each record separately so readers can seek to any record."""
    records = chain.from_iterable(
        _build_page_records(date, layout, page) for page in pages
    )
    for file_index, first_record in enumerate(records):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(date, folder.root, name),
            "WARC-Date": date,
        }
        fields |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        target_path = posixpath.join(folder.root, name)
        temp_path = f"{target_path}.{uuid.uuid4().hex}.open"
        with folder.filesystem.open_output_stream(
            temp_path, buffer_size=1 << 20
        ) as file:
            bytes_written = file.write(
                zlib.compress(
                    serialize_record(fields, b"format: WARC File Format 1.1\r\n"),
                    wbits=31,
                )
            )
            for record in chain([first_record], records):
                bytes_written += file.write(
                    zlib.compress(record, layout.gzip_level, wbits=31)
                )
                if bytes_written >= layout.file_bytes:
                    break
        folder.filesystem.move(temp_path, target_path)
        yield {"archive": name}


def _read_raw_records(folder: Folder, archives: Iterator[dict]) -> Iterator[dict]:
    """Yield records as stored, without reassembly or decoding. Only segments have an `origin_id`."""
    for archive in archives:
        with folder.open(archive["archive"]) as file:
            try:
                for fields, block in read_records(
                    gzip.open(file) if archive["archive"].endswith(".gz") else file
                ):
                    record = archive | {
                        name: fields.get(field) for name, field in _TEXT_FIELDS.items()
                    }
                    record |= {
                        name: parse_int64(fields.get(field))
                        for name, field in _NUMBER_FIELDS.items()
                    }
                    if (
                        record["segment"] is not None
                        or record["record_type"] == "continuation"
                    ):
                        # An empty origin ID would shuffle segments of unrelated records into one task.
                        origin_id = fields.get(
                            "warc-segment-origin-id", record["record_id"]
                        )
                        record |= (
                            {"origin_id": origin_id}
                            if origin_id
                            else {"fault": "a segment names no origin"}
                        )
                    yield record | {"block": block}
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield archive | {"fault": f"the archive is damaged: {error}"}


def _read_unsegmented_records(
    folder: Folder, archives: Iterator[dict]
) -> Iterator[dict]:
    for record in _read_raw_records(folder, archives):
        if "origin_id" not in record:
            yield (
                record
                if "fault" in record
                else _decode_record(record, [record.pop("block")])
            )


def _read_segments(folder: Folder, archives: Iterator[dict]) -> Iterator[dict]:
    return (
        record
        for record in _read_raw_records(folder, archives)
        if "origin_id" in record
    )


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[dict]:
    for _, record_segments in groupby(segments, itemgetter("origin_id")):
        parts = [
            next(duplicates)
            for _, duplicates in groupby(
                record_segments, itemgetter("segment", "total_length", "block")
            )
        ]
        blocks = [part.pop("block") for part in parts]
        total_length = parts[-1]["total_length"]
        segment_numbers = [part["segment"] for part in parts]
        if len(set(segment_numbers)) < len(segment_numbers):
            yield parts[0] | {"fault": "two different segments have one number"}
        elif total_length is None or segment_numbers != list(range(1, len(parts) + 1)):
            yield parts[0] | {"fault": "a segment is missing"}
        elif total_length != sum(map(len, blocks)):
            yield parts[0] | {"fault": "the segments do not add up to the total length"}
        else:
            yield _decode_record(parts[0], blocks)


def _decode_record(record: dict, blocks: list[bytes]) -> dict:
    record["segments"] = len(blocks)
    if record["record_type"] == "revisit":
        return record
    payload = b"".join(blocks)
    if (record["content_type"] or "").lower().startswith("application/http"):
        try:
            payload = extract_http_payload(payload)
        except MalformedRecordError as error:
            return record | {"fault": str(error)}
    expected_digest = record["payload_digest"] or ""
    if re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != _compute_payload_digest(payload):
        return record | {"fault": "the payload does not match its digest"}
    return record | {"payload": payload}


def _compute_payload_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
