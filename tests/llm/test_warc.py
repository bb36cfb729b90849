"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted records."""

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm.corpora import write_data_dir, random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_rows, collect_rows
from tidyledger.llm.queries import warc_round_trip
from tidyledger.llm.warc import (
    ArchiveLayout,
    read_archives,
    with_originals,
    write_archives,
)
from tidyledger.llm.warc_format import (
    MalformedRecordError,
    extract_http_payload,
    serialize_record,
)

CAPTURE_TIME = datetime(2020, 1, 1, 12, tzinfo=UTC)
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def make_pages(spark, *pairs):
    rows = [
        {
            "page_id": n,
            "url": n and f"http://example.com/é {n}\r\nWARC-Type: x",
            "html": html,
        }
        for n, html in pairs
    ]
    return make_df(spark, rows, "page_id bigint, url string, html string")


def reference_report(rows):
    max_id_by_html = {
        row["html"]: row["page_id"]
        for row in sorted(rows, key=lambda row: row["page_id"])
    }
    for row in rows:
        payload = (row["html"] or "").encode()
        is_revisit = (
            len(payload) >= 1000 and max_id_by_html[row["html"]] != row["page_id"]
        )
        yield {
            "page_id": row["page_id"],
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": max_id_by_html[row["html"]] if is_revisit else None,
        }


def make_segment(origin_id, number, block, total=None, **extra_headers):
    record_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}/{number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    record_headers = (
        {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
        if number == 1
        else record_headers
    )
    segment_headers = {
        "WARC-Target-URI": origin_id,
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total,
    }
    return serialize_record(record_headers | segment_headers | extra_headers, block)


def test_round_trip_preserves_every_page(spark, corpus_dir):
    assert_same_rows(
        warc_round_trip(spark, corpus_dir).drop("segments"),
        reference_report(read_rows(corpus_dir, "pages")),
    )


def test_only_large_duplicate_payloads_become_revisits(spark, tmp_path, at_any_size):
    texts = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        random_text(0, 200_000),
        "0\r\n\r\nWARC/1.1\r\n\r\n",
    ] * 2 + ["y" * 2000] * 60
    pages_df = make_pages(spark, *enumerate(texts, start=1))
    result = warc_round_trip(spark, write_data_dir(tmp_path, pages_df, "pages"))
    assert_same_rows(result.drop("segments"), reference_report(collect_rows(pages_df)))


def test_handles_segments_across_files_duplicate_rows_and_null_ids(spark, tmp_path):
    pages = [
        (3, random_text(1, 300)),
        (3, random_text(1, 300)),
        (None, random_text(1, 300)),
        (None, "😀" * 90),
        (None, "😀" * 90),
    ]
    layout = ArchiveLayout(chunk_bytes=7, segment_bytes=50, file_bytes=2000)
    path = tmp_path / "a folder + more"
    write_archives(
        with_conflicting_columns(make_pages(spark, *pages), "original", "payload"),
        str(path),
        CAPTURE_TIME,
        layout,
    )
    assert len(list(path.glob("*.warc.gz"))) > 5 and not list(path.glob("*.open"))
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in path.iterdir()
    )

    records = collect_rows(
        with_originals(
            read_archives(spark, str(path)).where("record_type <> 'warcinfo'"),
            ["payload"],
        )
    )
    assert Counter(
        (row["page_id"], (row["original"] or row)["payload"].decode())
        for row in records
    ) == Counter(pages)
    assert Counter(row["record_type"] for row in records) == {
        "response": 3,
        "revisit": 2,
    }
    escaped_uri = "http://example.com/%C3%A9%203%0D%0AWARC-Type:%20x"
    assert {row["target_uri"] for row in records} == {"about:blank", escaped_uri}
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark), str(path), CAPTURE_TIME)


def test_skewed_duplicate_rows_are_spread_across_write_tasks(
    spark, tmp_path, as_if_huge
):
    write_archives(
        make_pages(spark, *[(None, "x" * 1000)] * 6000),
        f"{tmp_path}/archives",
        CAPTURE_TIME,
    )
    records = (
        read_archives(spark, f"{tmp_path}/archives")
        .where("record_type <> 'warcinfo'")
        .collect()
    )
    assert Counter(row.record_type for row in records) == {
        "response": 1,
        "revisit": 5999,
    }
    assert len({row.record_id for row in records}) == 6000
    assert max(Counter(row.archive for row in records).values()) < len(records) / 5


def test_reports_corruption_per_record(spark, tmp_path):
    bad_digest = {"WARC-Payload-Digest": "sha1:" + "A" * 32}
    first = [
        make_segment("whole", 3, b"c", 3),
        make_segment("gap", 1, b"a"),
        make_segment("short", 1, b"a"),
        make_segment("open", 1, b"a"),
    ]
    first += [
        make_segment("whole", 2, b"b"),
        make_segment("clash", 1, b"a"),
        make_segment("clash", 1, b"x"),
    ]
    second = [
        make_segment("whole", 2, b"b"),
        make_segment("whole", 1, b"a"),
        make_segment("gap", 3, b"c", 3),
    ]
    second += [make_segment("short", 2, b"b", 3), make_segment("orphan", 2, b"b", 2)]
    second += [
        make_segment("clash", 2, b"b", 2),
        make_segment("altered", 1, b"a", **bad_digest),
        make_segment("altered", 2, b"b", 2),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(first) + serialize_record({}, b"cut short")[:-9]
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))
    (tmp_path / "three.warc.gz").write_bytes(b"not gzip")
    records = {
        row["target_uri"] or row["archive"]: row
        for row in collect_rows(read_archives(spark, str(tmp_path)))
    }
    assert {
        name: row["payload"] or row["fault"].partition(":")[0]
        for name, row in records.items()
    } == {
        "whole": b"abc",
        "gap": "a segment is missing",
        "open": "a segment is missing",
        "orphan": "a segment is missing",
        "short": "the segments do not add up to the total length",
        "clash": "two different segments have one number",
        "altered": "the payload does not match its digest",
        "one.warc": "the archive is damaged",
        "three.warc.gz": "the archive is damaged",
    }


@pytest.mark.parametrize("origin", [None, ""])
def test_segments_without_origin_id_are_not_reassembled(spark, tmp_path, origin):
    (tmp_path / "one.warc").write_bytes(make_segment(origin, 1, b"a"))
    (tmp_path / "two.warc").write_bytes(
        make_segment(origin, 2, b"b", 2, **{"WARC-Record-ID": origin})
    )
    records = collect_rows(read_archives(spark, str(tmp_path)))
    assert sorted(
        (row["archive"], row["payload"], row["fault"]) for row in records
    ) == [
        ("one.warc", None, "a segment names no origin"),
        ("two.warc", None, "a segment names no origin"),
    ]


def test_payload_excludes_chunk_extensions_and_trailers():
    body = b"2;a=b\r\nhi\r\nA \r\n\r\n0\r\n\r\n789\r\n00\r\nLate: 1\r\n\r\n"
    assert extract_http_payload(CHUNKED_HEADERS + body) == b"hi\r\n0\r\n\r\n789"
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n2\r\nhi") == b"2\r\nhi"


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nhi\r\n", b"1\r\nhi\r\n0\r\n", b"x\r\n", b"f" * 40 + b"\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_round_trip_handles_empty_table(spark, tmp_path):
    assert (
        collect_rows(
            warc_round_trip(spark, write_data_dir(tmp_path, make_pages(spark), "pages"))
        )
        == []
    )
