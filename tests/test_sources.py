"""Tests for reading directories and archives and for parsing CSV. The malformed files are synthetic."""

import csv
import io
import random
from codecs import BOM_UTF8
from collections import Counter

import pytest

from tests.brute_force import CsvFile, flatten_records, sha256
from tests.support import (
    CONFIG,
    BASE_TIMESTAMP,
    assert_same_rows,
    column,
    csv_bytes,
    make_df,
    select_columns,
    get_executed_plan,
    collect_rows,
    zip_bytes,
)
from tidyledger.operators.sizing import PART_BYTES
from tidyledger.plans.downloads import Preflight
from tidyledger.plans.intake import (
    Intake,
    NothingSelectedError,
    select_files,
    take_snapshot,
)
from tidyledger.plans.stages import standardize
from tidyledger.schema import FIELDS
from tidyledger.sinks.raw import read_snapshot, write_snapshot
from tidyledger.sources.archives import list_members, unpack_archives
from tidyledger.sources.csv_scan import read_records
from tidyledger.sources.csv_syntax import split_on_record_boundaries
from tidyledger.sources.files import FileSet, compute_checksums
from tidyledger.sources.folders import open_archives, open_input, write_files

VALID_CSV = csv_bytes({}, {})
OUT_OF_PERIOD_CSV = csv_bytes({"month": "2001-01"})
MISSING_COLUMNS_CSV = csv_bytes(
    {}, columns=[name for name in FIELDS if name not in ("town", "block")]
)


def make_source_files_df(spark, contents):
    rows = [
        {"path": path, "modified_at": BASE_TIMESTAMP, "content": content}
        for path, content in contents.items()
    ]
    return make_df(spark, rows, "source_files")


def make_packed_file_set(spark, contents):
    return FileSet.of_packed_folder(make_source_files_df(spark, contents))


def make_irregular_csv(seed, num_records):
    """Build a CSV with reordered, duplicate and extra columns, short records, blank lines and quoted newlines."""
    rng = random.Random(seed)
    header = rng.sample([*FIELDS, "town", "desk,\n counter", " month"], 12)
    values = [
        "",
        "NA",
        " NA",
        "x",
        "é,",
        '"',
        '""',
        "a\\",
        "\n",
        '\n"\n,',
        "\r\n\r\n",
        ',"',
        " pad ",
        "\n" * 90,
        "\0",
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    for row in [
        header,
        *(
            rng.choices(values, k=rng.choice([1, 5, 12, 12]))
            for _ in range(num_records)
        ),
    ]:
        buffer.write(line_ending * rng.choice([0, 0, 0, 2]))
        writer.writerow(row)
    return (
        rng.choice([b"", BOM_UTF8])
        + buffer.getvalue().removesuffix(rng.choice(["", line_ending])).encode()
    )


IRREGULAR_CSV_FILES = {
    f"lot {seed % 3}/_deep/100% a+b:{seed}.csv": make_irregular_csv(seed, seed * 3)
    for seed in range(12)
}


def test_csv_scan_matches_stdlib_without_python_udfs(spark):
    contents = IRREGULAR_CSV_FILES | {
        "several blocks.csv": make_irregular_csv(99, 2500)
    }
    records_df = read_records(
        make_packed_file_set(
            spark, contents | {"ignored.CSV": b"\xff", "ignored.csv.bak": b""}
        )
    )
    assert "Arrow" not in get_executed_plan(
        records_df
    ) and "Python" not in get_executed_plan(records_df)
    assert_same_rows(
        records_df,
        flatten_records(
            CsvFile(content, path=path) for path, content in contents.items()
        ),
    )


def test_quoting_starts_only_at_beginning_of_field(spark):
    records_df = read_records(
        make_packed_file_set(
            spark, {"a.csv": b'month,town\n5" pipe,x\n \t\n"a"b, "c\n'}
        )
    )
    assert_same_rows(
        select_columns(records_df, "month", "town"),
        [{"month": '5" pipe', "town": "x"}, {"month": "ab", "town": ' "c'}],
    )


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_split_is_lossless_and_tracks_offsets(size):
    for content in IRREGULAR_CSV_FILES.values():
        parts = list(split_on_record_boundaries(io.BytesIO(content), size))
        assert b"".join(part["content"] for part in parts) == content
        for part in parts:
            prefix = CsvFile(content[: part["byte_offset"]], path="")
            assert part["records_before"] == len(prefix.records) + (
                prefix.header is not None
            )


@pytest.mark.parametrize("part_bytes", [37, 1 << 20])
def test_directory_read_in_byte_ranges_round_trips_through_snapshot(
    spark, tmp_path, set_limit, part_bytes
):
    set_limit(PART_BYTES, part_bytes)
    input_dir = tmp_path / "in 100%"
    write_files(
        FileSet.of_rows(
            make_source_files_df(
                spark,
                IRREGULAR_CSV_FILES | {"top.csv": VALID_CSV, "notes.txt": b"\xff"},
            )
        ),
        str(input_dir),
    )
    files = open_input(spark, str(input_dir))
    contents = IRREGULAR_CSV_FILES | {"top.csv": VALID_CSV}
    assert_same_rows(
        read_records(files),
        flatten_records(
            CsvFile(content, path=path) for path, content in contents.items()
        ),
    )

    write_snapshot(files, str(tmp_path / "raw"))
    snapshot = read_snapshot(spark, str(tmp_path / "raw"))
    assert (snapshot.parts.count() > len(contents)) == (part_bytes == 37)
    assert column(compute_checksums(snapshot), "sha256", by="path") == [
        sha256(contents[path]) for path in sorted(contents)
    ]
    write_files(snapshot, str(tmp_path / "again"))
    assert {
        path: (tmp_path / "again" / path).read_bytes() for path in contents
    } == contents


def test_small_file_listing_does_not_trigger_small_input_plan(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(VALID_CSV)
    assert "hashpartitioning(month_date" not in get_executed_plan(
        standardize(read_records(open_input(spark, str(tmp_path))))
    )


def test_only_large_packed_files_are_split_and_shuffled(spark, as_if_huge, set_limit):
    set_limit(PART_BYTES, 2000)
    files = make_packed_file_set(spark, IRREGULAR_CSV_FILES)
    part_counts = Counter(row["path"] for row in collect_rows(files.parts))
    assert max(part_counts.values()) > 1 and all(
        part_counts[path] == 1
        for path, data in IRREGULAR_CSV_FILES.items()
        if len(data) <= 2000
    )
    assert get_executed_plan(read_records(files)).count("Exchange") == 1
    assert_same_rows(
        read_records(files),
        flatten_records(
            CsvFile(content, path=path) for path, content in IRREGULAR_CSV_FILES.items()
        ),
    )


@pytest.mark.parametrize("name", ["a.csv", "a.zip"])
def test_unclosed_quote_is_reported_without_buffering_rest_of_file(
    spark, tmp_path, set_limit, name
):
    set_limit(PART_BYTES, 1000)
    content = VALID_CSV + b'2016-01,"never closed\n' + b"2016-01,more\n" * 10_000
    (tmp_path / name).write_bytes(
        content if name == "a.csv" else zip_bytes(("a.csv", content))
    )
    files = open_input(spark, str(tmp_path / name))
    parts = column(files.parts, "content", by="byte_offset")
    assert b"".join(parts) == content and max(map(len, parts)) < 1100
    with pytest.raises(ValueError, match="leaves a quote open"):
        Intake(files, CONFIG).require_runnable()


def test_quoted_field_can_exceed_part_size():
    long_record = b'"' + b"line\n" * 50_000 + b'",x\n'
    parts = [
        part["content"]
        for part in split_on_record_boundaries(io.BytesIO(long_record + b"next\n"), 100)
    ]
    assert parts == [long_record, b"next\n"]


def test_single_file_input_extension_is_case_insensitive(spark, tmp_path, set_limit):
    set_limit(PART_BYTES, 500)
    (tmp_path / "a.ZIP").write_bytes(
        zip_bytes(
            *IRREGULAR_CSV_FILES.items(), ("other.CSV", VALID_CSV), ("folder.csv/", b"")
        )
    )
    (tmp_path / "b.CSV").write_bytes(VALID_CSV)
    expected = flatten_records(
        CsvFile(content, path="a.ZIP", member_path=name)
        for name, content in IRREGULAR_CSV_FILES.items()
    )
    assert_same_rows(read_records(open_input(spark, str(tmp_path / "a.ZIP"))), expected)
    assert_same_rows(
        read_records(open_input(spark, str(tmp_path / "b.CSV"))),
        CsvFile(VALID_CSV, path="b.CSV").records,
    )


def test_archive_directory_is_read_recursively(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no ZIP archive"):
        open_archives(spark, str(tmp_path))
    (tmp_path / "deep").mkdir()
    (tmp_path / "loose.csv").write_bytes(VALID_CSV)
    archive_paths = ["a.zip", "deep/b.ZIP"]
    for path in archive_paths:
        (tmp_path / path).write_bytes(zip_bytes(("x/sales.csv", VALID_CSV)))
    expected = flatten_records(
        CsvFile(VALID_CSV, path=path, member_path="x/sales.csv")
        for path in archive_paths
    )
    assert_same_rows(read_records(open_archives(spark, str(tmp_path))), expected)
    with pytest.raises(NotADirectoryError):
        open_archives(spark, str(tmp_path / "a.zip"))


def test_invalid_input_paths_are_rejected(spark, tmp_path):
    (tmp_path / "notes.txt").write_bytes(VALID_CSV)
    (tmp_path / "fake.zip").write_bytes(b"PK")
    with pytest.raises(FileNotFoundError, match="no input"):
        open_input(spark, str(tmp_path / "missing"))
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        open_input(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        select_files(make_packed_file_set(spark, {"notes.txt": VALID_CSV}), CONFIG)
    with pytest.raises(ValueError, match="neither"):
        open_input(spark, str(tmp_path / "notes.txt"))
    with pytest.raises(ValueError, match="fake.zip is not a valid ZIP archive"):
        Intake(open_input(spark, str(tmp_path / "fake.zip")), CONFIG).require_runnable()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the target folder"):
        write_files(
            make_packed_file_set(spark, {"../escape.csv": VALID_CSV}),
            str(tmp_path / "out"),
        )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"", "has no header"),
        (BOM_UTF8 + b"\r\n\n", "has no header"),
        (VALID_CSV + b"\xe9", "is not UTF-8"),
        (b'month,"town', "leaves a quote open"),
        (VALID_CSV + b'2016-01,"x""\n', "leaves a quote open"),
        (b"month\n2016-01,\n", "has a record with more fields"),
    ],
)
def test_malformed_file_fails_scan_with_path_in_error(spark, content, message):
    with pytest.raises(Exception, match=f"deep/bad.csv {message}"):
        read_records(
            make_packed_file_set(
                spark, {"good.csv": VALID_CSV, "deep/bad.csv": content}
            )
        ).count()


def test_only_selected_files_must_pass_validation(spark, tmp_path):
    unselected = {"early.csv": b"month\n2001-01,surplus\nbad\n", "header.csv": b"month"}
    assert (
        Intake(make_packed_file_set(spark, unselected | {"a.csv": VALID_CSV}), CONFIG)
        .require_runnable()
        .accepted.master.count()
        == 2
    )
    with pytest.raises(NothingSelectedError):
        Intake(make_packed_file_set(spark, unselected), CONFIG).require_runnable()
    with pytest.raises(NothingSelectedError):
        take_snapshot(
            make_packed_file_set(spark, unselected), str(tmp_path / "raw"), CONFIG
        )
    with pytest.raises(ValueError, match="b.csv lacks required columns: block, town"):
        Intake(
            make_packed_file_set(
                spark, {"a.csv": VALID_CSV, "b.csv": MISSING_COLUMNS_CSV}
            ),
            CONFIG,
        ).require_runnable()
    with pytest.raises(ValueError, match="b.csv has no month column"):
        select_files(
            make_packed_file_set(spark, {"a.csv": VALID_CSV, "b.csv": b"Month\n"}),
            CONFIG,
        )


def test_duplicate_archive_member_names_keep_last_entry(spark):
    nested_archive = zip_bytes(("c.csv", VALID_CSV))
    archive = zip_bytes(
        ("z/b.csv", OUT_OF_PERIOD_CSV),
        ("a.csv", OUT_OF_PERIOD_CSV),
        ("z/b.csv", VALID_CSV),
        ("inner.zip", nested_archive),
    )
    archives_df = make_source_files_df(
        spark, {"one.bin": archive, "empty.zip": zip_bytes()}
    )
    assert column(list_members(archives_df), "sha256", by="position") == [
        sha256(OUT_OF_PERIOD_CSV),
        sha256(VALID_CSV),
    ]
    assert read_records(unpack_archives(archives_df)).count() == 3
    with pytest.raises(Exception, match="cut.zip is not a valid ZIP archive"):
        list_members(make_source_files_df(spark, {"cut.zip": archive[:-30]})).collect()


def test_preflight_returns_first_matching_status(spark):
    corrupt_zip = bytearray(zip_bytes(("a.csv", VALID_CSV)))
    corrupt_zip[60] ^= 0xFF
    cases = [
        ("a.txt", None, "NOT_FOUND"),
        ("a.txt", VALID_CSV, "UNSUPPORTED"),
        ("a.zip", VALID_CSV, "BAD_ARCHIVE"),
        ("a.zip", bytes(corrupt_zip), "BAD_ARCHIVE"),
        ("a.csv", b"", "UNREADABLE"),
        (
            "a.zip",
            zip_bytes(("a.csv", b"town\n"), ("b.csv", OUT_OF_PERIOD_CSV + b"\xff")),
            "UNREADABLE",
        ),
        ("a.zip", zip_bytes(("a.csv", VALID_CSV), ("b.csv", b"")), "UNREADABLE"),
        (
            "a.zip",
            zip_bytes(("a.csv", VALID_CSV), ("b.csv", b"<html>")),
            "NO_MONTH_COLUMN",
        ),
        ("a.zip", zip_bytes(("a.CSV", VALID_CSV)), "NOTHING_IN_PERIOD"),
        ("a.csv", b"month\n2001-01,surplus\n", "NOTHING_IN_PERIOD"),
        ("a.csv", b"month\n2016-01,surplus\n", "SURPLUS_FIELDS"),
        (
            "a.ZIP",
            zip_bytes(("a.csv", VALID_CSV), ("b.csv", b"month\n2001-01\n")),
            "OK",
        ),
        ("a.Csv", VALID_CSV, "OK"),
        (
            "a.zip",
            zip_bytes(
                ("a.csv", MISSING_COLUMNS_CSV),
                ("b.csv", csv_bytes({}, columns=FIELDS[:-1])),
            ),
            "MISSING_COLUMNS",
        ),
    ]
    downloads = [
        {
            "download_id": index,
            "path": path,
            "fetched_at": BASE_TIMESTAMP,
            "content": content,
        }
        for index, (path, content, _) in enumerate(cases)
    ]
    statuses = collect_rows(
        Preflight(make_df(spark, downloads, "source_downloads"), CONFIG).statuses
    )
    assert column(statuses, "status", by="download_id") == [
        status for _, _, status in cases
    ]
    expected_missing = [[]] * (len(cases) - 1) + [["block", "resale_price", "town"]]
    assert column(statuses, "missing_columns", by="download_id") == expected_missing
