"""The CSV members of ZIP archives, unpacked inside tasks and never to a local disk."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame

from tidyledger.functions.text import base_name
from tidyledger.operators.frames import with_columns
from tidyledger.operators.sizing import PART_BYTES, spread
from tidyledger.sources.csv_syntax import split_on_record_boundaries
from tidyledger.sources.files import (
    PART_SCHEMA,
    FileSet,
    flat_map,
    split_into_parts,
    build_output_schema,
)

# What the standard library raises for damaged, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


def _csv_members(archive: ZipFile) -> list[ZipInfo]:
    """Members ending in '.csv' by name; of equal names, the last entry."""
    return [
        archive.getinfo(name)
        for name in sorted(set(archive.namelist()))
        if name.endswith(".csv")
    ]


def read_member_parts(
    source: BinaryIO, part_bytes: int, share: slice = slice(None)
) -> Iterator[dict]:
    """The parts of a `share` of an archive's CSV members. Damage shows as one part without content."""
    # An I/O error means damage only for bytes in memory; from storage it must fail the task, to be retried.
    damage = (
        (*_CORRUPT_ARCHIVE_ERRORS, OSError)
        if isinstance(source, io.BytesIO)
        else _CORRUPT_ARCHIVE_ERRORS
    )
    try:
        with ZipFile(source) as archive:
            for member in _csv_members(archive)[share]:
                with archive.open(member) as stream:
                    for part in split_on_record_boundaries(stream, part_bytes):
                        yield {
                            "member_path": member.filename,
                            "byte_length": member.file_size,
                            **part,
                        }
    except damage:
        yield {"member_path": None, "content": None}


def unpack_archives(archives: DataFrame, keys: tuple[str, ...] = ("path",)) -> FileSet:
    """The CSV members of the archives held in `content`, one archive per row."""
    part_bytes = PART_BYTES.of(archives.sparkSession)

    def expand(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for part in read_member_parts(io.BytesIO(row["content"]), part_bytes):
                yield row | part

    kept = [name for name in archives.columns if name != "content"]
    members = partial(
        flat_map,
        expand=expand,
        schema=build_output_schema(
            archives, kept, f"member_path string, {PART_SCHEMA}"
        ),
    )
    member_keys = (*keys, "member_path")
    return FileSet(
        split_into_parts(spread(archives, *keys), member_keys, members, members),
        member_keys,
    )


def _describe_members(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        try:
            with ZipFile(io.BytesIO(row["content"])) as archive:
                for position, member in enumerate(_csv_members(archive), start=1):
                    with archive.open(member) as stream:
                        digest = hashlib.file_digest(stream, "sha256").hexdigest()
                    yield {
                        "path": row["path"],
                        "member_path": member.filename,
                        "position": position,
                        "byte_length": member.file_size,
                        "sha256": digest,
                    }
        except (*_CORRUPT_ARCHIVE_ERRORS, OSError) as error:
            raise ValueError(f"{row['path']} is not a valid ZIP archive") from error


def list_members(archives: DataFrame) -> DataFrame:
    """Name, position, size and checksum of every CSV member. A damaged archive fails the job."""
    described = "member_path string, position int, byte_length bigint, sha256 string"
    archives = archives.selectExpr("path", "content")
    members = flat_map(
        archives, _describe_members, build_output_schema(archives, ["path"], described)
    )
    return with_columns(members, source_file=base_name("member_path"))
