"""Parse each CSV file by its own header, using only Spark built-in functions.

The query plan does not grow with the number of files or layouts. Scanning never fails on a malformed file:
errors go in the `fault` column, and each job decides whether to fail, reject the file or ignore them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tidyledger.functions.text import literals
from tidyledger.operators.frames import with_columns
from tidyledger.operators.sizing import spread
from tidyledger.schema import FIELDS
from tidyledger.sources.csv_syntax import FIELD, UNCLOSED_QUOTE_PATTERN, RECORD
from tidyledger.sources.files import FileSet

# Strings that upstream tools write to represent a missing value.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CORRUPT_ARCHIVE = "is not a valid ZIP archive"
NOT_UTF8 = "is not UTF-8 text"
NO_HEADER = "has no header"
UNCLOSED_QUOTE = "leaves a quote open"
SURPLUS_FIELDS = "has a record with more fields than its header"

IS_RECORD = "source_row_number > 1"

# Header names to read, or a mapping from output columns to header names.
Fields = Sequence[str] | Mapping[str, str]

_RECORDS_PER_BLOCK = 1000


def scan_lines(
    files: FileSet, fields: Fields = FIELDS, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return the file keys, `fields` as strings, `source_file`, `source_row_number`, `header` and `fault`.

    Row 1 of a file is its header and the only row with `header` populated; `IS_RECORD` selects the
    data rows. Even an unreadable file produces a row, so that its `fault` is reported.
    """
    blocks_df = _parse_record_blocks(
        files, fields.values() if isinstance(fields, Mapping) else fields
    )
    records_df = blocks_df.selectExpr(
        "*",
        rf"posexplode_outer(regexp_extract_all(block, r'\G{RECORD}')) AS (place, record)",
    )
    fault_expr = f"""CASE
        WHEN contains(record, '"') AND record RLIKE r'{UNCLOSED_QUOTE_PATTERN}' THEN '{UNCLOSED_QUOTE}'
        WHEN size(cells) > size(names) THEN '{SURPLUS_FIELDS}'
        ELSE fault
    END"""
    field_exprs = {
        name: f"get(cells, places[{index}])" for index, name in enumerate(fields)
    }
    return with_columns(records_df, cells=_split_fields_expr("record")).selectExpr(
        *files.keys,
        *(
            f"if({expr} IN ({literals(null_markers)}), NULL, {expr}) AS {name}"
            for name, expr in field_exprs.items()
        ),
        f"{files.base_name} AS source_file",
        "first_row + place AS source_row_number",
        "if(first_row + place = 1, names, NULL) AS header",
        f"{fault_expr} AS fault",
    )


def read_records(
    files: FileSet, fields: Fields = FIELDS, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Read the records of all files in one pass. Any parse error fails the job with a message naming the file."""
    raise_error_expr = f"raise_error(concat({files.full_name}, ' ', fault))"
    lines_df = scan_lines(files, fields, null_markers)
    return lines_df.where(f"if(fault IS NULL, {IS_RECORD}, {raise_error_expr})").drop(
        "header", "fault"
    )


def _split_fields_expr(record_expr: str) -> str:
    """Build SQL that splits a record into unquoted fields. Most records have no quotes and need only a plain split."""
    unquote_expr = (
        r"""if(startswith(cell, '"'), regexp_replace(cell, r'\A"|"("?)', '$1'), cell)"""
    )
    quoted_split_expr = rf"transform(regexp_extract_all({record_expr} || ',', r'\G({FIELD}),'), cell -> {unquote_expr})"
    return f"""if(contains({record_expr}, '"'), {quoted_split_expr}, split({record_expr}, ',', -1))"""


def _parse_record_blocks(files: FileSet, fields: Iterable[str]) -> DataFrame:
    """Return record blocks with their first row number, header `names` and the indexes (`places`) of `fields`.

    Parts are parsed in the task that reads them. Only small inputs, which have too few splits, are repartitioned first.
    """
    parts_df = files.parts.where("records_before IS NOT NULL OR content IS NULL")
    has_bom = "byte_offset = 0 AND substr(content, 1, 3) = X'EFBBBF'"
    decoded_df = with_columns(
        parts_df, text=f"string(if({has_bom}, substr(content, 4), content))"
    )
    blocks = (
        rf"regexp_extract_all(text, r'\G(?:{RECORD}){{1,{_RECORDS_PER_BLOCK}}}+', 0)"
    )
    split_df = with_columns(
        decoded_df, blocks=f"if(is_valid_utf8(text), {blocks}, NULL)"
    )
    fault_expr = f"""CASE
        WHEN content IS NULL THEN '{CORRUPT_ARCHIVE}'
        WHEN blocks IS NULL THEN '{NOT_UTF8}'
        WHEN records_before + size(blocks) = 0 AND byte_offset + octet_length(content) = byte_length THEN '{NO_HEADER}'
    END"""
    header_expr = (
        rf"coalesce(string(header), regexp_extract(get(blocks, 0), r'\A{RECORD}'))"
    )
    with_header_df = split_df.selectExpr(
        *files.keys,
        "records_before",
        "blocks",
        f"{fault_expr} AS fault",
        f"{_split_fields_expr(header_expr)} AS names",
    )
    blocks = with_header_df.selectExpr(
        "*", "posexplode_outer(blocks) AS (place, block)"
    ).selectExpr(
        *files.keys,
        "fault",
        "names",
        "block",
        f"records_before + place * {_RECORDS_PER_BLOCK}L + 1 AS first_row",
    )
    blocks = spread(blocks, *files.keys, "first_row")
    return with_columns(
        blocks,
        places=f"transform(array({literals(fields)}), name -> int(array_position(names, name)) - 1)",
    )
