"""Helpers for building test inputs and comparing results. All places and prices in the tests are synthetic."""

import io
import math
import warnings
import zipfile
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyledger.config import RunConfig
from tidyledger.schema import FIELDS
from tidyledger.sources.tables import SCHEMAS

CONFIG = RunConfig(as_of_date=date(2026, 7, 18))
BASE_TIMESTAMP = datetime(2018, 1, 1, 12, tzinfo=UTC)

DEFAULT_SALE = {
    "month": "2016-01",
    "town": "TORVANE",
    "flat_type": "4 BED",
    "block": "19",
    "street_name": "MILL LANE",
    "storey_range": "07 TO 09",
    "floor_area_sqm": "90",
    "flat_model": "Atrium",
    "lease_commence_date": "1985",
    "remaining_lease": None,
    "resale_price": "450000",
}


def records(*overrides, source_file="a.csv"):
    """Build one raw record per dict of `DEFAULT_SALE` overrides, with row numbers starting at 2."""
    return [
        DEFAULT_SALE
        | {"source_file": source_file, "source_row_number": row_number}
        | override
        for row_number, override in enumerate(overrides, start=2)
    ]


def make_transactions(*overrides):
    """Build one typed transaction per dict of `DEFAULT_SALE` overrides, with IDs starting at 1."""
    typed_defaults = {
        "floor_area_sqm": 90.0,
        "lease_commence_date": 1985,
        "resale_price": 450000.0,
    }
    return [
        DEFAULT_SALE
        | typed_defaults
        | {"txn_id": txn_id, "month_date": date(2016, 1, 1)}
        | override
        for txn_id, override in enumerate(overrides, start=1)
    ]


def month(offset):
    """Return the first day of the month `offset` months after January 2012."""
    return date(2012 + offset // 12, offset % 12 + 1, 1)


def csv_bytes(*overrides, columns=FIELDS):
    """Return unquoted CSV bytes with a header and one record per dict of `DEFAULT_SALE` overrides."""
    lines = [
        columns,
        *(
            [(DEFAULT_SALE | override).get(name) or "" for name in columns]
            for override in overrides
        ),
    ]
    return "".join(",".join(line) + "\n" for line in lines).encode()


def zip_bytes(*members):
    """Build an in-memory ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts. `schema` is a DDL string or the name of a known table."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def append_to_table(data_dir, table_name, rows):
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, table_name),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def get_file_mtimes(directory):
    """Return a (path, modification time in nanoseconds) pair for every file under `directory`."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def column(result, name, by):
    """Return the values of column `name`, ordered by column `by`."""
    return [row[name] for row in sorted(collect_rows(result), key=lambda row: row[by])]


def select_columns(rows, *names):
    return [{name: row[name] for name in names} for row in collect_rows(rows)]


def _row_sort_key(row):
    values = (
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    )
    return repr([value for value in values if not isinstance(value, float)])


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
            or left != left
            and right != right
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring order. Floats may differ by a relative `tolerance`."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: value
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name], tolerance)
        }
        assert not mismatches, f"found {mismatches} in place of {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
