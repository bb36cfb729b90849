"""Edge-case rows that the query tests append to each table. All are synthetic, and most are deliberately corrupted."""

import math
from datetime import UTC, date, datetime, timedelta

from tests.support import (
    BASE_TIMESTAMP,
    csv_bytes,
    records,
    make_transactions,
    zip_bytes,
)
from tidyledger.schema import FIELDS, NUMBER_FIELDS

_TEXT_COLUMNS = (
    "town",
    "flat_type",
    "block",
    "street_name",
    "flat_model",
    "remaining_lease",
)
_TEXT_VALUES = [
    None,
    "",
    " ",
    "\x1c",
    "\x85a\x85",
    "a​b",
    "😀",
    "￮",
    "NA",
    '"',
    "a,b",
    "a\\",
    "'",
    "|",
    "x" * 300,
]
_NUMBER_VALUES = [
    None,
    "1e2",
    ".5",
    "5.",
    "+90",
    "-0",
    "1e15",
    "00090",
    " 90\t",
    "1e400",
    "0x10",
    "--1",
    "１",
    "90\xa0",
]
_MONTH_VALUES = [
    None,
    "",
    "0001-01",
    " 0001-01",
    " 9999-12",
    "2012-1",
    "2016-12 ",
    "2012-01\n",
    " 1582-10",
    "0000-01",
]
_STOREY_VALUES = [
    None,
    ".5 TO .1",
    "-1 TO -2",
    "1. TO 0.",
    "9",
    "00 TO 00",
    "99 TO 99",
    "1e TO 0",
    "07 to\t09",
]

_TEXT_OVERRIDES = [{name: text} for name in _TEXT_COLUMNS for text in _TEXT_VALUES] + [
    {"storey_range": text} for text in _STOREY_VALUES
]
_RECORD_OVERRIDES = [
    *_TEXT_OVERRIDES,
    *({name: text} for name in NUMBER_FIELDS for text in _NUMBER_VALUES),
    *({"month": text} for text in _MONTH_VALUES),
    dict.fromkeys(FIELDS),
    *({"resale_price": str(400000 + step % 7)} for step in range(40)),
]
_TRANSACTION_OVERRIDES = [
    *_TEXT_OVERRIDES,
    *(
        {"resale_price": price}
        for price in (math.inf, -math.inf, math.nan, None, -0.0, 0.0, 0.1, 1e12)
    ),
    *(
        {"floor_area_sqm": area}
        for area in (math.inf, math.nan, None, -0.0, 0.0, 0.1, 1e9)
    ),
    *(
        {"lease_commence_date": year}
        for year in (-(2**63), -1, 1, 9999, 10000, 2**63 - 1)
    ),
    *(
        {"month_date": day}
        for day in (
            None,
            date(1, 1, 9),
            date(1969, 12, 1),
            date(2016, 1, 31),
            date(9999, 12, 31),
        )
    ),
    {"txn_id": -(2**63)},
    {"txn_id": 2**63 - 1},
]
_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    BASE_TIMESTAMP,
    datetime(2060, 1, 1, tzinfo=UTC),
]

_SALES_CSV = csv_bytes(
    {}, {}, {"block": "7"}, {"month": "soon"}, {"month": "2001-01"}, {"town": "NA"}
)
_REPRICED_CSV = csv_bytes(
    {}, {"resale_price": "1"}, {"block": "8"}, columns=FIELDS[::-1]
)
_ZIP_ARCHIVE = zip_bytes(
    ("é/.csv", _REPRICED_CSV),
    ("../header.csv", b"month\n"),
    ("é/.csv", _SALES_CSV),
    ("b.CSV", b"\xff"),
)
_DOWNLOADS = [
    (".CSV", content)
    for content in (
        _SALES_CSV,
        _SALES_CSV,
        b"",
        None,
        _REPRICED_CSV,
        _SALES_CSV + b'"',
        _SALES_CSV,
    )
]
_DOWNLOADS += [
    ("😀.Zip", content)
    for content in (
        _ZIP_ARCHIVE,
        _ZIP_ARCHIVE[:-9],
        zip_bytes(),
        zip_bytes(("a.csv", _REPRICED_CSV)),
    )
]

_EXTREME_CONFIG = {
    "config_id": -1,
    "start_month": "2016-01",
    "end_month": "2016-01",
    "lease_years": 2**31 - 1,
    "minimum_category_frequency": -1,
    "anomaly_iqr_multiplier": 0.0,
    "as_of_date": date(1985, 1, 1),
}

EDGE_CASE_ROWS = {
    "resale_records": records(*_RECORD_OVERRIDES, source_file="😀")
    + records(*_RECORD_OVERRIDES[::2], source_file="￮"),
    # These rows reuse the source file and row numbers of existing records, and each is delivered twice.
    "resale_deliveries": [
        row | {"published_at": _TIMESTAMPS[row["source_row_number"] % 3]}
        for row in records(*_RECORD_OVERRIDES[::-1], source_file="￮") * 2
    ],
    "flat_transactions": make_transactions(
        *(
            {"txn_id": -index} | row
            for index, row in enumerate(_TRANSACTION_OVERRIDES, 1)
        )
    ),
    "source_files": [
        {"path": path, "modified_at": BASE_TIMESTAMP, "content": _SALES_CSV}
        for path in (
            ".csv",
            "_odd/.hidden.csv",
            "a:b*[1]{2}.csv",
            "😀/é.csv",
            "back\\slash.csv",
        )
    ],
    "source_archives": [
        {"path": path, "modified_at": BASE_TIMESTAMP, "content": content}
        for path, content in [("😀", _ZIP_ARCHIVE), ("", zip_bytes())]
    ],
    "source_downloads": [
        {
            "download_id": -index,
            "path": path,
            "fetched_at": BASE_TIMESTAMP + timedelta(index // 2),
            "content": content,
        }
        for index, (path, content) in enumerate(_DOWNLOADS, 1)
    ],
    "run_configs": [
        _EXTREME_CONFIG,
        _EXTREME_CONFIG | {"config_id": -2, "minimum_category_frequency": 10**9},
    ],
}
