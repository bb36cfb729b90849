"""Row-by-row Python reference implementation of the cleaning job, for results that SQL cannot express."""

import csv
import hashlib
import io
import math
import re
import statistics
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from tidyledger.schema import (
    DOMAIN_FIELDS,
    FIELDS,
    LEASE_COLUMNS,
    NUMBER_FIELDS,
    SALE_KEY,
    UPPER_CASE_FIELDS,
)
from tidyledger.sources.csv_scan import NULL_MARKERS

REQUIRED = set(FIELDS) - {"remaining_lease"}
CHECKS = dict.fromkeys(
    [
        "reconciled",
        "anomalies_retained_in_cleaned",
        "hash_cardinality_preserved",
        "cleaned_has_no_duplicate_keys",
    ],
    True,
)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def parse_month(text):
    parts = re.fullmatch("([0-9]{4})-([0-9]{1,2})", text or "")
    return (
        date(int(parts[1]), int(parts[2]), 1)
        if parts and int(parts[1]) and 1 <= int(parts[2]) <= 12
        else None
    )


def parse_number(text):
    try:
        return (
            float(text)
            if re.fullmatch(r"[-+.0-9eE\t-\r ]+", text or "")
            and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def in_period(month, config):
    return month is not None and parse_month(
        config.start_month
    ) <= month <= parse_month(config.end_month)


def bounds(values, multiplier=1.5):
    q1, _, q3 = statistics.quantiles(
        values * 2 if len(values) == 1 else values, method="inclusive"
    )
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def is_out_of_bounds(value, lower, upper):
    return not (
        lower <= value <= upper
        or math.isclose(value, lower)
        or math.isclose(value, upper)
    )


class CsvFile:
    """A CSV file parsed with the standard library."""

    def __init__(self, content, **origin):
        self.content, self.origin = content, origin
        self.name = (origin.get("member_path") or origin["path"]).split("/")[-1]
        try:
            reader = csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            )
            self.header, *lines = [line for line in reader if line]
        except (ValueError, csv.Error):
            self.header, lines = None, []
        self.has_surplus = any(len(line) > len(self.header) for line in lines)
        self.records = [
            origin
            | {name: self._cell(line, name) for name in FIELDS}
            | {"source_file": self.name, "source_row_number": row_number}
            for row_number, line in enumerate(lines, start=2)
        ]

    def _cell(self, line, name):
        cells = [
            cell for column_name, cell in zip(self.header, line) if column_name == name
        ]
        return cells[0] if cells and cells[0] not in NULL_MARKERS else None

    def is_selected(self, config):
        return any(
            in_period(parse_month(record["month"]), config) for record in self.records
        )


def read_folder_files(rows):
    return [
        CsvFile(row["content"], path=row["path"])
        for row in rows
        if row["path"].endswith(".csv")
    ]


def read_archive_members(row):
    archive = zipfile.ZipFile(io.BytesIO(row["content"]))
    contents = {
        info.filename: archive.read(info)
        for info in archive.infolist()
        if info.filename.endswith(".csv")
    }
    return [
        CsvFile(contents[name], path=row["path"], member_path=name)
        for name in sorted(contents)
    ]


def flatten_records(files):
    return [record for file in files for record in file.records]


def preflight(download, config):
    """Return a download's preflight status and its selected files."""
    suffix = download["path"][-4:].lower()
    if download["content"] is None:
        return "NOT_FOUND", []
    if suffix not in (".csv", ".zip"):
        return "UNSUPPORTED", []
    try:
        files = (
            read_archive_members(download)
            if suffix == ".zip"
            else [CsvFile(download["content"], path=download["path"])]
        )
    except (zipfile.BadZipFile, zlib.error):
        return "BAD_ARCHIVE", []
    selected = [file for file in files if file.is_selected(config)]
    status_conditions = {
        "UNREADABLE": any(file.header is None for file in files),
        "NO_MONTH_COLUMN": any("month" not in (file.header or ()) for file in files),
        "NOTHING_IN_PERIOD": not selected,
        "SURPLUS_FIELDS": any(file.has_surplus for file in selected),
        "MISSING_COLUMNS": any(REQUIRED - set(file.header) for file in selected),
        "OK": True,
    }
    return (
        next(status for status, applies in status_conditions.items() if applies),
        selected,
    )


def _file_key(record):
    return record.get("path", ""), record.get("member_path", ""), record["source_file"]


def stage_records(records, config):
    selected_files = {
        _file_key(record)
        for record in records
        if in_period(parse_month(record["month"]), config)
    }
    return [
        record
        for record in sorted(
            records, key=lambda record: (_file_key(record), record["source_row_number"])
        )
        if _file_key(record) in selected_files
        and (
            parse_month(record["month"]) is None
            or in_period(parse_month(record["month"]), config)
        )
    ]


def standardize_record(record):
    row = dict(record)
    for name in FIELDS:
        if name in NUMBER_FIELDS:
            row[name] = parse_number(row[name])
        elif row[name] is not None:
            row[name] = " ".join(
                (row[name].upper() if name in UPPER_CASE_FIELDS else row[name]).split()
            )
    if row["lease_commence_date"] is not None:
        year = Decimal(record["lease_commence_date"])
        row["lease_commence_date"] = (
            int(year) if abs(year) < 2**63 and year % 1 == 0 else None
        )
    return row | {"month_date": parse_month(row["month"])}


def _get_failure_reasons(row, category_counts, config):
    storey_range = row["storey_range"] or ""
    lower = parse_number(storey_range[:2])
    upper = parse_number(storey_range[-2:])
    violations = {
        "INVALID_MONTH_FORMAT": row["month_date"] is None,
        "MONTH_OUT_OF_SCOPE": row["month_date"]
        and not in_period(row["month_date"], config),
        **{
            f"INVALID_{name.upper()}": row[name] is None
            or category_counts[name, row[name].upper()]
            < config.minimum_category_frequency
            for name in DOMAIN_FIELDS
        },
        "INVALID_STOREY_RANGE": not re.fullmatch("[0-9]{2} TO [0-9]{2}", storey_range),
        "INVALID_STOREY_ORDER": None not in (lower, upper) and lower > upper,
        "INVALID_BLOCK": not re.search("[0-9]", row["block"] or ""),
        "MISSING_STREET_NAME": not row["street_name"],
        "INVALID_FLOOR_AREA": (row["floor_area_sqm"] or 0) <= 0,
        "INVALID_LEASE_COMMENCE_YEAR": not 0
        < (row["lease_commence_date"] or 0)
        <= config.as_of_date.year,
        "INVALID_RESALE_PRICE": (row["resale_price"] or 0) <= 0,
    }
    return "|".join(code for code, applies in violations.items() if applies)


def _compute_lease_columns(row, config):
    elapsed_months = (
        (config.as_of_date.year - row["lease_commence_date"]) * 12
        + config.as_of_date.month
        - 1
    )
    years, months = divmod(max(config.lease_years * 12 - elapsed_months, 0), 12)
    return dict(
        zip(
            LEASE_COLUMNS,
            [
                years,
                months,
                f"{years} years {months:02} months",
                str(config.as_of_date),
            ],
        )
    )


class ReferenceRun:
    """The expected contents of each output zone after running the job on raw records."""

    def __init__(self, records, config):
        self.staging = stage_records(records, config)
        rows = [standardize_record(record) for record in self.staging]
        counts = Counter(
            (name, row[name].upper())
            for row in rows
            for name in DOMAIN_FIELDS
            if row[name] is not None
        )
        self.invalid = []
        self.duplicates = []
        self.cleaned = []
        valid_rows = []
        for row in rows:
            if reason := _get_failure_reasons(row, counts, config):
                self.invalid.append(
                    row | {"failure_reason": reason} | dict.fromkeys(LEASE_COLUMNS)
                )
            else:
                valid_rows.append(row | _compute_lease_columns(row, config))
        for sale_rows in group_rows(valid_rows, *SALE_KEY).values():
            top_row, *duplicate_rows = sorted(
                sale_rows, key=lambda row: -row["resale_price"]
            )
            self.duplicates += [
                row | {"failure_reason": "DUPLICATE_LOWER_PRICE"}
                for row in duplicate_rows
            ]
            unit_price = top_row["resale_price"] / top_row["floor_area_sqm"]
            self.cleaned.append(
                top_row
                | {"price_per_sqm": unit_price, "year": top_row["month_date"].year}
            )
        self.failed = self.invalid + self.duplicates
        self._flag(config.anomaly_iqr_multiplier)
        self._identify()

    def _flag(self, multiplier):
        for group in group_rows(self.cleaned, "year", "town", "flat_type").values():
            iqr_bounds = bounds([row["price_per_sqm"] for row in group], multiplier)
            for row in group:
                row["is_anomalous_price"] = is_out_of_bounds(
                    row["price_per_sqm"], *iqr_bounds
                )
                row["anomaly_reason"] = (
                    "POTENTIAL_PRICE_ANOMALY_IQR" if row["is_anomalous_price"] else None
                )
        self.review = [row for row in self.cleaned if row["is_anomalous_price"]]

    def _identify(self):
        self.transformed, self.hashed = [], []
        for (month, town, _), group in group_rows(
            self.cleaned, "month_date", "town", "flat_type"
        ).items():
            avg_price = (
                f"{round(statistics.fmean(row['resale_price'] for row in group)):02}"
            )
            for row in group:
                digits = "".join(re.findall("[0-9]", row["block"]))
                identifier = (
                    f"S{digits[:3]:0>3}{avg_price[:2]}{month.month:02}{town[0]}"
                    if town
                    else None
                )
                self.transformed.append(row | {"resale_identifier": identifier})
                self.hashed.append(
                    row
                    | {
                        "hashed_resale_identifier": identifier
                        and sha256(identifier.encode())
                    }
                )

    @property
    def identifiers(self):
        return Counter(
            row["resale_identifier"]
            for row in self.transformed
            if row["resale_identifier"]
        )

    @property
    def counts(self):
        return {
            "master": len(self.staging),
            "validation_failed": len(self.invalid),
            "duplicate_failed": len(self.duplicates),
            "anomaly_review": len(self.review),
            "cleaned": len(self.cleaned),
            "transformed": len(self.transformed),
            "hashed": len(self.hashed),
            "failed_total": len(self.failed),
        }

    @property
    def figures(self):
        return (
            {"source_file_count": len(set(map(_file_key, self.staging)))}
            | self.counts
            | CHECKS
        )

    @property
    def partition_totals(self):
        totals = []
        for zone in ("cleaned", "failed", "transformed", "hashed"):
            for (month,), rows in group_rows(getattr(self, zone), "month_date").items():
                prices = [
                    row["resale_price"]
                    for row in rows
                    if row["resale_price"] is not None
                ]
                partition = {
                    "zone": zone,
                    "resale_year": month and month.year,
                    "resale_month": month and month.month,
                }
                totals.append(
                    partition
                    | {
                        "row_count": len(rows),
                        "price_total": sum(prices) if prices else None,
                    }
                )
        return totals


def find_clusters(items, is_linked):
    """Return the connected components of `items` using brute-force pairwise comparison."""
    groups = []
    for item in items:
        linked_groups = [
            group for group in groups if any(is_linked(item, other) for other in group)
        ]
        groups = [
            group
            for group in groups
            if not any(group is other for other in linked_groups)
        ]
        groups.append([item, *(member for group in linked_groups for member in group)])
    return groups


def edit_distance(left, right, limit):
    """Return the Levenshtein distance, capped at `limit` + 1."""
    if abs(len(left) - len(right)) > limit or (limit == 0 and left != right):
        return limit + 1
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if prefix_len is None:
        return abs(len(left) - len(right))
    offsets = [(1, 1), (1, 0), (0, 1)]
    return 1 + min(
        edit_distance(left[prefix_len + a :], right[prefix_len + b :], limit - 1)
        for a, b in offsets
    )
