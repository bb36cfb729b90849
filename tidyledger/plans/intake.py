"""CSV ingestion: validate each file's contents, then load the valid files into the staging master."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tidyledger.config import Config, RunExpressions
from tidyledger.functions.text import literals
from tidyledger.operators.frames import aggregate, with_columns
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.plans.stages import RAW_MONTH, is_stageable
from tidyledger.schema import FIELDS, OPTIONAL_FIELDS
from tidyledger.sinks.raw import write_snapshot
from tidyledger.sources.csv_scan import (
    CORRUPT_ARCHIVE,
    IS_RECORD,
    SURPLUS_FIELDS,
    scan_lines,
)
from tidyledger.sources.files import FileSet
from tidyledger.storage import materialize

_REQUIRED_FIELDS = sorted(set(FIELDS) - set(OPTIONAL_FIELDS))

# Files whose months cannot be read, so their overlap with the period is unknown.
_HAS_UNREADABLE_MONTHS = "status IN ('BAD_ARCHIVE', 'UNREADABLE', 'NO_MONTH_COLUMN')"
_HAS_FATAL_STATUS = "status NOT IN ('OK', 'NOTHING_IN_PERIOD')"


class NothingSelectedError(ValueError):
    """Raised when the input has no records in the configured period."""

    def __init__(self) -> None:
        super().__init__("No source file has a record in the period")


def inspect_files(files: FileSet, lines: DataFrame, config: Config) -> DataFrame:
    """Aggregate scanned `lines` to one row per file: header, month counts, `selected`, `status` and `problem`."""
    file_stats = aggregate(
        with_columns(lines, sale_month=f"if({IS_RECORD}, {RAW_MONTH}, NULL)"),
        files.keys,
        header="max(header)",
        fault=f"max(nullif(fault, '{SURPLUS_FIELDS}'))",
        has_surplus=f"bool_or(fault <=> '{SURPLUS_FIELDS}')",
        record_count=f"count_if({IS_RECORD})",
        unparsed_count=f"count_if({IS_RECORD} AND sale_month IS NULL)",
        in_period_count=f"count_if({RunExpressions.of(config).covers('sale_month')})",
        first_month="min(sale_month)",
        last_month="max(sale_month)",
    )
    file_stats = with_columns(
        file_stats,
        selected="in_period_count > 0",
        missing_columns=f"array_except(array({literals(_REQUIRED_FIELDS)}), header)",
    )
    status = f"""CASE
        WHEN fault = '{CORRUPT_ARCHIVE}' THEN 'BAD_ARCHIVE'
        WHEN fault IS NOT NULL THEN 'UNREADABLE'
        WHEN array_contains(missing_columns, 'month') THEN 'NO_MONTH_COLUMN'
        WHEN NOT selected THEN 'NOTHING_IN_PERIOD'
        WHEN has_surplus THEN 'SURPLUS_FIELDS'
        WHEN size(missing_columns) > 0 THEN 'MISSING_COLUMNS'
        ELSE 'OK'
    END"""
    problem = f"""{files.full_name} || ' ' || CASE status
        WHEN 'NO_MONTH_COLUMN' THEN 'has no month column'
        WHEN 'NOTHING_IN_PERIOD' THEN 'has no record in the period'
        WHEN 'SURPLUS_FIELDS' THEN '{SURPLUS_FIELDS}'
        WHEN 'MISSING_COLUMNS' THEN 'lacks required columns: ' || array_join(missing_columns, ', ')
        ELSE fault
    END"""
    return with_columns(with_columns(file_stats, status=status), problem=problem).drop(
        "fault", "has_surplus"
    )


def select_files(files: FileSet, config: Config) -> DataFrame:
    """Validate files using only the month column. Raise if there are no files or any file's months are unreadable."""
    file_statuses = materialize(
        inspect_files(files, scan_lines(files, ["month"]), config), "verdicts"
    )
    _check_and_count_selected(file_statuses, none_with=_HAS_UNREADABLE_MONTHS)
    return file_statuses


def take_snapshot(files: FileSet, path: str, config: Config) -> None:
    """Write a byte-for-byte snapshot of the selected files to `path`. Raise if no file is selected."""
    selected = select_files(files, config).where("selected").selectExpr(*files.keys)
    if selected.isEmpty():
        raise NothingSelectedError
    write_snapshot(
        files.with_parts(lookup(files.parts, selected, files.keys, "semi")), path
    )


def schema_report(files: FileSet, file_statuses: DataFrame) -> DataFrame:
    """Compare the header of each selected file with the expected schema."""
    return file_statuses.where("selected").selectExpr(
        *files.keys,
        f"{files.base_name} AS file",
        "size(header) AS column_count",
        "array_join(header, ', ') AS columns",
        "array_contains(header, 'remaining_lease') AS has_remaining_lease",
        "missing_columns AS missing_required",
        f"sort_array(array_except(header, array({literals(FIELDS)}))) AS extra_columns",
    )


def _check_and_count_selected(file_statuses: DataFrame, none_with: str) -> int:
    """Count the selected files. Raise if there are no files or any file matches the `none_with` predicate."""
    summary = aggregate(
        file_statuses,
        [],
        found="count(*)",
        chosen="count_if(selected)",
        problem=f"min(if({none_with}, problem, NULL))",
    ).first()
    if not summary.found:
        raise FileNotFoundError("The input holds no CSV file")
    if summary.problem:
        raise ValueError(summary.problem)
    return summary.chosen


@dataclass(frozen=True)
class FileSelection:
    """Selected files: raw contents, full names as `source_file`, all records, and the records eligible for staging."""

    files: FileSet
    sources: DataFrame
    records: DataFrame
    master: DataFrame


class Intake:
    """Parses files once into shared storage and records a validation status for each.

    A file's status depends on all of its records, so validation and building the master are separate
    passes over the parsed lines. The validation pass reads only the month of each record.
    """

    def __init__(self, files: FileSet, config: Config) -> None:
        self.files, self.config = files, config
        self._lines = materialize(scan_lines(files), "lines")
        self.verdicts = materialize(
            inspect_files(files, self._lines, config), "verdicts"
        )

    def require_runnable(self) -> Intake:
        """Raise if a file has a fatal status, naming it in the error, or if no file is selected."""
        if not _check_and_count_selected(self.verdicts, none_with=_HAS_FATAL_STATUS):
            raise NothingSelectedError
        return self

    @cached_property
    def accepted(self) -> FileSelection:
        """The selected files that passed validation."""
        return self.select(self.verdicts)

    def select(self, file_statuses: DataFrame) -> FileSelection:
        """Return the files with status OK in `file_statuses`, a subset of `self.verdicts`."""
        valid_files = Lookup(
            file_statuses.where("status = 'OK'").selectExpr(*self.files.keys),
            self.files.keys,
        )
        records = valid_files.once(
            valid_files.join(
                self._lines.where(IS_RECORD).drop("header", "fault"), "semi"
            )
        )
        return FileSelection(
            files=self.files.with_parts(valid_files.join(self.files.parts, "semi")),
            sources=with_columns(valid_files.table, source_file=self.files.full_name),
            records=records,
            master=records.where(is_stageable(self.config)),
        )
