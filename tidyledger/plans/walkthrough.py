"""Exploratory workflow for new input: run each stage with reports, then reconcile against a full pipeline run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig
from tidyledger.operators.frames import aggregate, merge_on_keys, union_all
from tidyledger.operators.profiling import column_profile, rarest_values
from tidyledger.plans import stages
from tidyledger.plans.intake import Intake, schema_report
from tidyledger.plans.manifest import QUALITY_CHECKS
from tidyledger.plans.reports import collision_summary, failure_summary
from tidyledger.plans.run import run_selection
from tidyledger.schema import CATEGORY_FIELDS, STAGED_COLUMNS
from tidyledger.session import run_concurrently
from tidyledger.sinks.csv import write_csv
from tidyledger.sources.files import FileSet
from tidyledger.storage import materialize

_WALKTHROUGH_CHECKS = (*QUALITY_CHECKS, "stage_parity")


class ReconciliationError(RuntimeError):
    """Raised when a run's metrics fail reconciliation."""


def run_walkthrough(files: FileSet, output_dir: str, config: RunConfig) -> DataFrame:
    """Write stage reports to `reports` and a full run to `run`, and return one row of metrics and check results.

    Raises `ReconciliationError` if the full run fails a check or its counts differ from the per-stage counts.
    """
    intake = Intake(files, config).require_runnable()
    stage_metrics = _write_stage_reports(intake, f"{output_dir}/reports", config)
    run_metrics = run_selection(intake.accepted, f"{output_dir}/run", config).figures

    actual = stage_metrics.first().asDict()
    expected = run_metrics.first().asDict()
    failed_checks = [name for name in _WALKTHROUGH_CHECKS if not expected[name]]
    failed_checks += [
        name for name in actual if actual[name] != expected.get(name, actual[name])
    ]
    if failed_checks:
        raise ReconciliationError(
            f"The run does not reconcile: {', '.join(failed_checks)}"
        )
    return merge_on_keys([stage_metrics, run_metrics.selectExpr(*_WALKTHROUGH_CHECKS)])


def _write_stage_reports(
    intake: Intake, report_dir: str, config: RunConfig
) -> DataFrame:
    selected_files = intake.verdicts.where("selected")
    master = intake.accepted.master
    validated = materialize(stages.validate(master, config), "validated")
    valid = stages.with_remaining_lease(validated.where(stages.IS_KEPT), config)
    marked = materialize(stages.mark_duplicates(valid), "deduplicated")
    sales = marked.where(stages.IS_KEPT)
    failed = union_all(
        [validated.where(stages.IS_INVALID), marked.where(stages.IS_DUPLICATE)]
    )
    cleaned = stages.flag_prices(sales, config)
    hashed = stages.with_hash(stages.with_identifier(sales))

    metrics = merge_on_keys(
        [
            aggregate(
                selected_files,
                [],
                selected_files="count(*)",
                layouts="count(DISTINCT header)",
            ),
            aggregate(master, [], master="count(*)"),
            aggregate(valid, [], validation_passed="count(*)"),
            aggregate(
                failed,
                [],
                validation_failed=f"count_if({stages.IS_INVALID})",
                duplicate_failed=f"count_if({stages.IS_DUPLICATE})",
            ),
            aggregate(
                cleaned,
                [],
                cleaned="count(*)",
                anomaly_review="count_if(is_anomalous_price)",
            ),
            aggregate(failed, [], failure_reasons="count(DISTINCT failure_reason)"),
            collision_summary(hashed).drop("row_count"),
        ]
    )
    reports = {
        "source_schemas": schema_report(intake.files, intake.verdicts).drop(
            "missing_required", "extra_columns"
        ),
        "column_profile": column_profile(master.selectExpr(*STAGED_COLUMNS)),
        "rarest_categories": rarest_values(master, CATEGORY_FIELDS),
        "failure_summary": failure_summary(failed),
    }
    write_jobs = [
        partial(write_csv, report, f"{report_dir}/{name}")
        for name, report in reports.items()
    ]
    return run_concurrently(
        master.sparkSession, [partial(materialize, metrics, "figures"), *write_jobs]
    )[0]
