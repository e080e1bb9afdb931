"""Entry point that validates a run's arguments, dispatches exactly one job, and records the outcome."""

from __future__ import annotations

import logging
import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rollbook.functions.times import timestamp_ntz_literal
from rollbook.jobs import outcomes
from rollbook.jobs.history import align_history, rename_history_columns
from rollbook.jobs.imports import import_landing_files, wait_for_reports
from rollbook.jobs.ingest import ingest_run_report
from rollbook.jobs.landing import rotate
from rollbook.jobs.schemas import generate_table_schema
from rollbook.jobs.warehouse import refresh_tracker_source, refresh_warehouse_models
from rollbook.learning.anomalies import detect_abnormal_drops
from rollbook.plans import ingest, runs
from rollbook.settings import ARCHIVE_DAYS, check_year
from rollbook.workspace import Workspace

logger = logging.getLogger(__name__)


class RunFailedError(RuntimeError):
    """Raised when a run cannot complete. The message contains names and counts, never cell values."""

    def __init__(self, outcome: str, message: str) -> None:
        super().__init__(message)
        self.outcome = outcome


@dataclass(frozen=True)
class RunRequest:
    """Arguments for a single run.

    Attributes:
        rename_pairs: Old and new column names. If an old name is repeated, its last pair is used.
        network_id: The network to process, or ``None`` for all networks.
        reject_empty: Reject a report with no rows instead of publishing an empty year.
        hold: Run anomaly detection first, and publish abnormal reports only if they were approved.
        landing_dir: The directory an ingest polls for its report. If unset, the report must have
            been imported since ``started_at``.
        endpoint_pattern: A regex whose first group extracts the portal endpoint from a file name.
        started_at: When the report was requested; defaults to now. Files that arrived by then are stale.
        run_id: The scheduler's run ID; defaults to a random negative number.
    """

    school_year: str | None = None
    warehouse_refresh: bool = False
    align_history: bool = False
    tracker_refresh: bool = False
    generate_schema: bool = False
    rename_pairs: Sequence[tuple[str, str]] = ()
    network_id: int | None = None
    reject_empty: bool = False
    hold: bool = False
    landing_dir: str | None = None
    endpoint_pattern: str | None = None
    started_at: datetime | None = None
    run_id: int | None = None

    @property
    def job(self) -> str:
        """The job selected by these arguments."""
        flagged_jobs = (
            job for flag, job in runs.JOB_BY_FLAG.items() if getattr(self, flag)
        )
        return next(
            flagged_jobs, runs.RENAME_HISTORY if self.rename_pairs else runs.INGEST
        )


def run(
    spark: SparkSession, data_dir: str, out_dir: str, request: RunRequest
) -> DataFrame:
    """Run the job selected by ``request`` and return its result.

    An ingest runs the full nightly pipeline: archive, expire, poll, select, publish, refresh. Every
    job that starts writes one record to ``run_log``. On any failure, it also writes a notice to
    ``failure_notices`` and re-raises the error.

    Raises:
        ValueError: The job requires a year and it is missing or invalid. Nothing has been written.
        RunFailedError: No new report arrived or none could be published, so no refresh was triggered;
            there is no current file to use as a target; or some history files were rejected.
    """
    if request.job != runs.RENAME_HISTORY:
        check_year(request.school_year)
    workspace = Workspace(spark, data_dir, out_dir, request.network_id)
    handler = {
        "ingest": _run_ingest,
        "align": _run_align,
        "schema": _run_describe,
        "rename": _run_rename,
    }[runs.KIND_BY_JOB[request.job]]
    logger.info("starting the job %s", request.job)
    try:
        result = handler(workspace, request)
    except RunFailedError as failure:
        _record(workspace, request, failure.outcome, str(failure))
        raise
    except Exception as error:
        # Record only the exception type, because an unexpected error's message may contain cell values.
        _record(workspace, request, outcomes.ERROR, type(error).__name__)
        raise
    _record(workspace, request, outcomes.SUCCEEDED, None)
    return result


def dispatch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job :func:`run` selects for each requested run, and whether its arguments are valid."""
    workspace = Workspace(spark, data_dir)
    routed_runs = runs.route_runs(
        workspace.table("job_runs"), workspace.table("rename_pairs")
    )
    return routed_runs.select("run_id", "network_id", "job", "rename_count", "accepted")


def _run_ingest(workspace: Workspace, request: RunRequest) -> DataFrame:
    spark, data_dir, out_dir = job_args = _unpack_workspace(workspace)
    started_at = request.started_at or datetime.now(UTC)
    year = request.school_year
    network_id = request.network_id
    if request.landing_dir:
        import_landing_files(
            spark, data_dir, request.landing_dir, started_at, request.endpoint_pattern
        )
    listing = workspace.landing_listing().withColumn(
        "now", timestamp_ntz_literal(started_at)
    )
    rotate(workspace, listing, ARCHIVE_DAYS, only_arrived=True)
    if (
        request.landing_dir
        and ingest.get_latest_reports(workspace.drops()).listing.isEmpty()
    ):
        try:
            wait_for_reports(
                spark,
                data_dir,
                request.landing_dir,
                request.endpoint_pattern,
                network_id=network_id,
            )
        except TimeoutError as timeout:
            raise RunFailedError(runs.TIMED_OUT, str(timeout)) from timeout

    if request.hold:
        detect_abnormal_drops(spark, data_dir, out_dir)
    validation_options = {"reject_empty": request.reject_empty, "hold": request.hold}
    report = ingest_run_report(
        *job_args, year=year, network_id=network_id, **validation_options
    )
    _require_published(report)
    if request.job == runs.INGEST_WAREHOUSE_REFRESH:
        refresh_warehouse_models(*job_args, network_id=network_id)
    elif request.job == runs.INGEST_TRACKER_REFRESH:
        refresh_tracker_source(*job_args, year=year, network_id=network_id)
    return report


def _run_align(workspace: Workspace, request: RunRequest) -> DataFrame:
    aligned_records = align_history(
        *_unpack_workspace(workspace),
        year=request.school_year,
        network_id=request.network_id,
    )
    _require_none_refused(workspace, "align_history", "action")
    if aligned_records.isEmpty() and not workspace.history().listing.isEmpty():
        raise RunFailedError(
            outcomes.NO_TARGET,
            f"there is no current file for {request.school_year} to align to",
        )
    return aligned_records


def _run_describe(workspace: Workspace, request: RunRequest) -> DataFrame:
    schema = generate_table_schema(
        *_unpack_workspace(workspace),
        year=request.school_year,
        network_id=request.network_id,
    )
    if schema.isEmpty():
        raise RunFailedError(
            outcomes.NO_TARGET,
            f"there is no usable current file for {request.school_year}",
        )
    return schema


def _run_rename(workspace: Workspace, request: RunRequest) -> DataFrame:
    pairs = dict(request.rename_pairs)
    renamed_records = rename_history_columns(
        *_unpack_workspace(workspace), pairs=pairs, network_id=request.network_id
    )
    _require_none_refused(workspace, "rename_history_columns", "outcome")
    return renamed_records


def _unpack_workspace(workspace: Workspace) -> tuple[SparkSession, str, str]:
    return workspace.spark, workspace.data_dir, workspace.out_dir


def _require_published(report: DataFrame) -> None:
    networks_by_status = dict(report.groupBy("status").agg(count("*")).collect())
    logger.info("networks by status: %s", networks_by_status)
    if networks_by_status.keys() <= {ingest.NO_FILE}:
        raise RunFailedError(
            runs.TIMED_OUT, "no report has arrived since the run started"
        )
    if ingest.PUBLISHED not in networks_by_status:
        raise RunFailedError(
            outcomes.BAD_REPORT,
            f"no report was published; networks by status: {networks_by_status}",
        )


def _require_none_refused(workspace: Workspace, job: str, status_column: str) -> None:
    report = workspace.output(f"reports/{job}").latest()
    if rejected_count := report.where(
        col(status_column).isin(ingest.BROKEN, ingest.NAME_COLLISION)
    ).count():
        raise RunFailedError(
            outcomes.FILES_REFUSED,
            f"{rejected_count} history files were refused; see reports/{job}",
        )


def _record(
    workspace: Workspace, request: RunRequest, outcome: str, reason: str | None
) -> None:
    run_id = (
        -random.SystemRandom().getrandbits(63)
        if request.run_id is None
        else request.run_id
    )
    row = (
        run_id,
        request.network_id,
        runs.KIND_BY_JOB[request.job],
        request.school_year,
        None,
        outcome,
        reason,
    )
    outcomes.record_runs(
        workspace, workspace.spark.createDataFrame([row], outcomes.RUN_LOG_SCHEMA)
    )
