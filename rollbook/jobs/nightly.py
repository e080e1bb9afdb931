"""Run the requested ingests end to end: archive, expire, poll, select, publish, and request a refresh."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from rollbook.functions.times import timestamp_ntz_literal
from rollbook.jobs.ingest import validate_reports
from rollbook.jobs.landing import rotate
from rollbook.operators.lookup import lookup
from rollbook.plans import ingest, runs
from rollbook.settings import ARCHIVE_DAYS, LAST_POLL_SECONDS
from rollbook.sinks.publishing import publish_reports
from rollbook.storage import materialize
from rollbook.workspace import Workspace

_YEAR_KEYS = ["network_id", "school_year"]
_RECORD_COLUMNS = [
    "run_id",
    *_YEAR_KEYS,
    "started_at",
    "job",
    "outcome",
    "drop_id",
    "rows_published",
]


def run_nightly_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime | None = None,
    archive_days: int = ARCHIVE_DAYS,
    hold: bool = False,
) -> DataFrame:
    """Process all pending ingest runs and return the outcomes of all completed runs.

    A run archives files that had arrived by its start time and expires old archived files. It polls for
    a report every 30 seconds, waits another 30 once one appears, and selects the latest to arrive since
    it started, so it never publishes a stale report. Its ``outcome`` is ``bad_year`` (no files are
    modified), ``timed_out``, ``broken``, ``bad_columns``, ``held_back`` or ``published``. The latest published
    run per network and year is the effective run, flagged by ``stands``, and only its report is written.

    Refreshes are requested after the years are committed, and outcomes are appended to
    ``nightly_runs`` last. Every step is idempotent, so a restart processes only the pending runs.

    Args:
        now: If given, runs that are still polling at this time are deferred to a later call.
        hold: Do not publish reports that ``detect_abnormal_drops`` put on hold.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    nightly_log = workspace.output("nightly_runs")
    completed_runs = nightly_log.history()
    job_runs = workspace.table("job_runs")
    rename_pairs = workspace.table("rename_pairs")
    pending_runs = runs.get_ingest_runs(
        job_runs, rename_pairs, "school_year", "job", "accepted"
    )
    if completed_runs is not None:
        pending_runs = pending_runs.join(completed_runs, "run_id", "left_anti")
    pending_runs = materialize(
        pending_runs
        if now is None
        else pending_runs.where(col("started_at") <= timestamp_ntz_literal(now))
    )

    latest_start_times = (
        pending_runs.where("accepted")
        .groupBy("network_id")
        .agg(F.max("started_at").alias("now"))
    )
    files = lookup(
        workspace.landing_listing(),
        latest_start_times,
        ["network_id"],
        spread_by=["file_id"],
        how="left",
    )
    rotate(workspace, files, archive_days, only_arrived=True)

    runs_with_drops = runs.with_picked_reports(pending_runs, workspace.drop_listing())
    if now is not None:
        last_poll_at = col("started_at") + lit(timedelta(seconds=LAST_POLL_SECONDS))
        runs_with_drops = runs_with_drops.where(
            ~col("accepted")
            | (coalesce("picked_at", last_poll_at) <= timestamp_ntz_literal(now))
        )
    runs_with_drops = materialize(
        runs_with_drops.withColumn("drop_id", when(col("accepted"), col("drop_id")))
    )
    drops = runs.get_matched_drops(workspace.drops(), runs_with_drops)
    validation_results = validate_reports(workspace, drops, hold)
    run_results = materialize(_with_outcomes(runs_with_drops, validation_results))

    published_runs = run_results.where(col("outcome") == ingest.PUBLISHED)
    all_results = materialize(
        _with_effective_flag(
            run_results
            if completed_runs is None
            else run_results.unionByName(completed_runs)
        )
    )
    effective_runs = published_runs.join(
        all_results.where("stands"), "run_id", "left_semi"
    )
    reports = validation_results.join(
        effective_runs.select(*_YEAR_KEYS, col("drop_id").alias("file_id")),
        ["network_id", "file_id"],
    )
    publish_reports(workspace, drops, materialize(reports), col("school_year"))

    refresh_requests = published_runs.withColumn(
        "target", runs.refresh_target(col("job"))
    ).dropna(subset="target")
    workspace.output("refresh_requests").append_new(
        refresh_requests.select(*runs.REFRESH_REQUEST_COLUMNS), ["run_id"]
    )
    nightly_log.append_new(run_results, ["run_id"])
    return all_results.select(
        "run_id", "network_id", "outcome", "drop_id", "rows_published", "stands"
    )


def _with_outcomes(
    runs_with_drops: DataFrame, validation_results: DataFrame
) -> DataFrame:
    status = col("status")
    outcome = (
        when(~col("accepted"), runs.BAD_YEAR)
        .when(status.isin(ingest.NAME_COLLISION, ingest.MISSING_COLUMNS), "bad_columns")
        .otherwise(coalesce(status, lit(runs.TIMED_OUT)))
    )
    reports = validation_results.select(
        col("file_id").alias("drop_id"), "status", "row_count"
    )
    return (
        lookup(runs_with_drops, reports, ["drop_id"], spread_by=["run_id"], how="left")
        .withColumns(
            {
                "outcome": outcome,
                "rows_published": when(status == ingest.PUBLISHED, col("row_count")),
            }
        )
        .select(*_RECORD_COLUMNS)
    )


def _with_effective_flag(run_results: DataFrame) -> DataFrame:
    latest_run_id = max_by("run_id", struct("started_at", "run_id")).alias("run_id")
    effective_runs = (
        run_results.where(col("outcome") == ingest.PUBLISHED)
        .groupBy(*_YEAR_KEYS)
        .agg(latest_run_id)
    )
    effective_flags = effective_runs.select("run_id", lit(True).alias("stands"))
    return run_results.join(effective_flags, "run_id", "left").fillna(False, ["stands"])
