"""Log the outcome of every job run and queue an operator notification for each failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    element_at,
    format_string,
    lit,
    when,
)

from rollbook.functions import paths
from rollbook.functions.arrays import string_map_literal
from rollbook.operators.lookup import lookup
from rollbook.plans import ingest, runs
from rollbook.plans.collisions import count_collisions
from rollbook.plans.renames import deduplicate_pairs
from rollbook.settings import YEAR_COLUMN
from rollbook.storage import materialize
from rollbook.workspace import Workspace

SUCCEEDED = "succeeded"
BAD_REPORT = "bad_report"
NO_TARGET = "no_target"
FILES_REFUSED = "files_refused"
ERROR = "error"

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = "run_id bigint, network_id bigint, job string, school_year string, drop_id bigint, outcome string, reason string"


def record_run_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each requested run independently against its network's listed files and return the outcomes.

    Outcomes are logged with :func:`record_runs`. ``job`` is ``ingest``, ``align``, ``schema`` or ``rename``.
    ``outcome`` is the first match of: ``bad_year``; ``timed_out`` or ``bad_report`` for an ingest;
    ``no_target`` if the year has no usable current file to align to or generate a schema from;
    ``files_refused`` if a history file to be rewritten is malformed or would get duplicate column
    names; otherwise ``succeeded``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    routed_runs = runs.route_runs(
        workspace.table("job_runs"), workspace.table("rename_pairs")
    )
    job = element_at(string_map_literal(runs.KIND_BY_JOB), col("job")).alias("job")
    requested_runs = materialize(
        routed_runs.select(
            "run_id", "network_id", "started_at", "school_year", "accepted", job
        )
    )

    is_ingest = col("job") == runs.INGEST
    evaluated_runs = _evaluate_ingest_runs(
        workspace, requested_runs.where(is_ingest)
    ).unionByName(
        _evaluate_history_runs(workspace, requested_runs.where(~is_ingest)),
        allowMissingColumns=True,
    )
    bad_year_values = {
        "outcome": lit(runs.BAD_YEAR),
        "reason": lit(runs.BAD_YEAR),
        "drop_id": lit(None),
    }
    outcome_columns = {
        name: when(col("accepted"), col(name)).otherwise(value)
        for name, value in bad_year_values.items()
    }
    records = materialize(
        evaluated_runs.withColumns(outcome_columns).select(
            *(field.split()[0] for field in RUN_LOG_SCHEMA.split(","))
        )
    )
    record_runs(workspace, records)
    return records.select("run_id", "network_id", "job", "outcome")


def record_runs(workspace: Workspace, records: DataFrame) -> None:
    """Queue a notification in ``failure_notices`` for each failed run, then append the runs to ``run_log``.

    Both writes are idempotent on ``run_id`` and contain no cell values. A separate mailer handles delivery.
    """
    message = format_string(
        "Run %d (%s) of network %s failed: %s", "run_id", "job", "network", "reason"
    )
    network = coalesce(col("network_id").cast("string"), lit("all"))
    failed_runs = records.where(col("outcome") != SUCCEEDED).withColumn(
        "network", network
    )
    notices = failed_runs.select(
        "run_id", "network_id", "job", "drop_id", "reason", message.alias("message")
    )
    workspace.output("failure_notices").append_new(notices, ["run_id"])
    workspace.output(RUN_LOG).append_new(records, ["run_id"])


def _evaluate_ingest_runs(workspace: Workspace, requested_runs: DataFrame) -> DataFrame:
    runs_with_drops = materialize(
        runs.with_picked_reports(requested_runs, workspace.drop_listing())
    )
    profiles = runs.get_matched_drops(workspace.drops(), runs_with_drops).profile()
    validation_results = ingest.assess(profiles, workspace.contract, reject_empty=False)
    reports = materialize(
        validation_results.select(col("file_id").alias("drop_id"), "status")
    )
    status = coalesce("status", lit(runs.TIMED_OUT))
    outcome = (
        when(status == ingest.PUBLISHED, SUCCEEDED)
        .when(status == runs.TIMED_OUT, status)
        .otherwise(BAD_REPORT)
    )
    runs_with_status = lookup(
        runs_with_drops, reports, ["drop_id"], spread_by=["run_id"], how="left"
    )
    return runs_with_status.withColumns(
        {"outcome": outcome, "reason": when(status != ingest.PUBLISHED, status)}
    )


def _evaluate_history_runs(
    workspace: Workspace, requested_runs: DataFrame
) -> DataFrame:
    settings, job = workspace.settings, col("job")
    files = materialize(
        workspace.stored().where(paths.is_yearly_file(settings)).profile()
    )
    history_files = files.where(paths.is_history_file(settings))
    has_header = col("names").isNotNull()
    targets = (
        files.where(paths.is_current_file(settings) & has_header)
        .groupBy("network_id", paths.path_year().alias("school_year"))
        .agg(bool_or(array_contains("names", YEAR_COLUMN)).alias("has_year_column"))
    )
    malformed_flags = history_files.groupBy("network_id").agg(
        bool_or(~col("sound")).alias("has_broken_file")
    )
    rename_runs = requested_runs.where(job == "rename").select("run_id", "network_id")
    rename_pairs = lookup(
        workspace.table("rename_pairs").drop("network_id"),
        rename_runs,
        ["run_id"],
        spread_by=["pair_no"],
    )
    _, collisions = count_collisions(
        history_files.where(has_header), materialize(deduplicate_pairs(rename_pairs))
    )

    no_target_reason = when(
        (job != "rename") & col("has_year_column").isNull(), "no_current_file"
    ).when((job == "align") & ~col("has_year_column"), "no_year_column")
    rewrites_malformed_file = (job != "schema") & col("has_broken_file")
    rejection_reason = when(rewrites_malformed_file, "broken_file").when(
        col("collides"), "name_collision"
    )
    outcome = (
        when(no_target_reason.isNotNull(), NO_TARGET)
        .when(rejection_reason.isNotNull(), FILES_REFUSED)
        .otherwise(SUCCEEDED)
    )
    return (
        lookup(
            requested_runs,
            targets,
            ["network_id", "school_year"],
            spread_by=["run_id"],
            how="left",
        )
        .transform(
            lookup, malformed_flags, ["network_id"], spread_by=["run_id"], how="left"
        )
        .join(
            collisions.select("run_id", lit(True).alias("collides")).distinct(),
            "run_id",
            "left",
        )
        .withColumns(
            {"outcome": outcome, "reason": coalesce(no_target_reason, rejection_reason)}
        )
    )
