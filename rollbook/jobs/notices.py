"""Queue failure notifications for ingest runs that need operator attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    when,
)

from rollbook.operators.lookup import lookup
from rollbook.plans import ingest, runs
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def notify_failed_ingests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reject_empty: bool = False,
) -> DataFrame:
    """Return the ingest runs that could not have published, and queue a notification for each.

    ``reason`` is ``bad_year``, ``timed_out``, or the validation check that the run's report failed.
    ``message`` lists missing columns but never cell values. Notifications are appended to
    ``failure_notices``, once per run, for a mailer or chat bot to send; this job calls no external service.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    ingest_runs = runs.get_ingest_runs(
        workspace.table("job_runs"), workspace.table("rename_pairs"), "job", "accepted"
    )
    runs_with_drops = runs.with_first_arrivals(ingest_runs, workspace.drop_listing())
    profiles = runs.get_matched_drops(workspace.drops(), runs_with_drops).profile()
    validation_results = ingest.assess(
        profiles, workspace.contract, reject_empty=reject_empty
    )
    reports = materialize(
        ingest.summarize_validation(validation_results).select(
            "drop_id", "status", "missing_columns"
        )
    )

    reason = when(~col("accepted"), "bad_year").otherwise(
        coalesce("status", lit("timed_out"))
    )
    message = concat_ws(
        ": ",
        format_string(
            "Run %d (%s) of network %d failed", "run_id", "job", "network_id"
        ),
        "reason",
        when(
            col("reason") == ingest.MISSING_COLUMNS, array_join("missing_columns", ", ")
        ),
    )
    notices = materialize(
        lookup(runs_with_drops, reports, ["drop_id"], spread_by=["run_id"], how="left")
        .withColumn("reason", reason)
        .where(col("reason") != ingest.PUBLISHED)
        .select(
            "run_id", "network_id", "job", "drop_id", "reason", message.alias("message")
        )
    )
    workspace.output("failure_notices").append_new(notices, ["run_id"])
    return notices
