"""Track the lifecycle of each landing file through archival and expiration."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rollbook.operators.lookup import prune_by_ids
from rollbook.operators.ordered import aggregate_as_of, min_aggregate
from rollbook.plans.runs import get_ingest_runs
from rollbook.settings import ARCHIVE_DAYS
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.storage import materialize
from rollbook.streaming.follow import stream_landing_files, follow, stream_job_runs
from rollbook.workspace import Workspace

_FILE_COLUMNS = ["file_id", "network_id", "modified_at", "arrived_at"]
_STEP_RUN_COLUMNS = ["archived_run_id", "expired_run_id"]


def stream_archive_consumed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    archive_days: int = ARCHIVE_DAYS,
) -> DataFrame:
    """Maintain and return the ``file_lifecycle`` table of ``landing``, ``archived`` and ``expired`` files.

    Each ingest run first archives the files that have arrived for its network, then expires
    archived files older than ``archive_days``. Once set, a file's ``archived_run_id`` and
    ``expired_run_id`` never change. Both new files and new runs drive the stream, and
    each micro-batch reads state only for the affected networks.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = KeyedTable(workspace.output("file_lifecycle"), ["file_id"])
    is_archived, is_expired = (
        col(run_col).isNotNull() for run_col in _STEP_RUN_COLUMNS
    )
    state = (
        when(is_expired, "expired").when(is_archived, "archived").otherwise("landing")
    )

    def update_lifecycle(batch_df: DataFrame) -> None:
        files = batch_df.where(col("file_id").isNotNull()).select(*_FILE_COLUMNS)
        files = files.withColumns(
            dict.fromkeys(_STEP_RUN_COLUMNS, lit(None).cast("bigint"))
            | {"state": lit("new")}
        )
        runs = workspace.table("job_runs")
        existing_files = table.read(concerning=batch_df)
        if existing_files is not None:
            files = materialize(
                files.join(existing_files, "file_id", "left_anti").unionByName(
                    existing_files.where(~is_expired)
                )
            )
            runs = prune_by_ids(
                runs, batch_df.select("network_id").distinct(), "network_id"
            )
        updated_files = _with_lifecycle_run_ids(
            files, get_ingest_runs(runs, workspace.table("rename_pairs")), archive_days
        )
        table.upsert(
            updated_files.where(state != col("state")).withColumn("state", state)
        )

    stream = (
        stream_landing_files(workspace)
        .select(*_FILE_COLUMNS)
        .unionByName(stream_job_runs(workspace), allowMissingColumns=True)
    )
    follow(workspace, "archive_consumed", stream, update_lifecycle)
    return table.read().select(
        col("file_id").alias("drop_id"), "network_id", *_STEP_RUN_COLUMNS, "state"
    )


def _with_lifecycle_run_ids(
    files: DataFrame, runs: DataFrame, archive_days: int
) -> DataFrame:
    """Fill each null run ID with the first run that starts at or after the lifecycle step's due time."""
    expires_at = col("modified_at") + lit(timedelta(days=archive_days, microseconds=1))
    due_times = col("arrived_at"), greatest("arrived_at", expires_at)
    pending_steps = (
        when(
            col(run_col).isNull(),
            struct(lit(run_col).alias("step"), due_at.alias("due_at")),
        )
        for run_col, due_at in zip(_STEP_RUN_COLUMNS, due_times)
    )
    matched_steps = aggregate_as_of(
        files.select(
            "file_id", "network_id", inline(array_compact(array(*pending_steps)))
        ),
        runs,
        ["network_id"],
        "due_at",
        "started_at",
        forward=True,
        inclusive=True,
        run=min_aggregate(struct("started_at", "run_id")),
    )
    pivot_exprs = (
        F.max(when(col("step") == run_col, col("run.run_id"))).alias(run_col)
        for run_col in _STEP_RUN_COLUMNS
    )
    run_ids_by_file = matched_steps.groupBy("file_id").agg(
        struct(*pivot_exprs).alias("acting")
    )
    filled_run_ids = {
        run_col: coalesce(run_col, col("acting")[run_col])
        for run_col in _STEP_RUN_COLUMNS
    }
    return (
        files.join(run_ids_by_file, "file_id", "left")
        .withColumns(filled_run_ids)
        .drop("acting")
    )
