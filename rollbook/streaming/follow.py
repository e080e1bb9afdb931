"""Run a job in micro-batches over the stream of landing files.

Spark's checkpoint tracks which listing files have been processed and replays an interrupted
batch. Every job here commits each batch atomically and is idempotent: reprocessing the same files
leaves its outputs unchanged. Together these guarantee exactly-once processing of each file.

The jobs join to the other tables inside each batch. A stream-static join would list those tables
only once, when the stream starts, and so miss the contents of every file that arrives later.
"""

from __future__ import annotations

from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame

from rollbook.functions.paths import is_report_drop
from rollbook.sources.tables import stream_table
from rollbook.storage import materialize
from rollbook.workspace import Workspace

CHECKPOINTS = "checkpoints"


def stream_landing_files(workspace: Workspace) -> DataFrame:
    """Stream ``landing_files`` with its declared schema, renaming ``drop_id`` to ``file_id``."""
    stream = stream_table(
        workspace.spark,
        workspace.data_dir,
        "landing_files",
        workspace.settings.files_per_batch,
    )
    return stream.withColumnRenamed("drop_id", "file_id")


def stream_landing_reports(workspace: Workspace) -> DataFrame:
    """Filter :func:`stream_landing_files` to report files."""
    return stream_landing_files(workspace).where(is_report_drop(workspace.settings))


def stream_job_runs(workspace: Workspace) -> DataFrame:
    """Stream ``run_id``, ``network_id`` and ``started_at`` from ``job_runs``."""
    return stream_table(workspace.spark, workspace.data_dir, "job_runs").select(
        "run_id", "network_id", "started_at"
    )


def follow(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the last checkpoint.

    Returns once all available data is processed, or polls indefinitely if ``poll_seconds`` is set. When there is
    no new data, ``process_batch`` is still called once with an empty DataFrame so that time-based logic runs.
    """
    _process_available_batches(workspace, name, stream, process_batch)
    while workspace.settings.poll_seconds:
        sleep(workspace.settings.poll_seconds)
        _process_available_batches(workspace, name, stream, process_batch)


def _process_available_batches(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
) -> None:
    batch_processed = False

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal batch_processed
        process_batch(materialize(batch_df))
        batch_processed = True

    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{workspace.out_dir}/{CHECKPOINTS}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not batch_processed:
        process_batch(workspace.spark.createDataFrame([], stream.schema))
