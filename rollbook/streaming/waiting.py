"""Track each run until its requested report arrives or the run times out."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, when

from rollbook.functions.times import timestamp_ntz_literal
from rollbook.operators.lookup import lookup, prune_by_ids
from rollbook.plans.runs import get_ingest_runs, with_first_arrivals
from rollbook.settings import LAST_POLL_SECONDS, POLL_INTERVAL_SECONDS, MAX_POLLS
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.storage import materialize
from rollbook.streaming.follow import stream_landing_reports, follow, stream_job_runs
from rollbook.workspace import Workspace

_ARRIVAL_COLUMNS = ["file_id", "network_id", "arrived_at"]
_ARRIVALS, _WAITING = "arrivals", "waiting"
_WAIT_TIMEOUT = timedelta(seconds=LAST_POLL_SECONDS)


def stream_wait_for_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Wait for each ingest run's report, and upsert the run's outcome into ``run_outcomes``.

    A run polls when it starts and then every 30 seconds, up to 60 times. It is ``delivered`` if a
    report for its network arrives by the last poll, and ``timed_out`` otherwise. Outcomes are based on
    event time, so an arrival that is listed late still corrects the outcome. If ``now`` is given, runs
    with no report whose last poll is still in the future are ``waiting``. A polling stream advances ``now``
    by the elapsed time, or uses the system clock, so it records timeouts even when no data arrives.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = KeyedTable(workspace.output("run_outcomes"), ["run_id"])
    stream_start = datetime.now(UTC)

    def upsert_outcomes(batch_df: DataFrame) -> None:
        outcome_cols = _outcome_columns(
            (now or stream_start) + (datetime.now(UTC) - stream_start)
            if workspace.settings.poll_seconds
            else now
        )
        arrivals = batch_df.where(col("file_id").isNotNull()).select(*_ARRIVAL_COLUMNS)
        runs = get_ingest_runs(
            workspace.table("job_runs"), workspace.table("rename_pairs")
        )
        if table.folder.versions():
            cutoffs = materialize(
                _compute_cutoffs(batch_df, table.folder.latest(_WAITING))
            )
            existing_arrivals = _filter_since_cutoff(
                table.folder.history(_ARRIVALS), cutoffs, "arrived_at", "file_id"
            )
            arrivals = arrivals.join(existing_arrivals, "file_id", "left_anti")
            affected_runs = _filter_since_cutoff(runs, cutoffs, "started_at", "run_id")
            outcomes = materialize(
                with_first_arrivals(
                    affected_runs, existing_arrivals.unionByName(arrivals)
                ).withColumns(outcome_cols)
            )
            changed_outcomes = outcomes.subtract(
                table.read(concerning=cutoffs).select(*outcomes.columns)
            )
        else:
            changed_outcomes = outcomes = with_first_arrivals(
                runs, arrivals
            ).withColumns(outcome_cols)
        waiting_runs = outcomes.where("status = 'waiting'").select(
            "network_id", "started_at"
        )
        table.upsert(
            changed_outcomes,
            append={_ARRIVALS: arrivals},
            keep={_WAITING: waiting_runs},
        )

    reports = stream_landing_reports(workspace).select(*_ARRIVAL_COLUMNS)
    follow(
        workspace,
        "wait_for_drop",
        reports.unionByName(stream_job_runs(workspace), True),
        upsert_outcomes,
    )
    return table.read().select(
        "run_id", "network_id", "status", "drop_id", "arrived_at", "attempts"
    )


def _outcome_columns(now: datetime | None) -> dict[str, Column]:
    is_delivered = col("drop_id").isNotNull()
    is_waiting = (
        lit(False)
        if now is None
        else col("started_at") > timestamp_ntz_literal(now - _WAIT_TIMEOUT)
    )
    poll_count = (ceil(col("delay_seconds") / POLL_INTERVAL_SECONDS) + 1).cast("int")
    return {
        "status": when(is_delivered, "delivered")
        .when(is_waiting, "waiting")
        .otherwise("timed_out"),
        "attempts": when(is_delivered, poll_count).when(~is_waiting, MAX_POLLS),
    }


def _compute_cutoffs(batch_df: DataFrame, waiting_runs: DataFrame) -> DataFrame:
    """Return each network's earliest start time for runs that are new, still waiting, or could match a new arrival."""
    earliest_start = coalesce("started_at", col("arrived_at") - lit(_WAIT_TIMEOUT))
    start_times = batch_df.select("network_id", earliest_start.alias("started_at"))
    return (
        start_times.unionByName(waiting_runs)
        .groupBy("network_id")
        .agg(F.min("started_at").alias("horizon"))
    )


def _filter_since_cutoff(
    df: DataFrame, cutoffs: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    with_cutoff = lookup(
        prune_by_ids(df, cutoffs, "network_id"),
        cutoffs,
        ["network_id"],
        spread_by=[id_col],
    )
    return with_cutoff.where(col(time_col) >= col("horizon")).drop("horizon")
