"""Audits of report staleness and delivery latency for ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    format_string,
    lit,
    month,
    percentile_approx,
    struct,
    year,
)

from rollbook.functions.times import seconds_between
from rollbook.operators.ordered import aggregate_as_of, max_aggregate, total
from rollbook.plans.runs import get_ingest_runs, with_first_arrivals
from rollbook.settings import LAST_POLL_SECONDS
from rollbook.workspace import Workspace

_SECONDS_PER_DAY = 86_400
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def stale_pick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stale report that each ingest run would load if earlier downloads were not purged.

    A run selects the latest file by modification time, so any report that arrived before it started
    ends polling immediately. Returns the stale file count and the selected file's id and age.
    """
    workspace = Workspace(spark, data_dir)
    runs = aggregate_as_of(
        get_ingest_runs(workspace.table("job_runs"), workspace.table("rename_pairs")),
        workspace.drop_listing().select(
            "network_id", "arrived_at", "modified_at", "file_id"
        ),
        ["network_id"],
        "started_at",
        "arrived_at",
        forward=False,
        inclusive=True,
        leftover_count=total(lit(1)),
        stale=max_aggregate(struct("modified_at", "file_id")),
    )
    return runs.select(
        "run_id",
        "network_id",
        "leftover_count",
        col("stale.file_id").alias("stale_drop_id"),
        floor(seconds_between("stale.modified_at", "started_at"))
        .cast("bigint")
        .alias("age_seconds"),
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from run start to report arrival by month, to help tune the polling timeout.

    A run counts as answered if a report arrives within a day, and as late if that is after its final poll.
    Counts are exact. Quantiles are observed delays with a rank error of at most 0.01%.
    """
    workspace = Workspace(spark, data_dir)
    runs = get_ingest_runs(workspace.table("job_runs"), workspace.table("rename_pairs"))
    delay = col("delay_seconds")
    return (
        with_first_arrivals(runs, workspace.drop_listing(), _SECONDS_PER_DAY)
        .groupBy(
            format_string("%04d-%02d", year("started_at"), month("started_at")).alias(
                "run_month"
            )
        )
        .agg(
            count("*").alias("run_count"),
            count(delay).alias("answered_count"),
            count_if(delay > LAST_POLL_SECONDS).alias("late_count"),
            percentile_approx(
                delay.cast("double"), list(_QUANTILES.values()), 10_000
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )
