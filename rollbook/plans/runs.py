"""Route requested runs to jobs and match them to delivered reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    make_dt_interval,
    pmod,
    struct,
    when,
)

from rollbook.functions.paths import is_year
from rollbook.functions.times import epoch_micros, seconds_between
from rollbook.operators.files import FileSet
from rollbook.operators.ordered import aggregate_as_of, max_aggregate, min_aggregate
from rollbook.settings import LAST_POLL_SECONDS, POLL_INTERVAL_SECONDS, SETTLE_SECONDS

INGEST = "ingest"
INGEST_WAREHOUSE_REFRESH = "ingest_warehouse_refresh"
INGEST_TRACKER_REFRESH = "ingest_tracker_refresh"
ALIGN_HISTORY = "align_history"
GENERATE_SCHEMA = "generate_schema"
RENAME_HISTORY = "rename_history"

# Flags are listed in priority order. With no flag set, a run renames if it has pairs and ingests otherwise.
JOB_BY_FLAG = {
    "warehouse_refresh": INGEST_WAREHOUSE_REFRESH,
    "align_history": ALIGN_HISTORY,
    "tracker_refresh": INGEST_TRACKER_REFRESH,
    "generate_schema": GENERATE_SCHEMA,
}

# The label used for each job in outcome records.
KIND_BY_JOB = {
    **dict.fromkeys(
        [INGEST, INGEST_WAREHOUSE_REFRESH, INGEST_TRACKER_REFRESH], "ingest"
    ),
    ALIGN_HISTORY: "align",
    GENERATE_SCHEMA: "schema",
    RENAME_HISTORY: "rename",
}
BAD_YEAR, TIMED_OUT = "bad_year", "timed_out"
REFRESH_REQUEST_COLUMNS = [
    "run_id",
    "network_id",
    "target",
    "school_year",
    "drop_id",
    "rows_published",
]

_PICK_WINDOW_MICROS = (POLL_INTERVAL_SECONDS + SETTLE_SECONDS) * 1_000_000


def refresh_target(job: Column) -> Column:
    """Return the target a job refreshes after ingesting: ``warehouse``, ``tracker`` or null."""
    return when(job == INGEST_WAREHOUSE_REFRESH, "warehouse").when(
        job == INGEST_TRACKER_REFRESH, "tracker"
    )


def flagged_job() -> Column:
    """Return the job selected by a run's flags, or null if no flag is set."""
    return coalesce(*(when(col(flag), job) for flag, job in JOB_BY_FLAG.items()))


def route_runs(job_runs: DataFrame, rename_pairs: DataFrame) -> DataFrame:
    """Add ``rename_count``, ``job`` and the ``accepted`` flag to each run."""
    rename_counts = rename_pairs.groupBy("run_id").agg(
        count_distinct("old_name").cast("int").alias("rename_count")
    )
    default_job = when(col("rename_count") > 0, RENAME_HISTORY).otherwise(INGEST)
    return (
        job_runs.join(rename_counts, "run_id", "left")
        .fillna(0, ["rename_count"])
        .withColumn("job", coalesce(flagged_job(), default_job))
        .withColumn(
            "accepted", (col("job") == RENAME_HISTORY) | is_year(col("school_year"))
        )
    )


def get_ingest_runs(
    job_runs: DataFrame, rename_pairs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``run_id``, ``network_id``, ``started_at`` and ``extra_columns`` for runs routed to an ingest job."""
    is_ingest = col("job").isin(
        INGEST, INGEST_WAREHOUSE_REFRESH, INGEST_TRACKER_REFRESH
    )
    return (
        route_runs(job_runs, rename_pairs)
        .where(is_ingest)
        .select("run_id", "network_id", "started_at", *extra_columns)
    )


def with_first_arrivals(
    runs: DataFrame, drops: DataFrame, timeout_seconds: int = LAST_POLL_SECONDS
) -> DataFrame:
    """Match each run to the first report that arrived for its network after the run started.

    Adds ``drop_id``, ``arrived_at`` and ``delay_seconds``; all are null if no report arrived within
    ``timeout_seconds``. Multiple runs may match the same report.
    """
    arrivals = drops.select("network_id", "arrived_at", "file_id")
    # Bitwise NOT reverses the sort order, so ties are broken by the highest file ID.
    arrival = struct(
        "arrived_at",
        bitwise_not("file_id").alias("turn"),
        col("file_id").alias("drop_id"),
    )
    matched_runs = aggregate_as_of(
        runs,
        arrivals,
        ["network_id"],
        "started_at",
        "arrived_at",
        forward=True,
        inclusive=False,
        answer=min_aggregate(arrival),
    )
    delay = seconds_between("started_at", "answer.arrived_at")
    within_timeout = delay <= timeout_seconds
    return matched_runs.select(
        *runs.columns,
        when(within_timeout, col("answer.drop_id")).alias("drop_id"),
        when(within_timeout, col("answer.arrived_at")).alias("arrived_at"),
        when(within_timeout, delay).alias("delay_seconds"),
    )


def with_picked_reports(runs: DataFrame, drops: DataFrame) -> DataFrame:
    """Add each run's selected report (``drop_id``) and selection time (``picked_at``); both are null on timeout.

    After the first poll that finds a report, a run waits for uploads to settle and selects the latest
    report that arrived since it started. The previous poll found none, so all candidates fall in a
    fixed-length window. With time bucketed by that length, the window spans the end of one bucket and the
    start of the next. Two running maxima, one in reverse order, then avoid joining runs to every candidate.
    """
    wait_seconds = (
        ceil(col("delay_seconds") / POLL_INTERVAL_SECONDS) * POLL_INTERVAL_SECONDS
        + SETTLE_SECONDS
    )
    picked_at = (col("started_at") + make_dt_interval(secs=wait_seconds)).alias(
        "picked_at"
    )
    matched_runs = with_first_arrivals(runs, drops).select(*runs.columns, picked_at)

    def explode_buckets(start: Column, end: Column) -> Column:
        bucket_structs = (
            struct(
                lit(sign).alias("sign"),
                (time - pmod(time, lit(_PICK_WINDOW_MICROS))),
                sign * time,
            )
            for sign, time in ((-1, start), (1, end))
        )
        return inline(array(*bucket_structs)).alias("sign", "bucket", "time")

    window_end = epoch_micros("picked_at")
    arrival_time = epoch_micros("arrived_at")
    window_start = window_end - _PICK_WINDOW_MICROS + 1
    bucket_maxima = aggregate_as_of(
        matched_runs.dropna(subset="picked_at").select(
            "run_id", "network_id", explode_buckets(window_start, window_end)
        ),
        drops.select(
            "network_id",
            "modified_at",
            "file_id",
            explode_buckets(arrival_time, arrival_time),
        ),
        ["network_id", "sign", "bucket"],
        "time",
        "time",
        forward=False,
        inclusive=True,
        newest=max_aggregate(struct("modified_at", "file_id")),
    )
    return matched_runs.join(
        bucket_maxima.groupBy("run_id").agg(
            F.max("newest")["file_id"].alias("drop_id")
        ),
        "run_id",
        "left",
    )


def get_matched_drops(drops: FileSet, matched_runs: DataFrame) -> FileSet:
    """Return the reports matched to any run by :func:`with_first_arrivals` or :func:`with_picked_reports`."""
    return drops.only(
        drops.listing.join(
            matched_runs.select(col("drop_id").alias("file_id")).distinct(), "file_id"
        )
    )
