"""Ingest delivered reports into the published yearly files.

Each job reads a report as text, sets ``school_year_4_digit``, renames columns according to the
contract and fully overwrites that network's year. A network whose report fails validation keeps its
existing data and does not block other networks. With ``hold``, a job also rejects reports that
``detect_abnormal_drops`` put on hold in the same ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    struct,
    when,
)

from rollbook.functions.paths import is_current_file, is_year
from rollbook.functions.times import timestamp_ntz_literal
from rollbook.operators.files import FileSet, get_latest_files
from rollbook.operators.lookup import lookup
from rollbook.plans import ingest, runs
from rollbook.settings import ARCHIVE_FOLDER, DEFAULT_YEAR, check_year
from rollbook.sinks.publishing import publish_concatenated, publish_reports
from rollbook.sinks.store import as_rows
from rollbook.storage import materialize
from rollbook.workspace import Workspace

DEFAULT_RESTORE_POINT = datetime(2026, 12, 1)
NOT_RESTORABLE = "no_usable_report"


def ingest_run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    reject_empty: bool = True,
    hold: bool = False,
    network_id: int | None = None,
) -> DataFrame:
    """Publish each network's latest report if it passes validation, and report the status.

    Returns one row per network. ``status`` is ``no_file``, ``broken``, ``empty`` (only with
    ``reject_empty``), ``name_collision``, ``missing_columns``, ``held_back`` (only with ``hold``) or
    ``published``. The job report also lists the missing and unexpected columns.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    _, report = _ingest_latest_reports(
        workspace,
        "ingest_run_report",
        check_year(year),
        hold,
        reject_empty=reject_empty,
    )
    return report.select(
        "network_id",
        "drop_id",
        "status",
        "rows_read",
        array_size("missing_columns").alias("missing_count"),
        array_size("unexpected_columns").alias("unexpected_count"),
    )


def ingest_replace_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    hold: bool = False,
) -> DataFrame:
    """Publish the latest reports to the current folder and return the records of all current files.

    The first run copies the imported current files unchanged. Each report then overwrites only its
    network's ``year``. An empty report produces a header-only file.
    """
    check_year(year)
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.store
    is_current = is_current_file(workspace.settings)
    store.adopt(workspace.imported().where(is_current))
    _ingest_latest_reports(
        workspace,
        "ingest_replace_year",
        year,
        hold,
        reject_empty=False,
        read_back=False,
    )
    return as_rows(
        store.read(store.entries().where(is_current)), "network_id", "object_path"
    )


def ingest_contract_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    hold: bool = False,
) -> DataFrame:
    """Publish only the contract's columns, in contract order, and return the published records.

    This prevents a question added to the report from shifting columns in a table that binds by position.
    Empty reports are rejected, and the job report lists each network's ``dropped_columns``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    published_files, _ = _ingest_latest_reports(
        workspace,
        "ingest_contract_columns",
        check_year(year),
        hold,
        reject_empty=True,
        contract_only=True,
    )
    return as_rows(published_files, "network_id")


def ingest_all_endpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    hold: bool = False,
) -> DataFrame:
    """Union each endpoint's latest report into one yearly file per network and return the records.

    Columns are matched by name, and those missing from a source are empty in its rows. One malformed or
    held source blocks its entire network, because a missing endpoint would look like withdrawals.
    """
    check_year(year)
    workspace = Workspace(spark, data_dir, out_dir)
    drops = ingest.get_latest_reports(workspace.drops(), per_endpoint=True)
    source_profiles = materialize(drops.profile())
    validation_results = ingest.assess(
        ingest.concatenate_profiles(source_profiles),
        workspace.contract,
        reject_empty=False,
    )
    if hold:
        held_sources = source_profiles.join(
            workspace.held_back().select(col("drop_id").alias("file_id")), "file_id"
        )
        validation_results = ingest.hold_back(
            validation_results, held_sources.select("network_id").distinct()
        )
    network_results = materialize(validation_results)
    published_files = publish_concatenated(
        workspace,
        drops,
        ingest.filter_publishable(network_results),
        source_profiles,
        year,
    )

    source_summary = source_profiles.select(
        "network_id",
        "endpoint",
        col("file_id").alias("drop_id"),
        "sound",
        col("row_count").alias("rows_read"),
    )
    statuses = network_results.select(
        "network_id", col("status").alias("network_status")
    )
    workspace.report(
        "ingest_all_endpoints",
        lookup(source_summary, statuses, ["network_id"], spread_by=["drop_id"]),
    )
    return as_rows(published_files, "network_id")


def restore_year_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    restore_point: datetime = DEFAULT_RESTORE_POINT,
    hold: bool = False,
    network_id: int | None = None,
) -> DataFrame:
    """Roll back a bad load by republishing ``year`` from the latest valid archived report as of ``restore_point``.

    Archived reports that are malformed, empty or missing columns are skipped. Returns the restored
    records. The job report also lists networks with no report to restore from.
    """
    check_year(year)
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    is_candidate = (col("folder") == ARCHIVE_FOLDER) & (
        col("modified_at") <= timestamp_ntz_literal(restore_point)
    )
    archived_drops = workspace.drops().where(is_candidate)
    validation_results = validate_reports(
        workspace, archived_drops, hold, reject_empty=True
    )
    latest_valid_drops = archived_drops.only(
        get_latest_files(
            ingest.filter_publishable(validation_results), ["network_id"], "modified_at"
        )
    )
    published_files = publish_reports(
        workspace, latest_valid_drops, latest_valid_drops.listing, year
    )
    summary = ingest.fill_missing_networks(
        workspace.landing_listing(),
        ingest.summarize_validation(latest_valid_drops.listing),
        NOT_RESTORABLE,
    )
    workspace.report("restore_year_from_archive", summary)
    return as_rows(published_files, "network_id", "drop_id")


def ingest_then_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hold: bool = False,
) -> DataFrame:
    """Process the runs that trigger a warehouse or tracker refresh and return one row per run.

    A run uses the first report to arrive in its polling window, and succeeds if its year is valid and
    the report is publishable. The latest successful run's report is retained for each network and year.
    One request per successful run is appended to ``refresh_requests`` only after the years are
    committed, so a refresh never starts on missing data. No refresh is requested twice.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    runs_with_drops = runs.with_first_arrivals(
        _get_refresh_runs(workspace), workspace.drop_listing()
    )
    drops = runs.get_matched_drops(workspace.drops(), runs_with_drops)
    valid_reports = ingest.filter_publishable(validate_reports(workspace, drops, hold))

    row_counts = valid_reports.select(col("file_id").alias("drop_id"), "row_count")
    is_successful = is_year(col("school_year")) & col("row_count").isNotNull()
    outcome_columns = {
        "refresh_requested": is_successful,
        "rows_published": when(is_successful, col("row_count")),
    }
    run_results = materialize(
        lookup(
            runs_with_drops, row_counts, ["drop_id"], spread_by=["run_id"], how="left"
        ).withColumns(outcome_columns)
    )
    successful_runs = run_results.where("refresh_requested")

    outbox = workspace.output("refresh_requests")
    runs_to_publish = _get_runs_to_publish(successful_runs, outbox.history())
    publish_reports(
        workspace,
        drops,
        materialize(valid_reports.join(runs_to_publish, ["network_id", "file_id"])),
        col("school_year"),
    )
    outbox.append_new(successful_runs.select(*runs.REFRESH_REQUEST_COLUMNS), ["run_id"])
    return run_results.select(
        "run_id", "network_id", "target", "drop_id", *outcome_columns
    )


def validate_reports(
    workspace: Workspace, drops: FileSet, hold: bool, *, reject_empty: bool = False
) -> DataFrame:
    """Validate reports against the contract (and the hold list, if ``hold``) and materialize the results."""
    validation_results = ingest.assess(
        drops.profile(), workspace.contract, reject_empty=reject_empty
    )
    if hold:
        validation_results = ingest.hold_back(
            validation_results,
            workspace.held_back().select(col("drop_id").alias("file_id")),
        )
    return materialize(validation_results)


def _get_refresh_runs(workspace: Workspace) -> DataFrame:
    return (
        workspace.table("job_runs")
        .withColumn("target", runs.refresh_target(runs.flagged_job()))
        .where(col("target").isNotNull())
        .select("run_id", "network_id", "started_at", "school_year", "target")
    )


def _get_runs_to_publish(
    successful_runs: DataFrame, existing_requests: DataFrame | None
) -> DataFrame:
    """Return the latest successful run per network and year, unless it was already processed."""
    run_struct = struct("started_at", "run_id", col("drop_id").alias("file_id"))
    latest_runs = successful_runs.groupBy("network_id", "school_year").agg(
        F.max(run_struct).alias("run")
    )
    candidate_runs = latest_runs.select(
        "network_id", "school_year", "run.run_id", "run.file_id"
    )
    return (
        candidate_runs
        if existing_requests is None
        else candidate_runs.join(existing_requests, "run_id", "left_anti")
    )


def _ingest_latest_reports(
    workspace: Workspace,
    job: str,
    year: str,
    hold: bool,
    *,
    reject_empty: bool,
    contract_only: bool = False,
    read_back: bool = True,
) -> tuple[FileSet | None, DataFrame]:
    """Publish each network's latest report and return the published files (if ``read_back``) and the job report."""
    contract = workspace.contract
    drops = ingest.get_latest_reports(workspace.drops(), read_once=True)
    validation_results = validate_reports(
        workspace, drops, hold, reject_empty=reject_empty
    )
    valid_reports = ingest.filter_publishable(validation_results)
    summary = ingest.summarize_validation(validation_results)
    if contract_only:
        contract_columns = array_distinct(contract.canonical_names())
        valid_reports = valid_reports.withColumn("new_names", contract_columns)
        summary = summary.withColumn(
            "dropped_columns", array_except("unexpected_columns", contract_columns)
        )
    published_files = publish_reports(
        workspace, drops, valid_reports, year, read_back=read_back
    )
    return published_files, workspace.report(
        job, ingest.fill_missing_networks(workspace.landing_listing(), summary)
    )
