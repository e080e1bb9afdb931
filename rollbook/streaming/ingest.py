"""Ingest reports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nullifzero,
    struct,
    try_element_at,
)

from rollbook.contract import NullTokens
from rollbook.functions import csv_text
from rollbook.functions.paths import current_path
from rollbook.jobs.ingest import validate_reports
from rollbook.operators.files import FileSet, get_latest_files
from rollbook.operators.lookup import prune_by_ids
from rollbook.plans import ingest
from rollbook.settings import (
    APPLICATION_ID_COLUMN,
    DEFAULT_YEAR,
    YEAR_COLUMN,
    check_year,
)
from rollbook.sinks.publishing import publish_reports
from rollbook.sinks.store import as_rows
from rollbook.storage import materialize
from rollbook.streaming.follow import stream_landing_reports, follow
from rollbook.workspace import Workspace

# Fields that the raw history also exposes as top-level columns, mapped to their source header names.
_KEY_COLUMNS = {
    "application_id": APPLICATION_ID_COLUMN,
    "application_status": "Application_Status",
    "school_applying_to": "School_Applying_to",
    "last_update_date": "Last_Update_Date",
}


def stream_ingest_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    hold: bool = False,
) -> DataFrame:
    """Publish each network's latest valid report as its data for ``year``, and return the published records.

    The store tracks each year's source report, so a late-arriving older report or a replayed batch
    overwrites nothing. Invalid reports are appended to ``reports/unusable_drops``. With ``hold``,
    so are reports quarantined by ``detect_abnormal_drops``; each is retried once it is released.
    """
    check_year(year)
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.store
    rejection_log = workspace.output("reports/unusable_drops")
    is_target_year = col("object_path") == current_path(workspace.settings, year)

    def publish_latest_reports(batch_df: DataFrame) -> None:
        if hold and rejection_log.versions():
            quarantined = rejection_log.history().where(
                col("status") == ingest.HELD_BACK
            )
            released_ids = quarantined.join(
                workspace.held_back(), "drop_id", "left_anti"
            ).selectExpr("drop_id AS file_id")
            batch_df = batch_df.unionByName(
                workspace.drop_listing().join(released_ids, "file_id", "left_semi")
            )
        validation_results = validate_reports(
            workspace, workspace.landing().only(batch_df), hold
        )
        candidates = get_latest_files(
            ingest.filter_publishable(validation_results), ["network_id"], "modified_at"
        )
        entries = store.entries(validation_results)
        if entries is not None:
            candidates = _filter_newer_than_published(
                candidates, entries.where(is_target_year)
            )
        files_to_publish = workspace.landing().only(candidates)
        publish_reports(workspace, files_to_publish, files_to_publish.listing, year)
        rejected = ingest.summarize_validation(validation_results).where(
            col("status") != ingest.PUBLISHED
        )
        rejection_log.append_new(rejected, ["drop_id"])

    follow(
        workspace,
        f"ingest_year_{year}",
        stream_landing_reports(workspace),
        publish_latest_reports,
    )
    return as_rows(
        store.read(store.entries().where(is_target_year & col("drop_id").isNotNull())),
        "network_id",
        "drop_id",
    )


def stream_ingest_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Append every well-formed report to ``raw_history`` exactly once, and return that table's main columns.

    ``rows`` holds all ``fields`` of each record, ``files`` lists each report with its field ``names``,
    and ``broken`` lists the malformed reports that were skipped. All three are committed atomically, and
    a report already recorded there is never ingested again, even if the stream's checkpoint is lost.
    """
    check_year(year)
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.output("raw_history")

    def append_new_reports(batch_df: DataFrame) -> None:
        if table.versions():
            processed_files = table.history("files").unionByName(
                table.history("broken")
            )
            batch_df = batch_df.join(
                prune_by_ids(processed_files, batch_df, "file_id"),
                "file_id",
                "left_anti",
            )
            if batch_df.isEmpty():
                return
        drops = workspace.landing().only(batch_df)
        profiles = materialize(drops.profile())
        well_formed_files = profiles.where("sound")
        with table.new_version(logs=["files", "broken"]) as version:
            version.write(
                _build_raw_rows(drops, well_formed_files, workspace.tokens).withColumn(
                    YEAR_COLUMN, lit(year)
                )
            )
            version.write(well_formed_files, "files")
            version.write(profiles.where(~col("sound")), "broken")

    follow(
        workspace, "ingest_once", stream_landing_reports(workspace), append_new_reports
    )
    rows = table.history().withColumnRenamed("file_id", "drop_id")
    return rows.select(
        "drop_id", "network_id", "modified_at", YEAR_COLUMN, *_KEY_COLUMNS
    )


def _build_raw_rows(
    drops: FileSet, files: DataFrame, null_tokens: NullTokens
) -> DataFrame:
    """Return each record with its source file metadata, raw ``fields``, and cleaned key columns."""
    ordinals = {
        name: nullifzero(array_position("names", header))
        for name, header in _KEY_COLUMNS.items()
    }
    files_with_ordinals = files.withColumns(ordinals).select(
        "file_id", "network_id", "file_name", "modified_at", *ordinals
    )
    key_values = {
        name: null_tokens.clean(try_element_at("fields", col(name).cast("int")))
        for name in _KEY_COLUMNS
    }
    parsed_rows = drops.rows(files_with_ordinals).withColumn(
        "fields", csv_text.fields(col("record_text"))
    )
    return parsed_rows.withColumns(key_values).drop("record_text")


def _filter_newer_than_published(
    candidates: DataFrame, year_entries: DataFrame
) -> DataFrame:
    published_versions = year_entries.select(
        "network_id", struct("drop_modified_at", "drop_id").alias("published")
    )
    candidate_version = struct(
        col("modified_at").alias("drop_modified_at"), col("file_id").alias("drop_id")
    )
    is_newer = col("published").isNull() | (candidate_version > col("published"))
    return (
        candidates.join(published_versions, "network_id", "left")
        .where(is_newer)
        .drop("published")
    )
