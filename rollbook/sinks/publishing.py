"""Publish reports as current-year files, and rewrite stored files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, size, xxhash64

from rollbook.functions.paths import current_path
from rollbook.operators.files import FileSet
from rollbook.operators.lookup import lookup
from rollbook.operators.ordered import OrderedRows, total
from rollbook.operators.rewrite import (
    build_header_records,
    projection_by_name,
    rewrite_files,
    rewrite_rows,
)
from rollbook.settings import YEAR_COLUMN
from rollbook.sinks.store import new_file_id
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def publish_reports(
    workspace: Workspace,
    drops: FileSet,
    reports: DataFrame,
    year: Column | str,
    *,
    read_back: bool = True,
) -> FileSet | None:
    """Publish each report as its network's current file for ``year``, setting the year column and renaming columns.

    Args:
        reports: Validated reports, one per network and year. ``new_names`` lists the columns
            to publish, in order.
    """
    source_reports = reports.withColumnsRenamed({"file_id": "drop_id"})
    files = _plan_year_files(
        workspace, source_reports, year, format_string("drop %d", "drop_id")
    )

    def build_records(pending_files: DataFrame) -> DataFrame:
        return _build_year_records(
            workspace, drops, pending_files, pending_files.withColumn("offset", lit(0))
        )

    return workspace.store.publish(files, build_records, read_back=read_back)


def publish_concatenated(
    workspace: Workspace,
    drops: FileSet,
    network_profiles: DataFrame,
    source_profiles: DataFrame,
    year: str,
) -> FileSet:
    """Union each network's reports by column name, in endpoint order, and publish as its current file for ``year``.

    Args:
        network_profiles: The validated, combined profile of each network to publish.
        source_profiles: The profiles of their source reports.
    """
    files = _plan_year_files(
        workspace, network_profiles, year, format_string("drops %x", "sources_digest")
    )
    source_offsets = (
        OrderedRows.by(source_profiles, ["network_id"], ["endpoint"])
        .before(offset=total("last_record_no"))
        .rows()
        .select("network_id", col("file_id").alias("drop_id"), "names", "offset")
    )

    def build_records(pending_files: DataFrame) -> DataFrame:
        targets = pending_files.select("network_id", "file_id", "new_names", "stamp")
        file_mappings = materialize(
            lookup(source_offsets, targets, ["network_id"], spread_by=["drop_id"])
        )
        return _build_year_records(workspace, drops, pending_files, file_mappings)

    return workspace.store.publish(files, build_records)


def publish_rewrites(
    workspace: Workspace,
    stored_files: FileSet,
    files: DataFrame,
    origin: Column,
    *,
    read_back: bool = True,
) -> FileSet | None:
    """Republish each stored file at its ``object_path``, using the ``picks`` projection and ``new_names`` header."""
    return workspace.store.publish(
        files.withColumn("origin", origin),
        lambda pending_files: rewrite_files(
            stored_files, pending_files, workspace.tokens
        ),
        read_back=read_back,
    )


def origin_with_header(source_label: Column | str) -> Column:
    """Build an origin string that includes a hash of ``new_names``, so a header change triggers reprocessing."""
    return format_string("%s, header %x", lit(source_label), xxhash64("new_names"))


def _plan_year_files(
    workspace: Workspace, reports: DataFrame, year: Column | str, source_label: Column
) -> DataFrame:
    return reports.withColumns(
        {
            "object_path": current_path(workspace.settings, year),
            "stamp": lit(year),
            "origin": origin_with_header(source_label),
            "drop_modified_at": col("modified_at"),
        }
    ).withColumn("file_id", new_file_id())


def _build_year_records(
    workspace: Workspace, drops: FileSet, files: DataFrame, file_mappings: DataFrame
) -> DataFrame:
    """Build the records of ``files``. Each ``file_mappings`` row maps a source ``drop_id`` to a target ``file_id``."""
    contract = workspace.contract
    year_column = contract.columns.get(YEAR_COLUMN, YEAR_COLUMN)
    rewrite_specs = file_mappings.select(
        col("drop_id").alias("file_id"),
        col("file_id").alias("target_id"),
        size("names").alias("width"),
        projection_by_name(
            contract.rename("names"), "new_names", stamped=year_column
        ).alias("picks"),
        "stamp",
        "offset",
    )
    data_records = rewrite_rows(drops, rewrite_specs, workspace.tokens).select(
        col("target_id").alias("file_id"),
        (col("offset") + col("record_no")).alias("record_no"),
        "record_text",
    )
    return build_header_records(files).unionByName(data_records)
