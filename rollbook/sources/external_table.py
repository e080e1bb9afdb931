"""Read the published years as a warehouse would, using only the :mod:`~rollbook.sinks.catalog` and the CSV files."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    from_json,
    inline,
    lit,
    size,
    split,
    xxhash64,
)

from rollbook.functions.paths import path_year
from rollbook.operators.files import FileSet
from rollbook.operators.rewrite import projection_by_name, rewrite_rows
from rollbook.plans.alignment import with_targets
from rollbook.sinks.catalog import MANIFEST, MANIFEST_SCHEMA, location_in_store
from rollbook.sinks.schema_documents import SCHEMA_FILE_NAME
from rollbook.sources.csv_folder import list_folder, read_csv_files
from rollbook.sources.text_files import read_text_files
from rollbook.storage import exists, materialize
from rollbook.workspace import Workspace


def list_catalog(workspace: Workspace) -> DataFrame:
    """Return a materialized listing of the catalog. Pass it to the readers as ``listing`` to avoid relisting."""
    catalog_path = _catalog_path(workspace)
    if not exists(workspace.spark, catalog_path):
        raise AnalysisException(
            f"[PATH_NOT_FOUND] Path does not exist: {catalog_path}."
        )
    return list_folder(workspace.spark, catalog_path)


def read_schemas(workspace: Workspace, listing: DataFrame | None = None) -> DataFrame:
    """Return a materialized table of ``network_id`` and ``target``, the column names in its ``schema.json``."""
    documents = _read_catalog_files(workspace, listing, SCHEMA_FILE_NAME, whole=True)
    network_id = element_at(split("path", "/"), -2).cast("bigint").alias("network_id")
    column_names = from_json("text", "array<struct<name: string>>")["name"]
    return materialize(documents.select(network_id, column_names.alias("target")))


def read_catalog(
    workspace: Workspace, schemas: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Read the data records of the networks in ``schemas``, serialized in each network's ``target`` layout.

    Columns are matched by name, so values stay aligned even if a year was published with a different
    layout after the schema was written. Raises an error if a listed part cannot be read.

    Returns:
        ``network_id``, ``object_path``, ``path_year``, ``record_text``, and the other columns of ``schemas``.
    """
    parts = _read_manifest_parts(workspace, listing)
    metadata_cols = ["object_path", *schemas.drop("target").columns]
    rewrite_specs = (
        with_targets(parts.headers(), schemas)
        .where(col("target").isNotNull())
        .select(
            "file_id",
            *metadata_cols,
            size("names").alias("width"),
            projection_by_name("names", "target").alias("picks"),
            lit("").alias("stamp"),
        )
    )
    rows = rewrite_rows(parts, rewrite_specs, workspace.tokens)
    return rows.select(*metadata_cols, path_year().alias("path_year"), "record_text")


def read_external_table(workspace: Workspace) -> DataFrame:
    """Read all years for the workspace's network, with one string column per field in its ``schema.json``.

    Column names that differ only in case require ``spark.sql.caseSensitive``.
    """
    if workspace.network_id is None:
        raise ValueError("every network has columns of its own, so name one")
    (schema,) = read_schemas(workspace).collect()
    parts = _read_manifest_parts(workspace)
    columns = {name: name for name in schema.target}
    table = parts.select(
        parts.headers().select("file_id", "names"), columns, workspace.tokens
    )
    return table.drop("file_id", "record_no")


def _catalog_path(workspace: Workspace) -> str:
    return (
        workspace.catalog
        if workspace.network_id is None
        else f"{workspace.catalog}/{workspace.network_id}"
    )


def _read_catalog_files(
    workspace: Workspace,
    listing: DataFrame | None,
    file_name: str,
    *,
    whole: bool = False,
) -> DataFrame:
    """Read the ``path`` and ``text`` of catalog files named ``file_name``, skipping hidden folders."""
    catalog_path = _catalog_path(workspace)
    listing = list_catalog(workspace) if listing is None else listing
    is_match = col("location").rlike(rf"\A(?:[^._][^/]*/)*{re.escape(file_name)}\z")
    texts = read_text_files(listing.where(is_match), catalog_path, whole=whole)
    return texts.select(
        concat(lit(f"{catalog_path}/"), "location").alias("path"), "text"
    )


def _read_manifest_parts(
    workspace: Workspace, listing: DataFrame | None = None
) -> FileSet:
    entry = from_json("text", MANIFEST_SCHEMA, {"mode": "FAILFAST"})
    manifest_entries = _read_catalog_files(workspace, listing, MANIFEST).select(
        inline(array(entry))
    )
    part_listing = materialize(
        manifest_entries.select(
            "*", location_in_store(), xxhash64("path").alias("file_id")
        )
    )
    parts = read_csv_files(part_listing, workspace.store.folder.root)
    if unreadable := parts.listing.where(col("problem").isNotNull()).first():
        raise OSError(
            f"{unreadable.path} is in the catalog but cannot be read: {unreadable.problem}"
        )
    return parts
