"""Expose the published years to the warehouse and read them through the same catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from rollbook.functions.arrays import (
    zip_with_ordinals,
    find_ordinals,
    string_array_literal,
    unpack_columns,
)
from rollbook.functions.csv_text import field_at
from rollbook.operators.files import FileSet
from rollbook.operators.lookup import lookup
from rollbook.plans import alignment
from rollbook.settings import (
    APPLICATION_ID_COLUMN,
    DEFAULT_YEAR,
    YEAR_COLUMN,
    check_year,
)
from rollbook.sinks import catalog
from rollbook.sinks.publishing import publish_rewrites, origin_with_header
from rollbook.sinks.schema_documents import write_schema_documents
from rollbook.sinks.store import IMPORTED, PATH_KEY, copy_origin, new_file_id
from rollbook.sources.external_table import list_catalog, read_catalog, read_schemas
from rollbook.storage import materialize
from rollbook.workspace import Workspace

VIEW = "all_years"
# Fields that the view also exposes as separate columns, mapped to their published names.
_KEY_COLUMNS = {
    YEAR_COLUMN: YEAR_COLUMN,
    "application_id": APPLICATION_ID_COLUMN,
    "application_status": "Application_Status",
}


def read_all_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Publish each network at a stable location, then register and return the ``all_years`` view over them.

    Valid stored files are published first, then overwritten by valid republished files. A network's
    schema is the header of its current file for ``year``, provided it includes the year column. Only files
    with a different header are aligned to it. History files whose year is still current are excluded.
    Every subsequent publish keeps the :mod:`~rollbook.sinks.catalog` up to date.

    The view has one row per data record, read from the CSV files through the catalog. The job
    report lists the skipped files and networks.
    """
    check_year(year)
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.store
    existing_versions = store.folder.versions()
    copy_id = new_file_id()
    imported = _profile_files(workspace.imported())
    republished = _profile_files(workspace.republished())
    checked_imported = _with_rejection_reason(imported)
    checked_republished = _with_rejection_reason(republished)
    store.adopt(checked_imported.where(col("reason").isNull()))
    store.take_over(checked_republished.where(col("reason").isNull()), copy_id)
    copy_profiles = imported.listing.withColumn("origin", lit(IMPORTED)).unionByName(
        republished.listing.withColumn("origin", copy_origin()).withColumn(
            "file_id", copy_id
        )
    )

    entries = materialize(catalog.with_exclusion_reason(store.entries()))
    active_files = store.read(entries.where(col("reason").isNull()))
    active_files = active_files.listed(
        _get_file_summaries(active_files, copy_profiles, existing_versions)
    )
    targets = alignment.get_target_headers(
        active_files, workspace.settings, year
    ).where(array_contains("target", YEAR_COLUMN))
    files = active_files.listing.drop("updated_at").withColumn(
        "width", array_size("names")
    )
    full_plan = alignment.plan_alignment(alignment.with_targets(files, targets))
    plan = materialize(full_plan.drop("added_columns", "removed_columns"))
    rewrites = plan.where(col("action") == alignment.REWRITTEN)
    publish_rewrites(
        workspace,
        active_files,
        rewrites,
        origin_with_header("alignment"),
        read_back=False,
    )

    catalog.write_manifests(materialize(store.entries()), workspace.catalog)
    columns = targets.select("network_id", inline(zip_with_ordinals("target")))
    schema_docs = materialize(write_schema_documents(columns, workspace.catalog))
    _report_skipped_files(
        workspace,
        {
            "stored": checked_imported.listing,
            "republished": checked_republished.listing,
            "store": entries,
        },
        schema_docs,
    )

    listing = list_catalog(workspace)
    schemas = read_schemas(workspace, listing).join(
        schema_docs, "network_id", "left_semi"
    )
    layout_cols = {
        "keys": find_ordinals("target", string_array_literal(_KEY_COLUMNS.values())),
        "columns": size("target"),
    }
    rows = read_catalog(
        workspace, materialize(schemas.withColumns(layout_cols)), listing
    )
    key_values = transform(
        "keys", lambda ordinal: field_at(col("record_text"), ordinal, col("columns"))
    )
    keyed_rows = rows.withColumn("keys", workspace.tokens.clean_all(key_values))
    view_df = unpack_columns(keyed_rows, "keys", _KEY_COLUMNS).select(
        *PATH_KEY, "path_year", *_KEY_COLUMNS, "record_text"
    )
    view_df.createOrReplaceTempView(VIEW)
    return view_df


def _profile_files(files: FileSet) -> FileSet:
    """Profile the files' records to collect the metadata needed for copying and alignment."""
    return files.listed(materialize(files.profile(count_records=True)))


def _with_rejection_reason(files: FileSet) -> FileSet:
    """Add a rejection ``reason``, which is null only for the valid file with the highest id at each path."""
    latest_valid_id = F.max(when(col("sound"), col("file_id"))).over(
        Window.partitionBy(*PATH_KEY)
    )
    reason = when(~col("sound"), "broken").when(
        col("file_id") < latest_valid_id, "superseded"
    )
    listing = files.listing.select(
        "file_id", *PATH_KEY, "sound", "record_count", reason.alias("reason")
    )
    return files.listed(materialize(listing))


def _get_file_summaries(
    files: FileSet, copy_profiles: DataFrame, existing_versions: list[str]
) -> DataFrame:
    """Return the file listing with ``names`` and ``row_count``. Only files in ``existing_versions`` are read.

    Args:
        copy_profiles: Profiles of the files this run may have copied, keyed by the copy's id and origin.
    """
    metadata_cols = ["file_id", *PATH_KEY, "updated_at", "sound"]
    is_existing = col("version").isin(existing_versions)
    # Files in the store are known to be valid, so their records only need counting.
    row_counts = files.listed(
        files.listing.where(is_existing).select(*metadata_cols)
    ).row_counts()
    existing = materialize(files.listed(row_counts).headers())

    # Wrap the join key in a struct so that paths are compared null-safely.
    join_key = struct("file_id", *PATH_KEY, "origin").alias("key")
    profiles = copy_profiles.select(*existing.columns, join_key)
    new_keys = files.listing.where(~is_existing).select(join_key)
    return (
        lookup(profiles, new_keys, ["key"], spread_by=["file_id"], how="left_semi")
        .drop("key")
        .unionByName(existing)
    )


def _report_skipped_files(
    workspace: Workspace, listings: dict[str, DataFrame], schema_docs: DataFrame
) -> None:
    stored, republished, published = (
        listing.select(*PATH_KEY, lit(name).alias("listed_in"), "reason")
        for name, listing in listings.items()
    )
    files = stored.union(republished).union(published)
    networks = files.select("network_id", lit("no_schema").alias("reason")).distinct()
    without_schema = networks.join(schema_docs, "network_id", "left_anti")
    workspace.report(
        "read_all_years",
        files.dropna().unionByName(without_schema, allowMissingColumns=True),
    )
