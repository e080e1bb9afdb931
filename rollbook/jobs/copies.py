"""Full exports of the stored years, as a consolidated Spark table or as verified CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    struct,
    when,
    xxhash64,
)

from rollbook.functions import csv_text, paths
from rollbook.functions.arrays import string_array_literal
from rollbook.operators.drift import findings
from rollbook.operators.files import is_data, is_header
from rollbook.plans.aliases import with_published_names
from rollbook.settings import YEAR_COLUMN
from rollbook.sinks.catalog import location_in_store, explode_parts
from rollbook.sinks.store import PATH_KEY, Store
from rollbook.sources.csv_folder import read_csv_files
from rollbook.sources.csv_splits import MISSING
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def consolidate_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write all valid yearly files to the ``all_years`` Parquet table with the contract's columns, and return it.

    Columns are matched by name, so history files need not be aligned first. A column also matches
    its raw name, one of the ``aliases``, or a name in one of its network's rename requests.
    Missing values become null. The table is partitioned by the year in the file name, falling back to
    the row's year column if that is four digits. The job report lists the malformed files and every
    dropped column with its ``values_lost``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    contract = workspace.contract
    null_tokens = workspace.tokens
    yearly_files = workspace.stored().where(paths.is_yearly_file(workspace.settings))
    columns = {name: name for name in (YEAR_COLUMN, *contract.columns.values())}
    profiles = materialize(
        yearly_files.profile().select(*PATH_KEY, "file_id", "names", "sound")
    )
    valid_files = profiles.where("sound").drop("sound")
    all_aliases = {**contract.columns, **(aliases or {})}
    files = materialize(
        with_published_names(
            valid_files, columns, all_aliases, workspace.table("rename_pairs")
        )
    )

    extras = files.withColumn(
        "extras", findings("dropped_column", "names", string_array_literal(columns))
    )
    value_counts = yearly_files.count_values(
        extras, col("extras.ordinal"), null_tokens.is_filled
    )
    dropped = extras.select(*PATH_KEY, "file_id", inline("extras")).join(
        value_counts, ["file_id", "ordinal"], "left"
    )
    data_loss = dropped.selectExpr(
        *PATH_KEY,
        "file_id",
        "side AS reason",
        "column_name",
        "nvl(value_count, 0) AS values_lost",
    )
    malformed_files = profiles.where("NOT sound").selectExpr(
        *PATH_KEY, "file_id", "'broken' AS reason"
    )
    workspace.report(
        "consolidate_years",
        data_loss.unionByName(malformed_files, allowMissingColumns=True),
    )

    df = yearly_files.select(files, columns, null_tokens).withColumn(
        YEAR_COLUMN, paths.resolve_row_year(col(YEAR_COLUMN))
    )
    with workspace.output("all_years").new_version() as version:
        return version.write(df, partition_by=YEAR_COLUMN)


def export_stored_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ensure every valid yearly file is in the store as CSV, then verify all its files by reading them back.

    Run this before pointing the warehouse at the store, and again whenever file integrity is in doubt.
    Returns each published file with its row count and the ``verdict`` from :func:`reconcile`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    imported = workspace.imported().where(paths.is_yearly_file(workspace.settings))
    workspace.store.adopt(imported.listed(imported.sound_files()))
    return workspace.report("export_stored_files", reconcile(workspace.store))


def reconcile(store: Store) -> DataFrame:
    """Compare the CSV files in storage with the published records.

    The verdict is ``missing`` if any part file is missing, ``ok`` if the contents match, and ``differs`` otherwise.
    """
    published = store.read(store.entries())
    part_listing = explode_parts(published.listing).select(
        xxhash64("path").alias("file_id"),
        col("file_id").alias("whole_id"),
        location_in_store(),
        "size_bytes",
    )
    parts = read_csv_files(part_listing, store.folder.root)
    part_digests = parts.listing.join(
        _compute_content_digests(parts.records), "file_id", "left"
    ).withColumn("file_id", col("whole_id"))
    has_missing_part = bool_or(col("problem") == MISSING).alias("gone")
    missing_flags = parts.listing.groupBy(col("whole_id").alias("file_id")).agg(
        has_missing_part
    )

    verdict = when(col("gone"), "missing").when(
        col("found").eqNullSafe(col("expected")), "ok"
    )
    return (
        published.listing.join(
            _aggregate_file_digests(
                _compute_content_digests(published.records), "expected"
            ),
            "file_id",
            "left",
        )
        .join(
            _aggregate_file_digests(
                part_digests.where("row_count IS NOT NULL OR problem IS NOT NULL"),
                "found",
            ),
            "file_id",
            "left",
        )
        .join(missing_flags, "file_id", "left")
        .select(
            *PATH_KEY,
            "expected.row_count",
            verdict.otherwise("differs").alias("verdict"),
        )
    )


def _compute_content_digests(records: DataFrame) -> DataFrame:
    """Compute the row count, data checksum and header checksum of each file or part file."""
    text = col("record_text")
    return records.groupBy("file_id").agg(
        count_if(is_data()).alias("row_count"),
        F.sum(when(is_data(), xxhash64(text)).otherwise(0).cast("decimal(20,0)")).alias(
            "rows"
        ),
        xxhash64(csv_text.header_names(F.max(when(is_header(), text)))).alias("header"),
    )


def _aggregate_file_digests(digests: DataFrame, output_col: str) -> DataFrame:
    file_digest = struct(
        F.sum("row_count").alias("row_count"),
        F.sum("rows").alias("rows"),
        array(F.min("header"), F.max("header")).alias("headers"),
    )
    return digests.groupBy("file_id").agg(file_digest.alias(output_col))
