"""Generate schema documents for the warehouse's external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from rollbook.functions import paths
from rollbook.functions.arrays import zip_with_ordinals
from rollbook.operators.files import explode_header_columns
from rollbook.operators.lookup import lookup
from rollbook.operators.ordered import with_rank
from rollbook.plans import alignment
from rollbook.settings import DEFAULT_YEAR
from rollbook.sinks import schema_documents
from rollbook.sinks.versions import VersionedFolder
from rollbook.storage import exists, materialize
from rollbook.workspace import Workspace


def generate_table_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    network_id: int | None = None,
) -> DataFrame:
    """Write each network's ``schema.json`` from its current file for ``year``, and return the schema fields.

    Every column is a nullable string; types are not inferred. Networks whose current file is
    missing or has no valid header are listed in the job report.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    stored_files = workspace.stored()
    targets = alignment.get_target_headers(stored_files, workspace.settings, year)
    columns = write_table_schemas(workspace, targets)

    header_status = targets.select(
        "network_id", col("target").isNotNull().alias("usable")
    )
    reason = when(col("usable").isNull(), "no_current_file").when(
        ~col("usable"), "bad_header"
    )
    networks = (
        stored_files.listing.select("network_id")
        .distinct()
        .join(header_status, "network_id", "left")
    )
    workspace.report(
        "generate_table_schema",
        networks.select("network_id", reason.alias("reason")).dropna(),
    )
    return columns.withColumns(
        {
            "mode": lit(schema_documents.MODE),
            "type": lit(schema_documents.TYPE),
            "description": lit(""),
            "fields": lit("[]"),
        }
    )


def union_table_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each network's union schema, covering every column it has ever published.

    Columns are numbered by first occurrence, starting from the latest year, so current columns come
    before retired ones. Each column includes its file count and its first and last year.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    yearly_files = workspace.stored().where(paths.is_yearly_file(workspace.settings))
    # Sorting ascending on this key puts the latest year first and files without a year last.
    recency = coalesce(-col("year").cast("int"), lit(1)).alias("recency")
    files = yearly_files.headers().withColumn("year", paths.path_year())
    column_stats = materialize(
        explode_header_columns(files, "network_id", "object_path", "year")
        .groupBy("network_id", "name")
        .agg(
            F.min(struct(recency, "object_path", "file_id", "ordinal")).alias(
                "first_seen"
            ),
            count("*").alias("file_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count_if(col("ordinal") == 1).alias("files_begun"),
        )
    )
    network_file_counts = materialize(
        column_stats.groupBy("network_id").agg(
            F.sum("files_begun").alias("network_files")
        )
    )
    ranked_columns = with_rank(column_stats, ["network_id"], ["first_seen"], "ordinal")
    columns = lookup(
        ranked_columns, network_file_counts, ["network_id"], spread_by=["name"]
    ).select(
        "network_id",
        "name",
        col("ordinal").cast("int"),
        "file_count",
        "first_year",
        "last_year",
        (col("file_count") == col("network_files")).alias("in_all_files"),
    )
    return _write_schema_version(workspace.output("union_schemas"), columns)


def write_table_schemas(workspace: Workspace, targets: DataFrame) -> DataFrame:
    """Write a schema document for each network's ``target``; return ``network_id``, ``ordinal`` and ``name``."""
    columns = _write_schema_version(
        workspace.output("table_schemas"),
        targets.select("network_id", inline(zip_with_ordinals("target"))),
    )
    if exists(workspace.spark, workspace.catalog):
        materialize(schema_documents.write_schema_documents(columns, workspace.catalog))
    return columns


def _write_schema_version(folder: VersionedFolder, columns: DataFrame) -> DataFrame:
    with folder.new_version() as version:
        written_columns = version.write(columns, "columns")
        version.write(
            schema_documents.write_schema_documents(
                written_columns, f"{version.folder}/json"
            ),
            "documents",
        )
        return written_columns
