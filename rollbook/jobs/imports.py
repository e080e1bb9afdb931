"""Build the input tables from a column map and directories of CSV files."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from rollbook.contract import Contract, NullTokens
from rollbook.functions.paths import is_report_drop
from rollbook.functions.times import timestamp_ntz_literal
from rollbook.operators.files import FileSet
from rollbook.operators.lookup import prune_by_ids
from rollbook.settings import POLL_INTERVAL_SECONDS, MAX_POLLS, SETTLE_SECONDS
from rollbook.sources.csv_folder import list_folder, read_csv_files
from rollbook.sources.tables import SCHEMAS, read_table, table_path
from rollbook.storage import exists, materialize, materialize_step
from rollbook.workspace import Workspace

_LOG = "import_log"
_STORED_LOG = "stored_import_log"


def create_tables(
    spark: SparkSession,
    data_dir: str,
    contract: Contract,
    null_tokens: NullTokens,
    published_dir: str | None = None,
) -> None:
    """Initialize the tables in a new ``data_dir``, failing if a table already exists.

    Yearly files under ``published_dir`` are imported as the stored files and logged in ``stored_import_log``,
    as :func:`import_landing_files` does for landing files. All other data tables start empty.
    """
    seed_rows = {
        "column_map": [
            (raw_name, ordinal, new_name)
            for ordinal, (raw_name, new_name) in enumerate(contract.columns.items(), 1)
        ],
        "null_tokens": [(token,) for token in ("", *sorted(null_tokens.spellings))],
    }
    tables = {
        name: spark.createDataFrame(seed_rows.get(name, []), schema).coalesce(1)
        for name, schema in SCHEMAS.items()
    }
    if published_dir is not None:
        source_files = read_csv_files(list_folder(spark, published_dir), published_dir)
        source_files = FileSet(
            source_files.listing, materialize_step(source_files.records)
        )
        tables[_STORED_LOG] = _build_log_entries(source_files)
        tables["stored_records"] = source_files.records
        tables["stored_files"] = source_files.listing.dropna(
            subset="network_id"
        ).select(
            "file_id",
            "network_id",
            col("path").alias("object_path"),
            col("modified_at").alias("updated_at"),
        )
    for name, table in tables.items():
        table.write.parquet(table_path(data_dir, name))


def import_landing_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    now: datetime,
    endpoint_pattern: str | None = None,
) -> DataFrame:
    """Append new files under ``landing_dir`` to the landing tables and return their listing rows.

    Files are identified by network, name and modification time, so archiving one does not reimport it.
    A file modified in the last 30 seconds may still be uploading and is deferred to the next import.
    Records are written before the listing, so a stream never sees a file without its contents.

    Every file is logged in ``import_log`` with its ``location``, size and modification time, plus a
    ``reason`` if ``sound`` is false. Empty and non-UTF-8 files are listed without records and are
    therefore treated as malformed. Files outside any network's folder are only logged.

    Args:
        endpoint_pattern: A regex whose first group extracts the portal endpoint from a file name.
    """
    if not exists(spark, table_path(data_dir, "landing_files")):
        for name in ("landing_records", "landing_files"):
            _append_to_table(spark.createDataFrame([], SCHEMAS[name]), data_dir, name)
    existing_files = read_table(spark, data_dir, "landing_files")
    endpoint = (
        regexp_extract("file_name", endpoint_pattern, 1)
        if endpoint_pattern
        else lit("")
    )
    candidate_files = (
        list_folder(spark, landing_dir)
        .where(
            col("modified_at")
            <= timestamp_ntz_literal(now - timedelta(seconds=SETTLE_SECONDS))
        )
        .withColumns(
            {
                "drop_id": col("file_id"),
                "folder": regexp_extract("path", r"(?s)\A(.*)/", 1),
                "file_name": substring_index("path", "/", -1),
                "arrived_at": timestamp_ntz_literal(now),
            }
        )
        .withColumn("endpoint", nullif(endpoint, lit("")))
        .join(existing_files, ["network_id", "file_name", "modified_at"], "left_anti")
    )
    logged_ids = (
        read_table(spark, data_dir, _LOG).select("drop_id")
        if exists(spark, table_path(data_dir, _LOG))
        else None
    )
    if logged_ids is not None:
        previously_rejected = candidate_files.where(col("network_id").isNull()).join(
            logged_ids, "drop_id", "left_semi"
        )
        candidate_files = candidate_files.join(
            previously_rejected, "drop_id", "left_anti"
        )
    new_files = materialize(candidate_files)
    new_listing = new_files.dropna(subset="network_id").select(*existing_files.columns)
    if logged_ids is not None and new_files.isEmpty():
        return new_listing

    # An import interrupted between writes may have already written records and log entries for some of these files.
    source_files = read_csv_files(new_files, landing_dir)
    loaded_ids = (
        prune_by_ids(
            read_table(spark, data_dir, "landing_records"), new_files, "drop_id"
        )
        .select("drop_id")
        .distinct()
    )
    pending_files = materialize(
        new_files.dropna(subset="network_id").join(loaded_ids, "drop_id", "left_anti")
    )
    _append_to_table(
        source_files.records_of(pending_files).withColumnRenamed("file_id", "drop_id"),
        data_dir,
        "landing_records",
    )

    landing_records = read_table(spark, data_dir, "landing_records").withColumnRenamed(
        "drop_id", "file_id"
    )
    log_entries = _build_log_entries(
        FileSet(source_files.listing, landing_records, narrowed=True)
    ).withColumnRenamed("file_id", "drop_id")
    _append_to_table(
        (
            log_entries
            if logged_ids is None
            else log_entries.join(logged_ids, "drop_id", "left_anti")
        ),
        data_dir,
        _LOG,
    )
    _append_to_table(new_listing, data_dir, "landing_files")
    return new_listing


def wait_for_reports(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    endpoint_pattern: str | None = None,
    looks: int = MAX_POLLS,
    network_id: int | None = None,
) -> DataFrame:
    """Poll every 30 seconds until new reports (for ``network_id``, if given) are imported, and return them.

    Raises:
        TimeoutError: No report arrived within ``looks`` polls, so an ingest would only load a stale one.
    """
    workspace = Workspace(spark, data_dir, network_id=network_id)
    for attempt in range(looks):
        if attempt:
            sleep(POLL_INTERVAL_SECONDS)
        new_files = import_landing_files(
            spark, data_dir, landing_dir, datetime.now(UTC), endpoint_pattern
        )
        reports = workspace.scoped(new_files).where(is_report_drop(workspace.settings))
        if not reports.isEmpty():
            return reports
    raise TimeoutError(f"no new report in {landing_dir} after {looks} looks")


def _build_log_entries(files: FileSet) -> DataFrame:
    reason = (
        when(col("network_id").isNull(), "no_network")
        .when(col("problem").isNotNull(), col("problem"))
        .when(col("size_bytes") == 0, "empty_file")
        .when(col("width").isNull(), "bad_header")
        .when(~col("sound"), "malformed_record")
    )
    validation_columns = reason.isNull().alias("sound"), reason.alias("reason")
    metadata_columns = (
        "file_id",
        "network_id",
        "location",
        "size_bytes",
        "modified_at",
        "row_count",
    )
    return files.profile(names=False).select(*metadata_columns, *validation_columns)


def _append_to_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    df.write.mode("append").parquet(table_path(data_dir, table_name))
