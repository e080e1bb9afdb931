"""Readers for the input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# ``report_rows`` has no declared schema because its columns depend on the report.
SCHEMAS = {
    "landing_files": (
        "drop_id bigint, network_id bigint, endpoint string, folder string, file_name string,"
        " modified_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "landing_records": "drop_id bigint, record_no bigint, record_text string",
    "stored_files": "file_id bigint, network_id bigint, object_path string, updated_at timestamp_ntz",
    "stored_records": "file_id bigint, record_no bigint, record_text string",
    "republished_files": "file_id bigint, network_id bigint, object_path string, updated_at timestamp_ntz",
    "republished_records": "file_id bigint, record_no bigint, record_text string",
    "job_runs": (
        "run_id bigint, network_id bigint, started_at timestamp_ntz, school_year string,"
        " warehouse_refresh boolean, align_history boolean, tracker_refresh boolean, generate_schema boolean"
    ),
    "rename_pairs": "run_id bigint, pair_no int, network_id bigint, old_name string, new_name string",
    "column_map": "raw_name string, ordinal int, canonical_name string",
    "null_tokens": "token string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one. Raises if the table does not exist."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read a table as a stream that picks up every Parquet file added to it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
