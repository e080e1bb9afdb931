"""Select the delivered reports to ingest and validate them for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    bool_and,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.contract import Contract
from rollbook.functions.arrays import has_duplicates
from rollbook.operators.files import FileSet, explode_header_columns, get_latest_files
from rollbook.settings import TOP_FOLDER

NO_FILE = "no_file"
BROKEN = "broken"
EMPTY = "empty"
NAME_COLLISION = "name_collision"
MISSING_COLUMNS = "missing_columns"
HELD_BACK = "held_back"
PUBLISHED = "published"


def get_latest_reports(
    drops: FileSet, *, per_endpoint: bool = False, read_once: bool = False
) -> FileSet:
    """Return the latest top-level report per network, or per network and endpoint if ``per_endpoint`` is set."""
    keys = ["network_id", "endpoint"] if per_endpoint else ["network_id"]
    top_level_files = drops.listing.where(col("folder") == TOP_FOLDER).select(
        *keys, "modified_at", "file_id"
    )
    return drops.only(
        get_latest_files(top_level_files, keys, "modified_at"), read_once=read_once
    )


def assess(profiles: DataFrame, contract: Contract, *, reject_empty: bool) -> DataFrame:
    """Validate profiled reports against the contract.

    Adds ``new_names`` (the header to publish), ``missing_columns``, ``unexpected_columns`` and
    ``status`` (the first failed check, or ``published``). Missing required columns fail
    validation; unexpected columns do not.
    """
    status = (
        when(~col("sound"), BROKEN)
        .when(lit(reject_empty) & (col("row_count") == 0), EMPTY)
        .when(has_duplicates("new_names"), NAME_COLLISION)
        .when(size("missing_columns") > 0, MISSING_COLUMNS)
        .otherwise(PUBLISHED)
    )
    return (
        profiles.withColumn("new_names", contract.published_names("names"))
        .withColumns(
            {
                "missing_columns": array_except(
                    contract.canonical_names(), "new_names"
                ),
                "unexpected_columns": array_except("names", contract.raw_names()),
            }
        )
        .withColumn("status", status)
    )


def hold_back(assessed: DataFrame, held_keys: DataFrame) -> DataFrame:
    """Set the status to ``held_back`` for publishable reports whose key is in ``held_keys``."""
    status = when(col("_held") & (col("status") == PUBLISHED), HELD_BACK).otherwise(
        col("status")
    )
    flagged = assessed.join(
        held_keys.withColumn("_held", lit(True)), held_keys.columns, "left"
    )
    return flagged.withColumn("status", status).drop("_held")


def filter_publishable(assessed: DataFrame) -> DataFrame:
    """Return the reports that passed every validation check."""
    return assessed.where(col("status") == PUBLISHED)


def concatenate_profiles(sources: DataFrame) -> DataFrame:
    """Compute each network's profile for the union by name of its endpoints' reports.

    Columns are ordered by first occurrence, with endpoints sorted ascending, nulls first.
    ``sources_digest`` is a hash that identifies the set of source reports.
    """
    column_names = (
        explode_header_columns(sources, "network_id", "endpoint")
        .groupBy("network_id", "name")
        .agg(F.min(struct("endpoint", "ordinal")).alias("first_seen"))
        .groupBy("network_id")
        .agg(
            sort_array(collect_list(struct("first_seen", "name")))["name"].alias(
                "names"
            )
        )
    )
    totals = sources.groupBy("network_id").agg(
        bool_and("sound").alias("sound"),
        F.sum("row_count").alias("row_count"),
        F.max("modified_at").alias("modified_at"),
        bit_xor(xxhash64("file_id")).alias("sources_digest"),
    )
    return totals.join(column_names, "network_id", "left")


def summarize_validation(assessed: DataFrame) -> DataFrame:
    """Return each report's status with its row count and column mismatches, which are null if it is malformed."""
    is_well_formed = col("sound")
    return assessed.select(
        "network_id",
        col("file_id").alias("drop_id"),
        "status",
        when(is_well_formed, col("row_count")).alias("rows_read"),
        when(is_well_formed, col("missing_columns")).alias("missing_columns"),
        when(is_well_formed, col("unexpected_columns")).alias("unexpected_columns"),
    )


def fill_missing_networks(
    listing: DataFrame, results: DataFrame, default_status: str = NO_FILE
) -> DataFrame:
    """Add a row with ``default_status`` for each listed network that is missing from ``results``."""
    networks = listing.select("network_id").distinct()
    return networks.join(results, "network_id", "left").fillna(
        default_status, ["status"]
    )
