"""Plan the schema alignment of each history file with its network's current-year file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_except, coalesce, col, lit, when

from rollbook.functions import paths
from rollbook.functions.arrays import has_duplicates
from rollbook.operators.files import FileSet, get_latest_files
from rollbook.operators.lookup import lookup
from rollbook.operators.rewrite import projection_by_name
from rollbook.settings import YEAR_COLUMN, Settings, check_year
from rollbook.storage import materialize

NO_TARGET = "no_target"
BROKEN = "broken"
NAME_COLLISION = "name_collision"
ALREADY_ALIGNED = "already_aligned"
REWRITTEN = "rewritten"


def get_current_files(listing: DataFrame, settings: Settings, year: str) -> DataFrame:
    """Return each network's current file for ``year``. If a path is listed twice, use the latest write."""
    candidates = listing.where(
        col("object_path") == paths.current_path(settings, check_year(year))
    )
    return get_latest_files(candidates, ["network_id"], "updated_at")


def get_target_headers(stored: FileSet, settings: Settings, year: str) -> DataFrame:
    """Return ``network_id`` and ``target``, the header of its current file for ``year``; null if invalid.

    No records are read if the listing already has ``names``.
    """
    current_files = get_current_files(stored.listing, settings, year)
    headers = (
        current_files
        if "names" in current_files.columns
        else stored.listed(current_files).headers()
    )
    return materialize(headers.select("network_id", col("names").alias("target")))


def with_targets(files: DataFrame, network_targets: DataFrame) -> DataFrame:
    """Add the network's ``target`` header to each of ``files``, null if there is none."""
    return lookup(
        files, network_targets, ["network_id"], spread_by=["file_id"], how="left"
    )


def profile_history_with_targets(
    stored: FileSet, settings: Settings, year: str
) -> DataFrame:
    """Profile every history file and add its ``target`` header."""
    return with_targets(
        stored.where(paths.is_history_file(settings)).profile(),
        get_target_headers(stored, settings, year),
    )


def plan_alignment(files: DataFrame) -> DataFrame:
    """Decide how to align profiled files with their ``target`` header.

    Adds ``action`` and, where :func:`can_align` is true, ``new_names``, ``picks``,
    ``added_columns`` and ``removed_columns``. A target without the year column is rejected, because
    aligning to it would drop the year from every history file. Names can only collide in a file
    whose ``names`` were renamed after profiling.
    """
    has_target = coalesce(array_contains("target", YEAR_COLUMN), lit(False))
    action = (
        when(~has_target, NO_TARGET)
        .when(~col("sound"), BROKEN)
        .when(has_duplicates("names"), NAME_COLLISION)
        .when(col("names") == col("target"), ALREADY_ALIGNED)
        .otherwise(REWRITTEN)
    )
    plan_columns = {
        "new_names": col("target"),
        "picks": projection_by_name("names", "target"),
        "added_columns": array_except("target", "names"),
        "removed_columns": array_except("names", "target"),
    }
    conditional_columns = {
        name: when(can_align(), expr) for name, expr in plan_columns.items()
    }
    return (
        files.withColumn("action", action)
        .withColumns(conditional_columns)
        .drop("names", "target")
    )


def can_align() -> Column:
    """Return whether a file will have its target's columns once the plan is applied."""
    return col("action").isin(ALREADY_ALIGNED, REWRITTEN)


def summarize_alignment(plan: DataFrame) -> DataFrame:
    """Return each planned file's action, added and removed columns, and retained row count."""
    row_count = when(can_align(), col("row_count")).alias("row_count")
    return plan.select(
        "file_id",
        "network_id",
        "object_path",
        "action",
        "added_columns",
        "removed_columns",
        row_count,
    )
