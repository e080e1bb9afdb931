"""Schema evolution jobs that keep closed years compatible with a single table definition.

A warehouse's external table binds CSV fields by position, so whenever a report column is added,
dropped or renamed, every older file must be updated to match. Values are always treated as strings:
``02134`` stays ``02134``. Malformed files are reported and left unchanged. See :mod:`rollbook.sinks.store`
for how files are validated and replaced, and why these jobs can be stopped and restarted at any point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, format_string, lit

from rollbook.functions import paths
from rollbook.functions.arrays import collect_map
from rollbook.functions.csv_text import unquote_if_blank, to_csv_record
from rollbook.jobs.schemas import write_table_schemas
from rollbook.operators.files import FileSet
from rollbook.plans import alignment, renames
from rollbook.plans.replay import replay_renames
from rollbook.settings import DEFAULT_YEAR, check_year
from rollbook.sinks.publishing import publish_rewrites, origin_with_header
from rollbook.sinks.store import as_rows
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def align_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    network_id: int | None = None,
) -> DataFrame:
    """Rewrite each history file to match the columns and order of its network's current file for ``year``.

    Missing columns are added with empty values and extra columns are dropped. Returns the records of
    the aligned files. The job report lists each file with its action and its added and dropped columns.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    stored_files = workspace.stored()
    plan = materialize(
        alignment.plan_alignment(
            alignment.profile_history_with_targets(
                stored_files, workspace.settings, year
            )
        )
    )
    aligned_files = publish_rewrites(
        workspace,
        stored_files,
        plan.where(alignment.can_align()),
        origin_with_header("alignment"),
    )
    workspace.report("align_history", alignment.summarize_alignment(plan))
    return _to_output_rows(aligned_files)


def resume_history_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Resume an alignment, rewriting only the history files that do not have the current header yet.

    Remaining work is determined from the headers, so it does not matter which tool started the alignment.
    Returns every history file with its ``action``: ``no_target``, ``broken``, ``already_aligned`` or
    ``rewritten``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stored_files = workspace.stored()
    plan = materialize(
        alignment.plan_alignment(
            alignment.profile_history_with_targets(
                stored_files, workspace.settings, year
            )
        )
    )
    publish_rewrites(
        workspace,
        stored_files,
        plan.where(col("action") == alignment.REWRITTEN),
        origin_with_header("alignment"),
    )
    return workspace.report(
        "resume_history_alignment", alignment.summarize_alignment(plan)
    ).select(
        "file_id",
        "network_id",
        "action",
        array_size("added_columns").alias("added_count"),
        array_size("removed_columns").alias("removed_count"),
        "row_count",
    )


def rename_history_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pairs: Mapping[str, str] | None = None,
    network_id: int | None = None,
) -> DataFrame:
    """Apply column renames simultaneously to each history file and return the rewritten files' records.

    Uses each network's latest request in ``rename_pairs``, unless ``pairs`` maps old names to new
    ones. A file is rejected if renaming would produce duplicate column names. The store tracks which
    request was applied to each file, so a restart never renames a file twice. Passing the same
    ``pairs`` twice in a row is treated as a restart.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    history = workspace.history()
    if pairs is None:
        files = renames.with_latest_request(
            materialize(history.profile()),
            workspace.table("rename_pairs"),
            workspace.store.rename_progress(),
        ).where(col("rename_run_id").isNotNull())
        origin = format_string("rename run %d", "rename_run_id")
    else:
        origin = lit(f"rename {sorted(pairs.items())}")
        entries = workspace.store.entries()
        already_renamed = (
            None if entries is None else entries.where(col("origin") == origin)
        )
        files = renames.with_given_pairs(
            history.where(lit(bool(pairs))).profile(), pairs, already_renamed
        )
    plan = materialize(renames.plan_renames(files).drop("names"))
    renamed_files = publish_rewrites(
        workspace, history, plan.where(col("outcome") == renames.RENAMED), origin
    )
    workspace.report(
        "rename_history_columns",
        plan.select(
            "file_id", "network_id", "object_path", "outcome", "renames", "row_count"
        ),
    )
    return _to_output_rows(renamed_files)


def migrate_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    network_id: int | None = None,
) -> DataFrame:
    """Migrate history files after a schema change: rename, align to ``year``, and write the new schema.

    Renames are applied first so that renamed columns keep their values, and each file is rewritten
    only once. Returns the records of the migrated files.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    stored_files = workspace.stored()
    target_headers = alignment.get_target_headers(
        stored_files, workspace.settings, year
    )
    profiles = materialize(
        stored_files.where(paths.is_history_file(workspace.settings)).profile()
    )
    profiles_with_requests = renames.with_latest_request(
        profiles, workspace.table("rename_pairs"), workspace.store.rename_progress()
    )
    renamed_profiles = renames.plan_renames(profiles_with_requests).withColumn(
        "names", col("new_names")
    )
    plan = materialize(
        alignment.plan_alignment(
            alignment.with_targets(renamed_profiles, target_headers)
        )
    )

    origin = origin_with_header(concat_ws(" ", lit("migration"), "rename_run_id"))
    migrated_files = publish_rewrites(
        workspace, stored_files, plan.where(alignment.can_align()), origin
    )
    write_table_schemas(workspace, target_headers)
    workspace.report("migrate_history", alignment.summarize_alignment(plan))
    return _to_output_rows(migrated_files)


def replay_rename_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each network's pending rename requests in order and return the changed columns' lineage.

    A request that would produce duplicate column names in a file is skipped for that file and reported;
    later requests still apply. Each changed file is written once, with its final column names. Requests
    applied to a file in an earlier run are not reapplied, but those that the run skipped are replayed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    history = workspace.history()
    files = materialize(
        renames.with_progress(history.profile(), workspace.store.rename_progress())
    ).where("sound")
    replay_result = replay_renames(files, workspace.table("rename_pairs"))
    changes = materialize(replay_result.changes)

    final_names = changes.groupBy("file_id", "replayed_through").agg(
        collect_map("original_name", "final_name").alias("renames")
    )
    plan = materialize(
        renames.plan_renames(files.join(final_names, "file_id")).drop("names")
    )
    publish_rewrites(
        workspace,
        history,
        plan,
        format_string("rename runs through %d", "replayed_through"),
    )
    workspace.report("skipped_rename_runs", replay_result.skipped)
    return changes.select(
        "file_id",
        "ordinal",
        "original_name",
        "final_name",
        "times_renamed",
        "last_run_id",
    )


def roll_over_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Close the year before ``year`` by moving its file to history, aligned to the new columns.

    The file is added to history and removed from the current folder in a single commit, after a row
    count check, so an interruption cannot lose a year. Returns the updated listing of all stored files.
    """
    closing_year = f"{int(check_year(year)) - 1:04d}"
    workspace = Workspace(spark, data_dir, out_dir)
    settings = workspace.settings
    stored_files = workspace.stored()
    closing_files = stored_files.only(
        alignment.get_current_files(stored_files.listing, settings, closing_year)
    )
    profiles_with_targets = alignment.with_targets(
        closing_files.profile(),
        alignment.get_target_headers(stored_files, settings, year),
    )
    plan = materialize(alignment.plan_alignment(profiles_with_targets))

    move_plan = plan.where(alignment.can_align()).withColumn(
        "object_path", paths.history_path(settings, closing_year)
    )
    origin = format_string(f"roll-over of {closing_year}, file %d", "file_id")
    publish_rewrites(workspace, closing_files, move_plan, origin)
    workspace.report("roll_over_year", alignment.summarize_alignment(plan))

    files_after_rollover = workspace.stored()
    moved_flags = workspace.store.entries().select(
        "file_id", (col("origin") == origin).alias("moved")
    )
    listing = (
        files_after_rollover.listed(files_after_rollover.row_counts())
        .headers()
        .join(moved_flags, "file_id", "left")
        .fillna(False, ["moved"])
    )
    return listing.select(
        "network_id",
        "object_path",
        col("file_id").alias("source_file_id"),
        "moved",
        to_csv_record("names").alias("header_text"),
        "row_count",
    )


def _to_output_rows(rewritten_files: FileSet) -> DataFrame:
    return as_rows(rewritten_files, "file_id").withColumn(
        "record_text", unquote_if_blank(col("record_text"))
    )
