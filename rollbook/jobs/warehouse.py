"""Warehouse models for analysts and enrolment teams, rebuilt from the stored yearly files.

The models contain IDs, schools, statuses and dates, and exclude families' personal details.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    greatest,
    lit,
    lower,
    max_by,
    regexp_replace,
    regexp_substr,
    struct,
    trim,
    try_divide,
    try_element_at,
    when,
)

from rollbook.functions import paths
from rollbook.functions.arrays import string_array_literal, string_map_literal
from rollbook.operators.exports import APPLICATION_KEY, YEAR_KEY
from rollbook.operators.files import FileSet
from rollbook.operators.lookup import lookup
from rollbook.operators.ordered import OrderedRows, total
from rollbook.plans.aliases import with_published_names
from rollbook.plans.alignment import get_current_files
from rollbook.settings import APPLICATION_ID_COLUMN, DEFAULT_YEAR, YEAR_COLUMN
from rollbook.sinks.store import PATH_KEY
from rollbook.sinks.yearly_table import YearlyTable
from rollbook.storage import materialize
from rollbook.workspace import Workspace

# Maps each model column to its published source column.
_SOURCE_COLUMNS = {
    "application_id": APPLICATION_ID_COLUMN,
    "portal_student_id": "Portal_Student_ID",
    "school": "School_Applying_to",
    "grade": "Grade_Applying_To",
    "status": "Application_Status",
    "application_type": "Application_Type",
    "waitlist_number": "Waitlist_Number",
    "submitted_on": "Submission_Date",
    "offered_on": "Offered_Date",
    "accepted_on": "Accepted_Date",
    "registered_on": "Registration_Completed_Date",
    "status_changed_on": "Last_Status_Change",
}
_DATE_COLUMNS = [name for name in _SOURCE_COLUMNS if name.endswith("_on")]

# Maps each lowercased portal status to its enrolment stage.
_STAGES = {
    "submitted": "submitted",
    "waitlisted": "waitlisted",
    "offered": "offered",
    "accepted": "accepted",
    "registration complete": "registered",
    "declined": "declined",
    "withdrawn": "withdrawn",
}
_UNKNOWN = "unknown"
_NEXT_STEPS = {
    "submitted": "review application",
    "waitlisted": "offer when a seat opens",
    "offered": "follow up on offer",
    "accepted": "complete registration",
    _UNKNOWN: "check status",
}

_SCHOOL_GRADE_KEYS = [*YEAR_KEY, "school", "grade"]
_TRACKED_COLUMNS = ["school", "grade", "status", "waitlist_number"]


def refresh_warehouse_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    aliases: Mapping[str, str] | None = None,
    network_id: int | None = None,
) -> DataFrame:
    """Rebuild the ``warehouse`` from all stored years, and return its admissions funnel.

    Three models are committed together: ``applications``, one typed row per application;
    ``snapshot``, an SCD Type 2 history of the changes detected by each refresh; and ``funnel``,
    the counts and rates per year, school and grade. Former column names are resolved as in
    ``consolidate_years``.

    Only the years that were read are overwritten, and a year is left unchanged in all three models
    while any of its source files is unusable. The job report lists every file that was skipped, is
    missing a model column, or has rows without an ID or a year.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    warehouse = workspace.output("warehouse")
    stored_files = workspace.stored().where(paths.is_yearly_file(workspace.settings))
    files = _get_source_files(workspace, stored_files, aliases)
    rows = _read_source_rows(workspace, stored_files, files)
    _report_gaps(workspace, "refresh_warehouse_models", files, rows)

    lineage_columns = [*YEAR_KEY, "object_path", "loaded_at"]
    sources = (
        _filter_usable_files(files)
        .select(*lineage_columns)
        .union(rows.select(*lineage_columns))
        .dropna()
        .distinct()
    )
    if warehouse.versions():
        unusable_sources = (
            warehouse.latest("sources")
            .join(files, PATH_KEY, "left_semi")
            .join(_filter_usable_files(files), PATH_KEY, "left_anti")
        )
        sources = sources.join(unusable_sources, YEAR_KEY, "left_anti")
    sources = materialize(sources)
    load_times = materialize(
        sources.groupBy(*YEAR_KEY).agg(F.max("loaded_at").alias("loaded_at"))
    )
    rows_to_load = lookup(
        rows,
        load_times.select(*YEAR_KEY),
        YEAR_KEY,
        spread_by=["record_no"],
        how="left_semi",
    )

    with warehouse.new_version() as version:

        def overwrite_years(name: str, df: DataFrame, spread_by: str) -> DataFrame:
            if (previous_df := warehouse.latest(name)) is not None:
                df = df.unionByName(
                    lookup(
                        previous_df,
                        load_times,
                        YEAR_KEY,
                        spread_by=[spread_by],
                        how="left_anti",
                    )
                )
            return version.write(df, name)

        overwrite_years("sources", sources, "object_path")
        applications = overwrite_years(
            "applications", stage_applications(rows_to_load), "application_id"
        )
        version.write(
            update_snapshot(
                warehouse.latest("snapshot"), workspace.scoped(applications), load_times
            ),
            "snapshot",
        )
        return workspace.scoped(
            version.write(build_admissions_funnel(applications), "funnel")
        )


def refresh_tracker_source(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    aliases: Mapping[str, str] | None = None,
    network_id: int | None = None,
) -> DataFrame:
    """Rebuild and return ``tracker_source``, a work list of the applications for ``year``.

    Each row has its stage, next step, days in its current status as of the load and, if waitlisted,
    its waitlist position within its school and grade. A network whose current file is malformed keeps
    its rows from the previous refresh, so that its trackers are not emptied.
    """
    workspace = Workspace(spark, data_dir, out_dir, network_id)
    stored_files = workspace.stored()
    current_files = stored_files.only(
        get_current_files(stored_files.listing, workspace.settings, year)
    )
    files = _get_source_files(workspace, current_files, aliases)
    rows = _read_source_rows(workspace, current_files, files)
    _report_gaps(workspace, "refresh_tracker_source", files, rows)
    applications = materialize(stage_applications(rows))

    is_waitlisted = col("stage") == "waitlisted"
    waitlist_order = [
        asc_nulls_last("waitlist_number"),
        asc_nulls_last("submitted_on"),
        "application_id",
    ]
    work_list = (
        OrderedRows.by(applications, _SCHOOL_GRADE_KEYS, waitlist_order)
        .before(ahead=total(is_waitlisted.cast("int")))
        .rows()
        .withColumns(
            {
                "waitlist_position": when(is_waitlisted, col("ahead") + 1),
                "next_step": try_element_at(string_map_literal(_NEXT_STEPS), "stage"),
                "days_in_status": date_diff(
                    col("loaded_at").cast("date"), "status_changed_on"
                ),
            }
        )
        .drop("ahead")
    )
    table = YearlyTable(workspace.output("tracker_source"))
    with table.folder.new_version() as version:
        table.replace(version, _filter_usable_files(files), work_list)
    return workspace.scoped(table.read()).where(col("school_year") == year)


def stage_applications(rows: DataFrame) -> DataFrame:
    """Deduplicate source rows to one typed row per application.

    For duplicates within a year, prefer the current file, then the most recently written file, then
    the last row.
    """
    attribute_columns = [name for name in _SOURCE_COLUMNS if name != "application_id"]
    precedence = struct("is_current", "loaded_at", "file_id", "record_no")
    stage = coalesce(
        try_element_at(string_map_literal(_STAGES), lower(trim("status"))),
        lit(_UNKNOWN),
    )
    return (
        rows.groupBy(*APPLICATION_KEY)
        .agg(max_by(struct(*attribute_columns, "loaded_at"), precedence).alias("row"))
        .where(col("application_id").isNotNull())
        .select(*APPLICATION_KEY, "row.*")
        .withColumns({name: _parse_date(name) for name in _DATE_COLUMNS})
        .withColumns(
            {
                "grade": _strip_float_suffix("grade"),
                "waitlist_number": _strip_float_suffix("waitlist_number").try_cast(
                    "int"
                ),
                "stage": stage,
            }
        )
    )


def update_snapshot(
    snapshot: DataFrame | None, applications: DataFrame, load_times: DataFrame
) -> DataFrame:
    """Apply an SCD Type 2 update: close rows for changed or deleted applications and insert new versions.

    Args:
        load_times: The ``loaded_at`` of each network and year that was read. Other years are left
            unchanged, so a malformed file is not treated as the deletion of all its applications.
    """
    null_valid_to = lit(None).cast("timestamp_ntz").alias("valid_to")
    if snapshot is None:
        return applications.select(
            *APPLICATION_KEY,
            *_TRACKED_COLUMNS,
            col("loaded_at").alias("valid_from"),
            null_valid_to,
        )

    is_open = col("valid_to").isNull()
    previous_state = snapshot.where(is_open).select(
        *APPLICATION_KEY, struct(*_TRACKED_COLUMNS).alias("before"), "valid_from"
    )
    current_state = applications.select(
        *APPLICATION_KEY, struct(*_TRACKED_COLUMNS).alias("now")
    )
    joined_states = materialize(
        previous_state.join(current_state, APPLICATION_KEY, "full")
    )
    comparison = lookup(
        joined_states, load_times, YEAR_KEY, spread_by=["application_id"], how="left"
    )
    has_changed = col("loaded_at").isNotNull() & ~col("before").eqNullSafe(col("now"))
    changed_at = greatest("loaded_at", "valid_from")
    existing_rows = comparison.where(col("before").isNotNull()).select(
        *APPLICATION_KEY,
        "before.*",
        "valid_from",
        when(has_changed, changed_at).alias("valid_to"),
    )
    new_rows = comparison.where(has_changed & col("now").isNotNull()).select(
        *APPLICATION_KEY, "now.*", changed_at.alias("valid_from"), null_valid_to
    )
    return snapshot.where(~is_open).unionByName(existing_rows).unionByName(new_rows)


def build_admissions_funnel(applications: DataFrame) -> DataFrame:
    """Aggregate stage counts and offer and yield metrics per network, year, school and grade."""
    stage = col("stage")
    accepted_offer = stage.isin("accepted", "registered")
    received_offer = (
        accepted_offer
        | stage.isin("offered", "declined")
        | col("offered_on").isNotNull()
    )
    return applications.groupBy(*_SCHOOL_GRADE_KEYS).agg(
        count("*").alias("applications"),
        *(
            count_if(stage == name).alias(name)
            for name in (*_STAGES.values(), _UNKNOWN)
        ),
        count_if(received_offer).alias("offers_made"),
        (count_if(received_offer) / count("*")).alias("offer_rate"),
        try_divide(count_if(accepted_offer), count_if(received_offer)).alias(
            "yield_rate"
        ),
        avg(date_diff("offered_on", "submitted_on")).alias("mean_days_to_offer"),
    )


def _get_source_files(
    workspace: Workspace, stored_files: FileSet, aliases: Mapping[str, str] | None
) -> DataFrame:
    """Return each file with its published column ``names`` and, if it is unusable, the ``reason``."""
    contract_columns = workspace.contract.columns
    published_names = {*contract_columns.values(), *_SOURCE_COLUMNS.values()}
    known_aliases = {**contract_columns, **(aliases or {})}
    profiles = materialize(stored_files.profile())
    files = with_published_names(
        profiles,
        sorted(published_names),
        known_aliases,
        workspace.table("rename_pairs"),
    )
    reason = when(~col("sound"), "broken").when(
        ~array_contains("names", APPLICATION_ID_COLUMN), "no_id_column"
    )
    return materialize(
        files.select(
            "file_id",
            "names",
            *PATH_KEY,
            paths.path_year().alias("school_year"),
            paths.is_current_file(workspace.settings).alias("is_current"),
            col("updated_at").alias("loaded_at"),
            reason.alias("reason"),
        )
    )


def _filter_usable_files(files: DataFrame) -> DataFrame:
    return files.where(col("reason").isNull()).drop("reason")


def _read_source_rows(
    workspace: Workspace, stored_files: FileSet, files: DataFrame
) -> DataFrame:
    """Read the model columns. The year column is unreliable, so it is used only if the file path has no year."""
    rows = stored_files.select(
        _filter_usable_files(files),
        {**_SOURCE_COLUMNS, "stamped": YEAR_COLUMN},
        workspace.tokens,
    )
    return materialize(
        rows.withColumn("school_year", paths.resolve_row_year(col("stamped"))).drop(
            "stamped"
        )
    )


def _report_gaps(
    workspace: Workspace, job: str, files: DataFrame, rows: DataFrame
) -> None:
    null_key_rows = rows.where("application_id IS NULL OR school_year IS NULL")
    missing_columns = array_except(
        string_array_literal(_SOURCE_COLUMNS.values()), "names"
    ).alias("lacking_columns")
    gaps = files.select("file_id", *PATH_KEY, "reason", missing_columns).join(
        null_key_rows.groupBy("file_id").agg(count("*").alias("skipped_rows")),
        "file_id",
        "left",
    )
    workspace.report(
        job,
        gaps.where(
            "reason IS NOT NULL OR size(lacking_columns) > 0 OR skipped_rows > 0"
        ),
    )


def _parse_date(column_name: str) -> Column:
    """Parse a date from values like ``2026-08-16``, ``2026-08-16 04:18`` or ``08/16/2026``; otherwise return null."""
    iso_text = regexp_replace(
        trim(column_name), r"\A(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"
    )
    return regexp_substr(iso_text, lit(r"\A\d{4}-\d\d?-\d\d?(?!\d)")).try_cast("date")


def _strip_float_suffix(column_name: str) -> Column:
    """Strip the trailing ``.0`` that earlier rewrites added to integers."""
    return regexp_replace(column_name, r"\A(\d+)\.0\z", "$1")
