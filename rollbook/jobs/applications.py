"""Application tables that preserve the history otherwise lost when a year is overwritten.

Both merge jobs maintain a narrow *sightings* table that records which applications appear in which
exports. This makes merges idempotent and order-independent: an export may arrive twice, in
several batches, or out of order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from rollbook.contract import NullTokens
from rollbook.functions.arrays import pack_columns, unpack_columns
from rollbook.functions.times import timestamp_ntz_literal
from rollbook.operators.exports import (
    APPLICATION_KEY,
    EXPORT_KEY,
    YEAR_KEY,
    build_export_sequence,
    merge_periods,
    report_columns,
)
from rollbook.operators.lookup import lookup
from rollbook.sinks.yearly_table import YearlyTable
from rollbook.storage import materialize
from rollbook.workspace import Workspace

_SIGHTINGS = "sightings"
_LATEST_EXPORTS = "latest_exports"


def upsert_applications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    received_after: datetime | None = None,
) -> DataFrame:
    """Upsert the exports into the ``applications`` table and return its main columns.

    The table has one row per application with the latest values of all report columns. ``is_deleted`` flags
    applications missing from their year's latest export. ``received_after`` limits the merge to
    recent rows; it is safe to overlap with earlier runs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = YearlyTable(workspace.output("applications"))
    merge_applications(
        table, _read_received_rows(workspace, received_after), workspace.tokens
    )
    return table.read().select(
        *APPLICATION_KEY,
        "application_status",
        "school_applying_to",
        "grade_applying_to",
        "last_update_date",
        "first_exported_at",
        "last_exported_at",
        "export_count",
        "is_deleted",
    )


def merge_applications(
    table: YearlyTable, report_rows: DataFrame, null_tokens: NullTokens
) -> None:
    """Upsert and soft-delete applications for the years in ``report_rows``."""
    columns = [name for name in report_columns(report_rows) if name != "application_id"]
    valid_rows = report_rows.where(null_tokens.is_filled(col("application_id")))
    exported_at = col("exported_at")
    states = valid_rows.withColumns(
        {"first_exported_at": exported_at, "last_exported_at": exported_at}
    )
    sightings = valid_rows.select(*APPLICATION_KEY, "exported_at").distinct()
    exports = report_rows.select(*EXPORT_KEY)
    years = report_rows.select(*YEAR_KEY).distinct()

    if table.exists():
        years = materialize(years)
        states = states.unionByName(table.rows_of(years), allowMissingColumns=True)
        sightings = sightings.join(
            _read_recent_sightings(table, exports), sightings.columns, "left_anti"
        )
        exports = exports.unionByName(table.folder.latest(_LATEST_EXPORTS))

    with table.folder.new_version() as version:
        latest_exports = version.write(_get_latest_exports(exports), _LATEST_EXPORTS)
        merged = _merge_states(states, version.write(sightings, _SIGHTINGS), columns)
        applications = (
            lookup(merged, latest_exports, YEAR_KEY, spread_by=["application_id"])
            .withColumn("is_deleted", col("last_exported_at") < exported_at)
            .withColumn("_values", null_tokens.clean_all("_values"))
            .drop("exported_at")
        )
        table.replace(version, years, unpack_columns(applications, "_values", columns))


def application_status_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    received_after: datetime | None = None,
) -> DataFrame:
    """Merge the exports into the SCD Type 2 table ``status_periods`` and return it.

    A period is a maximal run of consecutive exports in which an application has the same status. It
    is valid from its first export until the first export after the run; ``valid_to`` is null while it is open.
    ``received_after`` limits the merge to recent rows; it is safe to overlap with earlier runs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = YearlyTable(workspace.output("status_periods"))
    merge_status_periods(
        table, _read_received_rows(workspace, received_after), workspace.tokens
    )
    return table.read()


def merge_status_periods(
    table: YearlyTable, report_rows: DataFrame, null_tokens: NullTokens
) -> None:
    """Close and open status periods in ``table``.

    For each network and year, the cutoff is the earliest export in ``report_rows``; earlier history is unchanged.
    Periods active at the cutoff are truncated there and extended using the exports from then on.
    """
    # Rows without an id are kept as one sighting, since their export still closes other periods.
    tracked_cols = ["application_id", "application_status"]
    incoming = null_tokens.clean_columns(
        report_rows.select(*EXPORT_KEY, "row_no", *tracked_cols), tracked_cols
    )
    cutoffs = incoming.groupBy(*YEAR_KEY).agg(F.min("exported_at").alias("cut"))
    with table.folder.new_version() as version:
        if table.exists():
            cutoffs, existing = materialize(cutoffs), _read_recent_sightings(
                table, incoming
            )
            new_sightings = version.write(
                _deduplicate_sightings(incoming).subtract(existing), _SIGHTINGS
            )
            periods = _extend_status_periods(
                table.rows_of(cutoffs), existing.unionByName(new_sightings), cutoffs
            )
        else:
            periods = _build_status_periods(
                version.write(_deduplicate_sightings(incoming), _SIGHTINGS)
            )
        table.replace(version, cutoffs, periods)


def application_status_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count applications by school, grade and status in the latest export of each network and year.

    The counts overwrite those years in the ``status_counts`` table; other years are unchanged.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    group_cols = ["school_applying_to", "grade_applying_to", "application_status"]
    rows = workspace.table("report_rows").select(
        *EXPORT_KEY, "row_no", "application_id", *group_cols
    )
    latest_exports = materialize(_get_latest_exports(rows))
    valid_rows = workspace.tokens.clean_columns(
        rows, ["application_id", *group_cols]
    ).dropna(subset="application_id")
    counts = materialize(
        lookup(
            valid_rows,
            latest_exports,
            EXPORT_KEY,
            spread_by=["row_no"],
            how="left_semi",
        )
        .groupBy(*EXPORT_KEY, "application_id")
        .agg(max_by(struct(*group_cols), "row_no").alias("group"))
        .groupBy(*EXPORT_KEY, "group")
        .agg(count("*").alias("application_count"))
        .select(*YEAR_KEY, "group.*", "application_count", "exported_at")
    )
    table = YearlyTable(workspace.output("status_counts"), spread_by=group_cols)
    with table.folder.new_version() as version:
        table.replace(version, latest_exports, counts)
    return counts


def _read_received_rows(
    workspace: Workspace, received_after: datetime | None
) -> DataFrame:
    rows = workspace.table("report_rows")
    return (
        rows
        if received_after is None
        else rows.where(col("received_at") > timestamp_ntz_literal(received_after))
    )


def _get_latest_exports(df: DataFrame) -> DataFrame:
    return df.groupBy(*YEAR_KEY).agg(F.max("exported_at").alias("exported_at"))


def _read_recent_sightings(table: YearlyTable, df: DataFrame) -> DataFrame:
    """Read the sightings at or after the earliest export in ``df``. The filter is pushed down to the scan."""
    (earliest,) = df.agg(F.min("exported_at")).first()
    return table.folder.history(_SIGHTINGS).where(
        col("exported_at") >= timestamp_ntz_literal(earliest or datetime.max)
    )


def _merge_states(
    states: DataFrame, new_sightings: DataFrame, columns: list[str]
) -> DataFrame:
    """Keep the latest ``_values`` for each application and add the new sightings to its export count."""
    state_struct = struct(
        "last_exported_at", "row_no", pack_columns(columns).alias("_values")
    )
    return (
        states.withColumn("latest", state_struct)
        .drop(*columns)
        .unionByName(
            new_sightings.withColumn("export_count", lit(1)), allowMissingColumns=True
        )
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.min("first_exported_at").alias("first_exported_at"),
            F.sum("export_count").alias("export_count"),
            F.max("latest").alias("latest"),
        )
        .select(*APPLICATION_KEY, "export_count", "first_exported_at", "latest.*")
    )


def _deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Keep the row with the highest ``row_no`` for each export and application."""
    last_row = F.max(struct("row_no", "application_status")).alias("row")
    return (
        sightings.groupBy(*EXPORT_KEY, "application_id")
        .agg(last_row)
        .select(*EXPORT_KEY, "application_id", "row.*")
    )


def _extend_status_periods(
    existing: DataFrame, sightings: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Keep the ``existing`` periods up to their year's cutoff and rebuild the rest from the sightings."""
    periods, sightings = (
        lookup(df, cutoffs, YEAR_KEY, spread_by=["application_id"])
        for df in (existing, sightings)
    )
    cutoff = col("cut")
    is_closed = coalesce(col("valid_to") < cutoff, lit(False))
    active_periods = periods.where(
        ~is_closed & (col("valid_from") < cutoff)
    ).withColumn("valid_to", cutoff)
    recent_sightings = materialize(
        _deduplicate_sightings(sightings.where(col("exported_at") >= cutoff))
    )
    return _build_status_periods(
        recent_sightings, active_periods.drop("cut")
    ).unionByName(periods.where(is_closed).drop("cut"))


def _build_status_periods(
    sightings: DataFrame, active_periods: DataFrame | None = None
) -> DataFrame:
    """Build an interval from each sighting to the next export, then merge the intervals and ``active_periods``."""
    valid_rows = sightings.where(col("application_id").isNotNull())
    intervals = lookup(
        valid_rows,
        build_export_sequence(sightings),
        EXPORT_KEY,
        spread_by=["application_id"],
    ).select(
        *APPLICATION_KEY,
        "application_status",
        col("exported_at").alias("valid_from"),
        col("next_exported_at").alias("valid_to"),
    )
    if active_periods is not None:
        intervals = intervals.unionByName(active_periods)
    return merge_periods(intervals, APPLICATION_KEY, "application_status")
