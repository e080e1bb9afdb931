"""Spark ingestion of school application reports, with schema drift handling.

Every function exported here is a job: it takes a session and the input table directory, and
returns a DataFrame. Jobs that write output also take an ``out_dir``; see
:class:`rollbook.workspace.Workspace`.
"""

from rollbook.audits.exports import (
    approx_column_cardinality,
    export_changes,
    repeated_application_ids,
)
from rollbook.audits.headers import (
    drop_header_drift,
    header_change_log,
    header_versions,
    unmapped_columns,
)
from rollbook.audits.history import (
    external_table_mismatches,
    history_column_profile,
    history_file_counts,
    history_header_drift,
    history_number_damage,
    history_year_check,
)
from rollbook.audits.preview import publish_preview
from rollbook.audits.renames import rename_preview
from rollbook.audits.runs import approx_delivery_delay, stale_pick_audit
from rollbook.audits.suggestions import suggest_column_renames
from rollbook.jobs.all_years import read_all_years
from rollbook.jobs.applications import (
    application_status_counts,
    application_status_history,
    upsert_applications,
)
from rollbook.jobs.copies import consolidate_years, export_stored_files
from rollbook.jobs.dispatch import dispatch_runs
from rollbook.jobs.history import (
    align_history,
    migrate_history,
    rename_history_columns,
    replay_rename_runs,
    resume_history_alignment,
    roll_over_year,
)
from rollbook.jobs.ingest import (
    ingest_all_endpoints,
    ingest_contract_columns,
    ingest_replace_year,
    ingest_run_report,
    ingest_then_refresh,
    restore_year_from_archive,
)
from rollbook.jobs.landing import (
    download_landing_files,
    latest_settled_drop,
    quarantine_bad_records,
    rotate_landing_area,
)
from rollbook.jobs.nightly import run_nightly_ingest
from rollbook.jobs.notices import notify_failed_ingests
from rollbook.jobs.outcomes import record_run_outcomes
from rollbook.jobs.schemas import generate_table_schema, union_table_schema
from rollbook.jobs.students import link_student_ids
from rollbook.jobs.warehouse import refresh_tracker_source, refresh_warehouse_models
from rollbook.learning.anomalies import detect_abnormal_drops
from rollbook.learning.recognition import recognize_columns
from rollbook.streaming.alerts import stream_drift_alerts
from rollbook.streaming.archive import stream_archive_consumed
from rollbook.streaming.ingest import stream_ingest_once, stream_ingest_year
from rollbook.streaming.waiting import stream_wait_for_drop

__all__ = [
    "align_history",
    "application_status_counts",
    "application_status_history",
    "approx_column_cardinality",
    "approx_delivery_delay",
    "consolidate_years",
    "detect_abnormal_drops",
    "dispatch_runs",
    "download_landing_files",
    "drop_header_drift",
    "export_changes",
    "export_stored_files",
    "external_table_mismatches",
    "generate_table_schema",
    "header_change_log",
    "header_versions",
    "history_column_profile",
    "history_file_counts",
    "history_header_drift",
    "history_number_damage",
    "history_year_check",
    "ingest_all_endpoints",
    "ingest_contract_columns",
    "ingest_replace_year",
    "ingest_run_report",
    "ingest_then_refresh",
    "latest_settled_drop",
    "link_student_ids",
    "migrate_history",
    "notify_failed_ingests",
    "publish_preview",
    "quarantine_bad_records",
    "read_all_years",
    "recognize_columns",
    "record_run_outcomes",
    "refresh_tracker_source",
    "refresh_warehouse_models",
    "rename_history_columns",
    "rename_preview",
    "repeated_application_ids",
    "replay_rename_runs",
    "restore_year_from_archive",
    "resume_history_alignment",
    "roll_over_year",
    "rotate_landing_area",
    "run_nightly_ingest",
    "stale_pick_audit",
    "stream_archive_consumed",
    "stream_drift_alerts",
    "stream_ingest_once",
    "stream_ingest_year",
    "stream_wait_for_drop",
    "suggest_column_renames",
    "union_table_schema",
    "unmapped_columns",
    "upsert_applications",
]
