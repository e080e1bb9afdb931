"""Test audit edge cases against hand-computed expected rows."""

from collections import Counter

import pytest

import rollbook
from tests.support.outputs import to_multiset
from tests.support.tables import CURRENT, HISTORY, day

HEADER = "Application_ID,zip-code"
THIS_YEAR = CURRENT.format(2027)
OLD = HISTORY.format(2025)
OLDER = HISTORY.format(2024)
UNDATED = "applications_historical/paper.csv"


@pytest.fixture
def gives(spark, tables, tmp_path):
    def assert_job_output(job, *expected_rows):
        assert to_multiset(job(spark, tables.write(tmp_path))) == Counter(expected_rows)

    return assert_job_output


def test_header_versions_ignore_quoting_and_bom_but_not_column_order(tables, gives):
    tables.drop('a,"b,c"', "too,many,fields", modified=day(3))
    tables.drop('\ufeff"a","b,c"', network=2, folder="archive", modified=day(1))
    tables.drop('"b,c",a')
    tables.drop("a,a")
    tables.drop("a", name="other.csv")
    gives(
        rollbook.header_versions,
        ('a,"b,c"', 2, 2, 2, day(1), day(3)),
        ('"b,c",a', 2, 1, 1, day(0), day(0)),
    )


def test_inserted_column_does_not_mark_other_columns_as_moved(tables, gives):
    first_id = tables.drop("a,b,c")
    tables.drop("a,a", modified=day(1))
    tables.drop("z", endpoint="", modified=day(1))
    second_id = tables.drop("new,a,b,c", modified=day(2))
    third_id = tables.drop("new,c,a", modified=day(2))
    gives(
        rollbook.header_change_log,
        (second_id, first_id, "new", "added", None, 1),
        (third_id, second_id, "b", "removed", 3, None),
        (third_id, second_id, "a", "moved", 2, 3),
        (third_id, second_id, "c", "moved", 4, 2),
    )


def test_unmapped_columns_use_latest_report_per_network_if_valid(tables, gives):
    tables.drop("older", "1")
    tables.drop(
        f"Zip,ZIP,1st,{'é' * 19},{'x' * 20}", "1,NA,x", "1,y", " ", modified=day(1)
    )
    tables.drop("ZIP", "z", network=2)
    tables.drop("sound", network=3)
    tables.drop("broken", "1,2", network=3, modified=day(1))
    gives(
        rollbook.unmapped_columns,
        ("ZIP", 2, 3, 2, True, False, True),
        ("1st", 1, 2, 1, False, False, False),
        ("é" * 19, 1, 2, 0, False, False, False),
        ("x" * 20, 1, 2, 0, True, True, False),
    )


def test_publish_preview_compares_shared_columns_of_last_row_per_id(tables, gives):
    stored_records = ["same,NA,2020,x", "edited,1,2020,x", "gone", "NA,9"]
    tables.stored(
        THIS_YEAR, "Application_ID,Zip,school_year_4_digit,retired", *stored_records
    )
    tables.drop(
        f"{HEADER},school_year_4_digit,new",
        "same,5",
        "same,,2027,y",
        "edited,01",
        "fresh",
        ",9",
    )
    tables.stored(THIS_YEAR, "Application_ID", "1", network=2)
    tables.drop(f"{HEADER},Zip", "2", network=2)
    changes = (
        (1, "edited", "changed", 1),
        (1, "gone", "removed", None),
        (1, "fresh", "added", None),
    )
    gives(rollbook.publish_preview, *changes)


def test_history_drift_counts_lost_values_and_ignores_column_order(tables, gives):
    tables.stored(THIS_YEAR, "a,b", "broken,but,with,a,header")
    drifted_id = tables.stored(OLD, "gone,a,empty", "1", "1", "NA")
    tables.stored(OLDER, "b,a")
    tables.stored(OLD, "no target", network=2)
    gives(
        rollbook.history_header_drift,
        (drifted_id, 1, "missing", "b", 2, 0),
        (drifted_id, 1, "unexpected", "gone", 1, 2),
        (drifted_id, 1, "unexpected", "empty", 3, 0),
    )


def test_positional_mismatches_count_null_tokens_as_misread(tables, gives):
    tables.stored(THIS_YEAR, "a,b")
    wider_id = tables.stored(OLD, "a,B,c", "1,NA,", "1")
    narrower_id = tables.stored(OLDER, "a", "1")
    tables.stored(UNDATED, "a,b", "1,2")
    mismatches = (
        (wider_id, 2, "b", "B", 1),
        (wider_id, 3, None, "c", 0),
        (narrower_id, 2, "b", None, 0),
    )
    gives(rollbook.external_table_mismatches, *mismatches)


def test_numeric_corruption_check_requires_full_value_match(tables, gives):
    corrupted = ["2134.0", '"1e+5"', "1.2e+18"]
    at_risk = ["00", "1234567890123456"]
    unaffected = ["0", "123456789012345", "2134.00", " 02", "12e+5", "٠٢", '"07\n"']
    file_id = tables.stored(OLD, "value,unused", *corrupted, *at_risk, *unaffected)
    tables.stored(THIS_YEAR, "value", "1.0")
    gives(rollbook.history_number_damage, (file_id, "value", 3, 2, 12))


def test_year_column_values_are_compared_as_strings(tables, gives):
    dated_id = tables.stored(OLD, "school_year_4_digit", "2025", "2025", "2025.0", "NA")
    no_year_column_id = tables.stored(OLDER, "a", "1")
    undated_id = tables.stored(UNDATED, "school_year_4_digit", "2020", '""')
    tables.stored(HISTORY.format(2023), "school_year_4_digit")
    gives(
        rollbook.history_year_check,
        (dated_id, 1, "2025", "2025", 2, "ok"),
        (dated_id, 1, "2025", "2025.0", 1, "mismatch"),
        (dated_id, 1, "2025", None, 1, "no_value"),
        (no_year_column_id, 1, "2024", None, 1, "no_column"),
        (undated_id, 1, None, "2020", 1, "no_path_year"),
        (undated_id, 1, None, None, 1, "no_value"),
    )


def test_column_profile_aggregates_across_networks_and_schemas(tables, gives):
    tables.stored(OLD, "a,b", "😀😀,NA", "x", "x")
    tables.stored(OLD, "b,a", ",x", network=2)
    tables.stored(OLD, "a,unused", network=3)
    tables.stored(UNDATED, "a", "not counted")
    gives(
        rollbook.history_column_profile,
        ("2025", "a", 3, 4, 4, 1.0, 2, 2),
        ("2025", "b", 2, 4, 0, 0.0, 0, None),
        ("2025", "unused", 1, 0, 0, None, 0, None),
    )


def test_rename_preview_allows_swaps_and_uses_last_pair_per_column(tables, gives):
    tables.stored(OLD, "a,b", "broken,but,with,a,header")
    tables.stored(OLDER, "a")
    tables.stored(UNDATED, "a,a")
    swap_run = tables.run(renames=[("a", "b"), ("b", "a")])
    collision_run = tables.run(renames=[("a", "x"), ("a", "b"), ("b", "b")])
    no_files_run = tables.run(network=2, renames=[("a", "b")])
    gives(
        rollbook.rename_preview,
        (1, swap_run, "a", "b", 0, 0, 2),
        (1, swap_run, "b", "a", 1, 0, 1),
        (1, collision_run, "a", "b", 0, 1, 1),
        (1, collision_run, "b", "b", 1, 1, 0),
        (2, no_files_run, "a", "b", 0, 0, 0),
    )


def test_rename_suggestions_require_at_least_three_values(tables, gives):
    tables.stored(
        THIS_YEAR, "school,also,few,kept", "A,A,y,A", "B,B,n,B", "C,C,NA,C", "D,,,D"
    )
    file_id = tables.stored(
        OLD, "campus,answer,other,kept", "A,y,A", "B,n,1", "C,NA,2", "NA,,3"
    )
    gives(
        rollbook.suggest_column_renames,
        (file_id, "campus", "school", 0.75),
        (file_id, "campus", "also", 1.0),
    )


def test_stale_pick_orders_existing_files_by_modification_time_not_arrival(
    tables, gives
):
    latest_drop_id = tables.drop(
        modified=day(1, seconds=0.5), arrived=day(0), folder="archive"
    )
    tables.drop(modified=day(0), arrived=day(1))
    tables.drop(modified=day(5), arrived=day(1, microseconds=1))
    run = tables.run(day(1), year=None)
    early_run = tables.run(day(-1))
    tables.run(day(1), flags=["schema"])
    gives(
        rollbook.stale_pick_audit,
        (run, 1, 2, latest_drop_id, -1),
        (early_run, 1, 0, None, None),
    )


def test_export_changes_treat_missing_values_as_equal(tables, gives):
    def row(application_id, notes=None):
        return {"application_id": application_id, "notes": notes}

    tables.export(
        day(0), row("same", "NA"), row("edited", "x"), row("gone"), row(None, "x")
    )
    for received in (day(1), day(9)):
        tables.export(
            day(1),
            row("same", "overruled"),
            row("same", ""),
            row("edited"),
            row("new"),
            received=received,
        )
    tables.export(day(2), row("of another year"), year="2025")
    gives(
        rollbook.export_changes,
        (1, "2026", day(1), "edited", "notes", "changed", "x", None),
        (1, "2026", day(1), "gone", "application_id", "removed", None, None),
        (1, "2026", day(1), "new", "application_id", "added", None, None),
    )


def test_duplicate_id_conflicts_treat_null_tokens_as_null(tables, gives):
    id_note_pairs = [
        ("1", "NA"),
        ("1", None),
        ("2", "x"),
        ("2", "X"),
        ("3", "x"),
        ("NA", "x"),
        (None, "y"),
    ]
    rows = [
        {"application_id": application_id, "notes": notes}
        for application_id, notes in id_note_pairs
    ]
    for received in (day(0), day(9)):
        tables.export(day(0), *rows, received=received)
    tables.export(day(1), {"application_id": ""})
    gives(
        rollbook.repeated_application_ids,
        (1, "2026", day(0), 7, 2, 3, 2, 1),
        (1, "2026", day(1), 1, 1, 0, 0, 0),
    )


def test_drift_alert_references_first_report_to_arrive(tables, gives):
    tables.drop("Zip", arrived=day(5))
    first_id = tables.drop("Zip", modified=day(9), arrived=day(1), folder="archive")
    tables.drop("Zip,Application_ID", arrived=day(1))
    tables.drop("a,a")
    tables.drop(HEADER, network=2)
    gives(
        rollbook.stream_drift_alerts,
        (1, "unexpected", "Zip", first_id, day(1), day(5), 3),
        (1, "missing", "Application_ID", first_id, day(1), day(5), 2),
    )
