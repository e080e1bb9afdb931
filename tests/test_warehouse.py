from collections import Counter
from datetime import date

import rollbook
from tests.support.outputs import to_multiset, output
from tests.support.tables import CURRENT, HISTORY, Tables, day

HEADER = (
    "Application_ID,Application_Status,Grade_Applying_To,Waitlist_Number,"
    "Submission_Date,Offered_Date,Last_Status_Change"
)
CURRENT_YEAR_PATH = CURRENT.format(2027)


def test_funnel_deduplicates_applications_across_schemas(
    spark, tables, tmp_path, out_dir, either_size
):
    tables.stored(
        CURRENT.format(2026),
        HEADER,
        "1,Submitted,5",
        "1,Registration Complete,5,,2026-01-01 08:00,01/11/2026",
        "2, declined ,5,,2026-01-01,2026-01-21",
        "3,NA,5,,2026-02-30,unknown",
        "NA,Offered,5",
    )
    legacy_header = "Grade_Applying_To,App_Status,Application_ID"
    tables.stored(
        HISTORY.format(2026), legacy_header, "5,Withdrawn,1", "5.0,Waitlisted,4"
    )
    tables.stored(HISTORY.format(2025), HEADER, '"broken')
    tables.stored("applications_historical/no year.csv", HEADER, "9,Offered,5")
    tables.run(renames=[("App_Status", "Application_Status")])

    (funnel,) = rollbook.refresh_warehouse_models(
        spark, tables.write(tmp_path), out_dir
    ).collect()
    assert {name: value for name, value in funnel.asDict().items() if value} == {
        "network_id": 1,
        "school_year": "2026",
        "grade": "5",
        "applications": 4,
        "waitlisted": 1,
        "registered": 1,
        "declined": 1,
        "unknown": 1,
        "offers_made": 2,
        "offer_rate": 0.5,
        "yield_rate": 0.5,
        "mean_days_to_offer": 15.0,
    }
    applications = output(spark, out_dir, "warehouse").latest("applications")
    assert to_multiset(applications, "offered_on") == {
        (date(2026, 1, 11),): 1,
        (date(2026, 1, 21),): 1,
        (None,): 2,
    }


def test_snapshot_tracks_changes_and_ignores_malformed_file(
    spark, tables, tmp_path, out_dir
):
    tables.stored(
        CURRENT_YEAR_PATH,
        HEADER,
        "same,Offered",
        "moves,Offered",
        "goes,Offered",
        updated=day(1),
    )
    tables.stored(CURRENT_YEAR_PATH, HEADER, "safe,Offered", network=2, updated=day(1))
    rollbook.refresh_warehouse_models(spark, tables.write(tmp_path / "first"), out_dir)

    updated_tables = Tables()
    updated_tables.stored(
        CURRENT_YEAR_PATH,
        HEADER,
        "same,Offered",
        "moves,Accepted",
        "new,NA",
        updated=day(2),
    )
    updated_tables.stored(
        CURRENT_YEAR_PATH, HEADER, '"broken', network=2, updated=day(2)
    )
    data_dir = updated_tables.write(tmp_path / "later")
    for _ in range(2):
        rollbook.refresh_warehouse_models(spark, data_dir, out_dir)
        snapshot = output(spark, out_dir, "warehouse").latest("snapshot")
        assert to_multiset(
            snapshot, "application_id", "status", "valid_from", "valid_to"
        ) == Counter(
            [
                ("same", "Offered", day(1), None),
                ("moves", "Offered", day(1), day(2)),
                ("moves", "Accepted", day(2), None),
                ("goes", "Offered", day(1), day(2)),
                ("new", None, day(2), None),
                ("safe", "Offered", day(1), None),
            ]
        )
        for model in ("applications", "funnel"):
            assert (
                output(spark, out_dir, "warehouse")
                .latest(model)
                .where("network_id = 2")
                .count()
                == 1
            )


def test_path_without_year_uses_year_column_and_skipped_data_is_reported(
    spark, tables, tmp_path, out_dir
):
    undated_path = "applications_historical/paper.csv"
    tables.stored(
        undated_path,
        "Application_ID,school_year_4_digit",
        "1,2021",
        "2,2022",
        "3,soon",
        "NA,2021",
    )
    tables.stored(HISTORY.format(2023), "Application_Status", "Offered")
    tables.stored(HISTORY.format(2024), HEADER, '"broken')
    funnel = rollbook.refresh_warehouse_models(spark, tables.write(tmp_path), out_dir)
    assert to_multiset(funnel, "school_year", "applications") == Counter(
        [("2021", 1), ("2022", 1)]
    )

    report = output(spark, out_dir, "reports/refresh_warehouse_models").latest()
    assert to_multiset(report, "object_path", "reason", "skipped_rows") == Counter(
        [
            (undated_path, None, 2),
            (HISTORY.format(2023), "no_id_column", None),
            (HISTORY.format(2024), "broken", None),
        ]
    )
    assert (
        "Application_Status" in report.where("reason IS NULL").first().lacking_columns
    )


def test_tracker_ranks_waitlist_and_retains_rows_when_file_is_malformed(
    spark, tables, tmp_path, out_dir, as_if_large
):
    waitlisted_records = [
        "a,Waitlisted,K,10",
        "b,Waitlisted,K,9.0",
        "c,Waitlisted,K,soon",
        "e,Waitlisted,1,50",
    ]
    tables.stored(
        CURRENT_YEAR_PATH,
        HEADER,
        *waitlisted_records,
        "d,Offered,K,1,,,2026-10-25",
        updated=day(0)
    )
    tables.stored(CURRENT.format(2026), HEADER, "last year,Offered")
    expected = Counter(
        [
            ("b", 1, "offer when a seat opens", None),
            ("a", 2, "offer when a seat opens", None),
            ("c", 3, "offer when a seat opens", None),
            ("d", None, "follow up on offer", 7),
            ("e", 1, "offer when a seat opens", None),
        ]
    )
    malformed_tables = Tables()
    malformed_tables.stored(CURRENT_YEAR_PATH, HEADER, '"broken')
    for data_dir in (
        tables.write(tmp_path / "sound"),
        malformed_tables.write(tmp_path / "broken"),
    ):
        source = rollbook.refresh_tracker_source(spark, data_dir, out_dir)
        assert (
            to_multiset(
                source,
                "application_id",
                "waitlist_position",
                "next_step",
                "days_in_status",
            )
            == expected
        )
