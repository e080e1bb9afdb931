"""Test that merging exports produces the same tables regardless of batching and row order."""

import random
from collections import Counter
from pathlib import Path

import pytest

import rollbook
from rollbook.sinks.yearly_table import YearlyTable
from tests.support.outputs import to_multiset, expected_rows, output, stopped_at_commit
from tests.support.tables import REPORT_COLUMNS, Tables, day

MERGING_JOBS = {
    "applications": rollbook.upsert_applications,
    "status_periods": rollbook.application_status_history,
}


def make_application(application_id, status, **extra_fields):
    return {
        "application_id": application_id,
        "application_status": status,
        **extra_fields,
    }


@pytest.mark.parametrize("table", MERGING_JOBS)
def test_merge_handles_late_duplicate_and_out_of_order_rows(
    spark, odd, odd_dir, tmp_path, out_dir, table
):
    job = MERGING_JOBS[table]
    rng = random.Random(2)
    batches = [[], [], []]
    for row in odd.rows["report_rows"]:
        default_batch_no = random.Random(str(row[:3])).randrange(3)
        batches[default_batch_no if rng.random() < 0.8 else rng.randrange(3)].append(
            row
        )

    for batch_no, rows in enumerate([*batches, batches[0]]):
        batch_tables = Tables()
        batch_tables.rows.update(report_rows=rows, null_tokens=odd.rows["null_tokens"])
        data_dir = batch_tables.write(tmp_path / str(batch_no))
        if batch_no == 1:
            with stopped_at_commit(table):
                job(spark, data_dir, out_dir)
        result_df = job(spark, data_dir, out_dir)
    assert to_multiset(result_df) == expected_rows(job, odd_dir)


def test_later_export_inserts_updates_and_soft_deletes(
    spark, tables, tmp_path, out_dir
):
    tables.export(
        day(1),
        make_application("stays", "Offered", notes="old"),
        make_application("goes", "Offered", notes="last seen"),
    )
    tables.export(day(1), make_application("other year", "Offered"), year="2025")
    tables.export(day(1), make_application("other network", "Offered"), network=2)
    rollbook.upsert_applications(spark, tables.write(tmp_path), out_dir)
    tables.export(
        day(2),
        make_application("stays", "Accepted", notes="NA"),
        make_application("new", "Submitted"),
    )
    rollbook.upsert_applications(
        spark, tables.write(tmp_path), out_dir, received_after=day(1)
    )

    df = YearlyTable(output(spark, out_dir, "applications")).read()
    assert [
        partition.name
        for partition in Path(out_dir).glob("applications/00000002-*/rows/year=*")
    ] == ["year=2026"]
    assert set(REPORT_COLUMNS) <= set(df.columns)
    assert to_multiset(
        df,
        "application_id",
        "application_status",
        "notes",
        "export_count",
        "is_deleted",
    ) == Counter(
        [
            ("stays", "Accepted", None, 2, False),
            ("goes", "Offered", "last seen", 1, True),
            ("new", "Submitted", None, 1, False),
            ("other year", "Offered", None, 1, False),
            ("other network", "Offered", None, 1, False),
        ]
    )


def test_new_export_closes_and_opens_status_periods(spark, tables, tmp_path, out_dir):
    tables.export(
        day(1),
        make_application("same", "Offered"),
        make_application("moves", "Offered"),
        make_application("goes", None),
    )
    rollbook.application_status_history(spark, tables.write(tmp_path), out_dir)
    tables.export(
        day(2),
        make_application("same", "Offered"),
        make_application("moves", "Accepted"),
    )
    expected = Counter(
        [
            ("same", "Offered", day(1), None),
            ("moves", "Offered", day(1), day(2)),
            ("moves", "Accepted", day(2), None),
            ("goes", None, day(1), day(2)),
        ]
    )
    for cutoff in (day(1), day(2)):
        result_df = rollbook.application_status_history(
            spark, tables.write(tmp_path), out_dir, received_after=cutoff
        )
        assert (
            to_multiset(
                result_df,
                "application_id",
                "application_status",
                "valid_from",
                "valid_to",
            )
            == expected
        )


def test_status_counts_overwrite_only_years_in_input(spark, tables, tmp_path, out_dir):
    for year in ("2024", "2025", "2026"):
        tables.export(day(1), make_application("1", "Offered"), year=year)
    rollbook.application_status_counts(spark, tables.write(tmp_path / "first"), out_dir)

    later_tables = Tables()
    later_tables.export(
        day(2),
        make_application("1", "Accepted"),
        make_application("2", "Accepted"),
        year="2026",
    )
    later_tables.export(day(2), make_application(None, "Offered"), year="2025")
    rollbook.application_status_counts(
        spark, later_tables.write(tmp_path / "later"), out_dir
    )
    counts_df = YearlyTable(output(spark, out_dir, "status_counts")).read()
    assert to_multiset(
        counts_df, "school_year", "application_status", "application_count"
    ) == Counter([("2024", "Offered", 1), ("2026", "Accepted", 2)])


def test_student_links_are_transitive_and_scoped_to_system_and_network(
    spark, tables, tmp_path
):
    tables.export(
        day(1), make_application("b", None, portal_student_id="1"), year="2025"
    )
    tables.export(
        day(1),
        make_application("a", None, portal_student_id="1", sis_student_id="2"),
        make_application("c", None, sis_student_id="2", portal_student_id="NA"),
        make_application(
            "other system", None, sis_student_id="1", portal_student_id="NA"
        ),
    )
    tables.export(
        day(1),
        make_application("other network", None, portal_student_id="1"),
        network=2,
    )
    linked_df = rollbook.link_student_ids(spark, tables.write(tmp_path))
    assert to_multiset(
        linked_df, "application_id", "first_application_id", "group_size"
    ) == Counter(
        [(app_id, "b", 3) for app_id in "abc"]
        + [(app_id, app_id, 1) for app_id in ("other system", "other network")]
    )
