from collections import Counter
from pathlib import Path

import pytest

import rollbook
from tests.support.outputs import (
    to_multiset,
    counted_scans,
    output,
    read_published_files,
    stopped_at_commit,
)
from tests.support.tables import CURRENT, day

HEADER = "Application_ID,zip-code"
PUBLISHED_HEADER = "Application_ID,Zip,school_year_4_digit\n"
CURRENT_YEAR_PATH = CURRENT.format(2027)


def test_only_reports_that_pass_every_check_are_published(
    spark, tables, tmp_path, out_dir
):
    tables.drop(HEADER, "0,old", modified=day(-1))
    tables.drop("\ufeffnew," + HEADER, '"x",1,02134', "", 'NA,"2,\n3"')
    tables.drop(HEADER, network=2, folder="archive")
    tables.drop(HEADER, "1,2,3", network=3)
    tables.drop(HEADER, network=4)
    tables.drop(HEADER + ",Zip", "1", network=5)
    tables.drop("Application_ID", "1", network=6)
    data_dir = tables.write(tmp_path)

    report = rollbook.ingest_run_report(spark, data_dir, out_dir)
    statuses = [
        "published",
        "no_file",
        "broken",
        "empty",
        "name_collision",
        "missing_columns",
    ]
    assert to_multiset(report, "network_id", "status") == Counter(
        enumerate(statuses, 1)
    )
    assert read_published_files(spark, out_dir) == {
        (
            1,
            CURRENT_YEAR_PATH,
        ): f'new,{PUBLISHED_HEADER}x,1,02134,2027\n,"2,\n3",,2027\n'
    }

    saved_report = {
        row.network_id: row
        for row in output(spark, out_dir, "reports/ingest_run_report")
        .latest()
        .collect()
    }
    assert (saved_report[1].unexpected_columns, saved_report[6].missing_columns) == (
        ["new"],
        ["Zip"],
    )
    assert "02134" not in str(saved_report)

    rollbook.ingest_run_report(spark, data_dir, out_dir, reject_empty=False)
    assert (
        read_published_files(spark, out_dir)[4, CURRENT_YEAR_PATH] == PUBLISHED_HEADER
    )


def test_replace_year_is_atomic_and_idempotent(spark, tables, tmp_path, out_dir):
    tables.stored(CURRENT_YEAR_PATH, "a", "1", "2")
    tables.stored(CURRENT.format(2026), "\ufeffa", " ", '"cut off')
    tables.stored(CURRENT_YEAR_PATH, "a", "kept", network=2)
    tables.drop(HEADER)
    tables.drop(HEADER, '"broken', network=2)
    tables.drop(HEADER, "7,NA", network=3)
    data_dir = tables.write(tmp_path)
    original_files = {
        (1, CURRENT_YEAR_PATH): "a\n1\n2\n",
        (1, CURRENT.format(2026)): '\ufeffa\n \n"cut off\n',
        (2, CURRENT_YEAR_PATH): "a\nkept\n",
    }

    with stopped_at_commit("store", after=1):
        rollbook.ingest_replace_year(spark, data_dir, out_dir)
    assert read_published_files(spark, out_dir) == original_files

    result = to_multiset(rollbook.ingest_replace_year(spark, data_dir, out_dir))
    loaded_files = {
        (1, CURRENT_YEAR_PATH): PUBLISHED_HEADER,
        (3, CURRENT_YEAR_PATH): PUBLISHED_HEADER + "7,,2027\n",
    }
    assert read_published_files(spark, out_dir) == original_files | loaded_files

    versions = output(spark, out_dir, "store").versions()
    assert to_multiset(rollbook.ingest_replace_year(spark, data_dir, out_dir)) == result
    assert output(spark, out_dir, "store").versions() == versions


def test_replace_year_scans_landing_records_once(spark, tables, tmp_path):
    tables.stored(CURRENT_YEAR_PATH, "a", "1")
    tables.drop(HEADER, "0,old", modified=day(-1))
    tables.drop(HEADER, "1,02134")
    data_dir = tables.write(tmp_path)

    with counted_scans() as scans:
        rows = to_multiset(rollbook.ingest_replace_year(spark, data_dir), "record_text")
    assert rows == Counter([(PUBLISHED_HEADER.strip(),), ("1,02134,2027",)])
    assert scans["landing_records"] == scans["stored_files"] == 1
    assert scans["stored_records"] == 2, "for the check and the copy"
    assert scans["entries"] == 2, "for what is due and for the result"


def test_replace_year_preserves_malformed_rows_in_other_files(
    spark, tables, tmp_path, out_dir, either_size
):
    # Synthetic edge cases: blank and null records, null IDs, missing header, empty file, duplicate header.
    blank_rows_id = tables.stored(CURRENT.format(2026), "a", " ", "1")
    tables.stored(CURRENT.format(2025), None, "no header")
    tables.stored(CURRENT.format(2024))
    duplicate_header_id = tables.stored(CURRENT.format(2023), "b", "2")
    tables.rows["stored_records"] += [
        (blank_rows_id, 99, None),
        (None, 1, "of no file"),
        (duplicate_header_id, 0, "b"),
    ]
    latest_drop_id = tables.drop(HEADER, "", "7,NA", "7,NA")
    tables.rows["landing_files"] *= 2
    tables.rows["landing_records"] += [
        (latest_drop_id, 99, None),
        (None, 1, "of no file"),
    ]

    result = rollbook.ingest_replace_year(spark, tables.write(tmp_path), out_dir)
    assert to_multiset(result, "object_path", "record_text") == {
        (CURRENT_YEAR_PATH, PUBLISHED_HEADER.strip()): 1,
        (CURRENT_YEAR_PATH, "7,,2027"): 2,
        **{(CURRENT.format(2026), text): 1 for text in ("a", " ", "1", None)},
        (CURRENT.format(2025), "no header"): 1,
        (CURRENT.format(2023), "b"): 4,
        (CURRENT.format(2023), "2"): 2,
    }
    invalid_entries = (
        output(spark, out_dir, "store").history("entries").where("NOT sound")
    )
    assert to_multiset(invalid_entries, "object_path", "row_count") == Counter(
        [(CURRENT.format(2025), 1), (CURRENT.format(2024), 0)]
    )


def test_strict_ingest_uses_contract_order_and_reports_dropped_columns(
    spark, tables, tmp_path, out_dir
):
    tables.drop("Zip,extra,school_year_4_digit,Application_ID", "02134,x,1999,1")
    rollbook.ingest_contract_columns(
        spark, tables.write(tmp_path), out_dir, year="2030"
    )
    assert read_published_files(spark, out_dir) == {
        (
            1,
            CURRENT.format(2030),
        ): "school_year_4_digit,Application_ID,Zip\n2030,1,02134\n"
    }
    assert output(
        spark, out_dir, "reports/ingest_contract_columns"
    ).latest().first().dropped_columns == ["extra"]


def test_endpoints_are_unioned_by_name_in_endpoint_order(
    spark, tables, tmp_path, out_dir
):
    tables.drop("zip-code,north,Application_ID", "z3,n,3", endpoint="north")
    tables.drop("Application_ID,own", "1,a", "2,b")
    rollbook.ingest_all_endpoints(spark, tables.write(tmp_path), out_dir)
    assert read_published_files(spark, out_dir) == {
        (
            1,
            CURRENT_YEAR_PATH,
        ): "Application_ID,own,Zip,north,school_year_4_digit\n1,a,,,2027\n2,b,,,2027\n3,,z3,n,2027\n"
    }
    sources = output(spark, out_dir, "reports/ingest_all_endpoints").latest()
    assert to_multiset(sources, "endpoint", "rows_read") == Counter(
        [(None, 2), ("north", 1)]
    )


def test_restore_from_archive_replaces_bad_load(spark, tables, tmp_path, out_dir):
    tables.drop(HEADER, "1,good", folder="archive", modified=day(1))
    tables.drop(HEADER, folder="archive", modified=day(2))
    tables.drop(HEADER, "1,too late", folder="archive", modified=day(3))
    tables.drop(HEADER, "1,bad", modified=day(4))
    tables.drop(HEADER, "1,only", network=2)
    data_dir = tables.write(tmp_path)

    rollbook.ingest_run_report(spark, data_dir, out_dir)
    rollbook.restore_year_from_archive(spark, data_dir, out_dir, restore_point=day(2))
    assert read_published_files(spark, out_dir) == {
        (1, CURRENT_YEAR_PATH): PUBLISHED_HEADER + "1,good,2027\n",
        (2, CURRENT_YEAR_PATH): PUBLISHED_HEADER + "1,only,2027\n",
    }
    report = output(spark, out_dir, "reports/restore_year_from_archive").latest()
    assert to_multiset(report, "network_id", "status") == Counter(
        [(1, "published"), (2, "no_usable_report")]
    )


def test_refreshes_are_requested_once_and_only_after_publishing(
    spark, tables, tmp_path, out_dir
):
    for i, year in enumerate(["2027", "2027", "2026", "27"]):
        tables.run(day(i), year=year, flags=["warehouse"])
        tables.drop(HEADER, f"{i},z", modified=day(-i), arrived=day(i, seconds=60))
    data_dir = tables.write(tmp_path)
    outbox = output(spark, out_dir, "refresh_requests")

    with stopped_at_commit("store"):
        rollbook.ingest_then_refresh(spark, data_dir, out_dir)
    assert outbox.history() is None

    for _ in range(2):
        rollbook.ingest_then_refresh(spark, data_dir, out_dir)
        assert to_multiset(outbox.history(), "run_id") == Counter([(1,), (2,), (3,)])
    assert read_published_files(spark, out_dir) == {
        (1, CURRENT_YEAR_PATH): PUBLISHED_HEADER + "1,z,2027\n",
        (1, CURRENT.format(2026)): PUBLISHED_HEADER + "2,z,2026\n",
    }


def test_completed_run_does_not_overwrite_newer_load(spark, tables, tmp_path, out_dir):
    tables.run(day(0), flags=["tracker"])
    tables.drop(HEADER, "1,asked for", arrived=day(0, seconds=60))
    tables.drop(HEADER, "1,newer", modified=day(5))
    data_dir = tables.write(tmp_path)
    for job in (
        rollbook.ingest_then_refresh,
        rollbook.ingest_run_report,
        rollbook.ingest_then_refresh,
    ):
        job(spark, data_dir, out_dir)
    assert read_published_files(spark, out_dir) == {
        (1, CURRENT_YEAR_PATH): PUBLISHED_HEADER + "1,newer,2027\n"
    }


def test_each_failed_run_emits_one_notification(spark, tables, tmp_path, out_dir):
    tables.run(day(0))
    tables.drop("Application_ID", "private", arrived=day(0, seconds=5))
    rollbook.notify_failed_ingests(spark, tables.write(tmp_path), out_dir)
    tables.run(day(1), flags=["tracker"])
    rollbook.notify_failed_ingests(spark, tables.write(tmp_path), out_dir)
    assert to_multiset(
        output(spark, out_dir, "failure_notices").history(), "message"
    ) == {
        ("Run 1 (ingest) of network 1 failed: missing_columns: Zip",): 1,
        ("Run 2 (ingest_tracker_refresh) of network 1 failed: timed_out",): 1,
    }


@pytest.mark.parametrize("year", [None, "27", "2027\n", "２０２７", 2027])
def test_invalid_year_is_rejected_before_any_write(spark, odd_dir, out_dir, year):
    for job_name in (
        "ingest_replace_year",
        "ingest_run_report",
        "align_history",
        "stream_ingest_year",
    ):
        with pytest.raises(ValueError, match="four digits"):
            getattr(rollbook, job_name)(spark, odd_dir, out_dir, year=year)
    assert not Path(out_dir).exists()
