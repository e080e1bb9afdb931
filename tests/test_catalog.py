"""Test that each network's stable catalog path lists exactly its currently published years."""

import json
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

import rollbook
from rollbook.sources.csv_folder import list_folder
from rollbook.sources.external_table import read_schemas
from rollbook.workspace import Workspace
from tests.support.outputs import to_multiset, counted_scans, output, stopped_at_commit
from tests.support.tables import CURRENT, HISTORY

HEADER = "Application_ID,Zip,school_year_4_digit"
THIS_YEAR = CURRENT.format(2027)
LAST_YEAR = CURRENT.format(2026)
CLOSED = HISTORY.format(2025)


def read_via_manifest(out_dir):
    lines = Path(out_dir, "catalog/1/manifest.jsonl").read_text().splitlines()
    return Counter(
        (entry["object_path"], Path(entry["path"]).read_text())
        for entry in map(json.loads, lines)
    )


def test_catalog_reflects_every_completed_publish_and_ignores_incomplete_ones(
    spark, tables, tmp_path, out_dir
):
    tables.stored(THIS_YEAR, HEADER, "1,replaced,2027")
    tables.republished(THIS_YEAR, HEADER)
    tables.republished(THIS_YEAR, HEADER, '"broken')
    tables.stored(LAST_YEAR, HEADER, '"2",NA,2026')
    tables.stored(HISTORY.format(2026), HEADER, "2,twice,2026")
    tables.stored(CLOSED, "Fax,Application_ID", "x,3")
    tables.stored(CLOSED, HEADER, "4,no current year,2025", network=2)
    tables.drop("Application_ID,zip-code", "5,02134")
    data_dir = tables.write(tmp_path)

    expected = Counter(
        [
            (1, LAST_YEAR, "2026", "2026", "2", None, "2,,2026"),
            (1, CLOSED, "2025", None, "3", None, "3,,"),
        ]
    )
    for _ in range(2):
        assert (
            to_multiset(rollbook.read_all_years(spark, data_dir, out_dir))
            == to_multiset(spark.table("all_years"))
            == expected
        )
        assert len(output(spark, out_dir, "store").versions()) == 3
    schema = json.loads(Path(out_dir, "catalog/1/schema.json").read_text())
    assert [field["name"] for field in schema] == HEADER.split(",")
    report_df = output(spark, out_dir, "reports/read_all_years").latest()
    assert to_multiset(report_df, "network_id", "object_path", "reason") == Counter(
        [
            (1, THIS_YEAR, "broken"),
            (1, HISTORY.format(2026), "year_is_current"),
            (2, None, "no_schema"),
        ]
    )

    unchanged_files = [
        (LAST_YEAR, f'{HEADER}\n"2",NA,2026\n'),
        (CLOSED, f"{HEADER}\n3,,\n"),
    ]
    with stopped_at_commit("store"):
        rollbook.ingest_run_report(spark, data_dir, out_dir)
    with (
        mock.patch("rollbook.sinks.store.write_manifests", side_effect=OSError),
        pytest.raises(OSError),
    ):
        rollbook.ingest_run_report(spark, data_dir, out_dir)
    assert read_via_manifest(out_dir) == Counter(
        [(THIS_YEAR, f"{HEADER}\n"), *unchanged_files]
    )
    rollbook.ingest_run_report(spark, data_dir, out_dir)
    assert read_via_manifest(out_dir) == Counter(
        [(THIS_YEAR, f"{HEADER}\n5,02134,2027\n"), *unchanged_files]
    )


def test_new_copies_are_scanned_only_for_writing_and_alignment(spark, tables, tmp_path):
    tables.stored(CLOSED, "Application_ID", "1", "")
    tables.republished(THIS_YEAR, HEADER, "2,,2027")
    data_dir = tables.write(tmp_path)

    with (
        counted_scans() as scans,
        mock.patch(
            "rollbook.sources.external_table.list_folder", wraps=list_folder
        ) as list_folder_spy,
    ):
        assert to_multiset(
            rollbook.read_all_years(spark, data_dir), "record_text"
        ) == Counter([("1,,",), ("2,,2027",)])
    assert (
        scans["stored_records"] == scans["republished_records"] == 3
    ), "for the headers, the check and the copy"
    assert (
        scans["records"] == 4
    ), "for the CSV files of each of three versions, and for the alignment"
    assert scans["entries"] <= 5
    list_folder_spy.assert_called_once()


def test_new_copies_and_previously_published_files_align_consistently(
    spark, tables, tmp_path, out_dir, either_size
):
    tables.stored(THIS_YEAR, "Replaced,school_year_4_digit", "0,2027")
    tables.stored(LAST_YEAR, "Zip,Application_ID", "z,1", " ")
    tables.drop("Application_ID,zip-code", "2,02134")
    rollbook.ingest_replace_year(spark, tables.write(tmp_path), out_dir)

    # Synthetic edge cases: blank and null records, null keys, an empty file, and a duplicate file entry.
    closed_file_id = tables.stored(CLOSED, "Application_ID", "3", "", "3")
    tables.rows["stored_records"] += [
        (closed_file_id, 99, None),
        (None, 1, "of no file"),
    ]
    tables.stored(None, "Application_ID", "4")
    tables.stored(HISTORY.format(2024))
    tables.stored(HISTORY.format(2023), HEADER, "5,,2023")
    tables.rows["stored_files"].append(tables.rows["stored_files"][-1])
    tables.stored(HISTORY.format(2022), "Fax", "replaced")
    tables.republished(HISTORY.format(2022), "Zip", "superseded", "superseded")
    tables.republished(HISTORY.format(2022), "Fax,Application_ID", "x,6")
    rows = to_multiset(
        rollbook.read_all_years(spark, tables.write(tmp_path), out_dir),
        "path_year",
        "record_text",
    )
    assert rows == {
        ("2027", "2,02134,2027"): 1,
        ("2026", "1,z,"): 1,
        ("2025", "3,,"): 2,
        (None, "4,,"): 1,
        ("2023", "5,,2023"): 2,
        ("2022", "6,,"): 1,
    }


def test_reading_catalog_does_not_launch_one_task_per_network(spark, tmp_path, out_dir):
    networks = range(150)
    for folder in [*map(str, networks), "_hidden"]:
        catalog_dir = Path(out_dir, "catalog", folder)
        catalog_dir.mkdir(parents=True)
        (catalog_dir / "schema.json").write_text(
            json.dumps([{"name": f"é{folder}"}], indent=2, ensure_ascii=False)
        )
        (catalog_dir / ".unfinished").write_text("[")

    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", out_dir)
    try:
        schemas_df = read_schemas(Workspace(spark, tmp_path, out_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(schemas_df.collect()) == [
        (network, [f"é{network}"]) for network in networks
    ]
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(out_dir)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
        < 30
    )
