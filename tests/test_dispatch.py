from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

import rollbook
from rollbook.jobs import dispatch
from rollbook.jobs.dispatch import RunFailedError, RunRequest, run
from tests.support.outputs import to_multiset, output, read_published_files
from tests.support.tables import CURRENT, HISTORY, day

JOB_FUNCTIONS = [
    "ingest_run_report",
    "refresh_warehouse_models",
    "refresh_tracker_source",
    "align_history",
    "generate_table_schema",
    "rename_history_columns",
]
PAIRS = [("a", "b")]


def test_entry_point_and_routing_table_select_same_job(spark, tables, tmp_path):
    jobs = {}
    for *flags, pairs in product(*[(False, True)] * 4, ([], PAIRS)):
        enabled_flags = [
            name
            for name, is_set in zip(["warehouse", "align", "tracker", "schema"], flags)
            if is_set
        ]
        jobs[tables.run(flags=enabled_flags, renames=pairs)] = RunRequest(
            "2027", *flags, pairs
        ).job
    assert {
        row.run_id: row.job
        for row in rollbook.dispatch_runs(spark, tables.write(tmp_path)).collect()
    } == jobs


@pytest.mark.parametrize(
    ("arguments", "started"),
    [
        ({}, ["ingest_run_report"]),
        (
            {"warehouse_refresh": True, "align_history": True},
            ["ingest_run_report", "refresh_warehouse_models"],
        ),
        ({"align_history": True, "tracker_refresh": True}, ["align_history"]),
        (
            {"tracker_refresh": True, "generate_schema": True},
            ["ingest_run_report", "refresh_tracker_source"],
        ),
        ({"generate_schema": True, "rename_pairs": PAIRS}, ["generate_table_schema"]),
        ({"rename_pairs": PAIRS, "school_year": None}, ["rename_history_columns"]),
    ],
)
def test_runs_only_selected_job(spark, odd_dir, out_dir, arguments, started):
    result_df = spark.sql("SELECT 'published' AS status")
    mock_jobs = mock.Mock(
        **{f"{name}.return_value": result_df for name in JOB_FUNCTIONS}
    )
    helper_patches = dict.fromkeys(
        ["rotate", "_require_none_refused", "_record"], mock.DEFAULT
    )
    with mock.patch.multiple(
        dispatch,
        **helper_patches,
        **{name: getattr(mock_jobs, name) for name in JOB_FUNCTIONS},
    ):
        run(spark, odd_dir, out_dir, RunRequest(**{"school_year": "2027", **arguments}))
    assert [name for name, _, _ in mock_jobs.mock_calls] == started


def test_invalid_year_is_rejected_before_any_write(spark, odd_dir, out_dir):
    with pytest.raises(ValueError, match="four digits"):
        run(spark, odd_dir, out_dir, RunRequest("2026-27", warehouse_refresh=True))
    assert not Path(out_dir).exists()


def test_failed_load_raises_and_skips_refresh(spark, tables, tmp_path, out_dir):
    tables.drop("Application_ID", "1")
    tables.drop("Application_ID,zip-code", "1", network=2)
    with pytest.raises(RunFailedError, match="missing_columns"):
        run(
            spark,
            tables.write(tmp_path),
            out_dir,
            RunRequest("2027", True, network_id=1, started_at=day(-1)),
        )
    assert not Path(out_dir, "warehouse").exists()


@pytest.mark.parametrize("flag", ["align_history", "generate_schema"])
def test_year_without_current_file_raises(spark, tables, tmp_path, out_dir, flag):
    tables.stored(HISTORY.format(2025), "a", "1")
    with pytest.raises(RunFailedError, match="2027"):
        run(
            spark,
            tables.write(tmp_path),
            out_dir,
            RunRequest("2027", run_id=5, **{flag: True}),
        )
    assert to_multiset(
        output(spark, out_dir, "run_log").history(), "run_id", "outcome"
    ) == {(5, "no_target"): 1}
    assert "2027" in output(spark, out_dir, "failure_notices").history().first().message


def test_missing_source_raises(spark, tmp_path, out_dir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(spark, str(tmp_path), out_dir, RunRequest("2027"))
    assert to_multiset(
        output(spark, out_dir, "run_log").history(), "outcome", "reason"
    ) == {("error", "AnalysisException"): 1}


def test_report_is_not_reused_and_every_run_is_logged(spark, tables, tmp_path, out_dir):
    tables.drop(
        "Application_ID,zip-code",
        "1,newer but from before the run",
        modified=day(9),
        arrived=day(0),
    )
    tables.drop(
        "Application_ID,zip-code",
        "1,tonight",
        modified=day(1),
        arrived=day(1, seconds=5),
    )
    data_dir = tables.write(tmp_path)
    run(spark, data_dir, out_dir, RunRequest("2027", started_at=day(1), run_id=1))
    assert "tonight" in read_published_files(spark, out_dir)[1, CURRENT.format(2027)]

    with pytest.raises(RunFailedError, match="no report has arrived"):
        run(spark, data_dir, out_dir, RunRequest("2027", started_at=day(2), run_id=2))
    log_rows = to_multiset(
        output(spark, out_dir, "run_log").history(),
        "run_id",
        "job",
        "school_year",
        "outcome",
    )
    assert log_rows == {
        (1, "ingest", "2027", "succeeded"): 1,
        (2, "ingest", "2027", "timed_out"): 1,
    }
    assert to_multiset(
        output(spark, out_dir, "failure_notices").history(), "run_id"
    ) == {(2,): 1}


def test_rejected_history_file_fails_run_but_other_files_are_published(
    spark, tables, tmp_path, out_dir
):
    tables.stored(HISTORY.format(2025), "a", "1")
    tables.stored(HISTORY.format(2024), "a,b", "1,2")
    with pytest.raises(RunFailedError, match="1 history files were refused"):
        run(spark, tables.write(tmp_path), out_dir, RunRequest(rename_pairs=PAIRS))
    assert read_published_files(spark, out_dir) == {(1, HISTORY.format(2025)): "b\n1\n"}
