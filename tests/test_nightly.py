"""End-to-end tests for requested runs and their outcome log."""

from collections import Counter

import rollbook
from tests.support.outputs import (
    to_multiset,
    output,
    read_published_files,
    stopped_at_commit,
)
from tests.support.tables import CURRENT, HISTORY, day

HEADER = "Application_ID,zip-code"


def test_run_rotates_waits_selects_and_publishes_once_across_restart(
    spark, tables, tmp_path, out_dir
):
    expired_id = tables.drop(HEADER, modified=day(-61))
    stale_id = tables.drop(HEADER, "1,stale", modified=day(9), arrived=day(0))
    detected_id = tables.drop(
        HEADER, "1,found", modified=day(1), arrived=day(0, seconds=31)
    )
    selected_id = tables.drop(
        HEADER, "1,picked", "2", modified=day(2), arrived=day(0, seconds=90)
    )
    late_id = tables.drop(
        HEADER, "1,late", modified=day(3), arrived=day(0, seconds=90.000001)
    )
    untouched_id = tables.drop(HEADER, network=2, modified=day(-99))
    valid_run_id = tables.run(day(0), flags=["tracker"])
    bad_year_run_id = tables.run(day(0), network=2, year="27")
    data_dir = tables.write(tmp_path)

    with stopped_at_commit("store"):
        rollbook.run_nightly_ingest(spark, data_dir, out_dir)
    assert not output(spark, out_dir, "refresh_requests").versions()
    for _ in range(2):
        assert to_multiset(
            rollbook.run_nightly_ingest(spark, data_dir, out_dir)
        ) == Counter(
            [
                (valid_run_id, 1, "published", selected_id, 2, True),
                (bad_year_run_id, 2, "bad_year", None, None, False),
            ]
        )

    expected_csv = "Application_ID,Zip,school_year_4_digit\n1,picked,2027\n2,,2027\n"
    assert read_published_files(spark, out_dir) == {
        (1, CURRENT.format(2027)): expected_csv
    }
    assert len(output(spark, out_dir, "store").versions()) == 1
    assert to_multiset(
        output(spark, out_dir, "refresh_requests").history(), "run_id", "target"
    ) == {(valid_run_id, "tracker"): 1}
    rotation = output(spark, out_dir, "landing_rotation")
    assert to_multiset(rotation.history("expired"), "drop_id") == {(expired_id,): 1}
    folders = dict(rotation.latest("listing").select("drop_id", "folder").collect())
    assert folders == {
        stale_id: "archive",
        detected_id: "",
        selected_id: "",
        late_id: "",
        untouched_id: "",
    }


def test_pending_run_is_deferred_then_supersedes_previous_run(
    spark, tables, tmp_path, out_dir
):
    first_run_id = tables.run(day(0))
    second_run_id = tables.run(day(1))
    for i in range(2):
        tables.drop(HEADER, f"{i},x", arrived=day(i, seconds=10))
    data_dir = tables.write(tmp_path)
    early_result = rollbook.run_nightly_ingest(
        spark, data_dir, out_dir, now=day(1, seconds=59)
    )
    assert to_multiset(early_result, "run_id", "stands") == {(first_run_id, True): 1}
    later_result = rollbook.run_nightly_ingest(
        spark, data_dir, out_dir, now=day(1, seconds=60)
    )
    assert to_multiset(later_result, "run_id", "stands") == {
        (first_run_id, False): 1,
        (second_run_id, True): 1,
    }


def test_writes_one_log_record_per_run_and_one_notification_per_failure(
    spark, tables, tmp_path, out_dir
):
    tables.drop("Application_ID", "private value", arrived=day(0, seconds=1))
    tables.stored(CURRENT.format(2027), "a,school_year_4_digit")
    tables.stored(CURRENT.format(2026), "a")
    tables.stored(HISTORY.format(2025), "a,b")
    tables.stored(HISTORY.format(2025), "a", "too,long", network=2)
    expected = {
        tables.run(day(0)): ("ingest", "bad_report", "missing_columns"),
        tables.run(day(1)): ("ingest", "timed_out", "timed_out"),
        tables.run(year=None, flags=["schema"]): ("schema", "bad_year", "bad_year"),
        tables.run(year="2026", flags=["schema"]): ("schema", "succeeded", None),
        tables.run(year="2026", flags=["align"]): (
            "align",
            "no_target",
            "no_year_column",
        ),
        tables.run(flags=["align", "tracker"]): ("align", "succeeded", None),
        tables.run(year=None, renames=[("a", "b"), ("b", "a")]): (
            "rename",
            "succeeded",
            None,
        ),
        tables.run(renames=[("a", "c"), ("a", "b")]): (
            "rename",
            "files_refused",
            "name_collision",
        ),
        tables.run(network=2, renames=[("x", "y")]): (
            "rename",
            "files_refused",
            "broken_file",
        ),
    }
    data_dir = tables.write(tmp_path)
    with stopped_at_commit("run_log"):
        rollbook.record_run_outcomes(spark, data_dir, out_dir)
    rollbook.record_run_outcomes(spark, data_dir, out_dir)

    run_log = to_multiset(
        output(spark, out_dir, "run_log").history(),
        "run_id",
        "job",
        "outcome",
        "reason",
    )
    assert run_log == Counter((run_id, *record) for run_id, record in expected.items())
    notifications = output(spark, out_dir, "failure_notices").history()
    assert to_multiset(notifications, "run_id") == Counter(
        (run_id,) for run_id, record in expected.items() if record[2]
    )
    assert "private" not in str(notifications.collect())
