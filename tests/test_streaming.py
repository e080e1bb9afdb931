"""Tests that streaming outputs are independent of batch boundaries, arrival order, restarts and replays."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

import rollbook
from rollbook.sinks.keyed_table import KeyedTable
from rollbook.streaming import follow
from tests.support.outputs import (
    to_multiset,
    expected_rows,
    output,
    read_published_files,
)
from tests.support.tables import CURRENT, day

STREAMS = {
    "store": rollbook.stream_ingest_year,
    "raw_history": rollbook.stream_ingest_once,
    "run_outcomes": rollbook.stream_wait_for_drop,
    "file_lifecycle": rollbook.stream_archive_consumed,
    "drift_alerts": rollbook.stream_drift_alerts,
}
HEADER = "Application_ID,zip-code"


def test_late_or_invalid_report_does_not_overwrite_latest_valid_report(
    spark, tables, tmp_path, out_dir
):
    tables.drop(HEADER, "1,newest usable", modified=day(2))
    rollbook.stream_ingest_year(spark, tables.write(tmp_path), out_dir)
    tables.drop(HEADER, "1,late", modified=day(1), arrived=day(9))
    invalid_drop_id = tables.drop("Application_ID", "1", modified=day(3))
    rollbook.stream_ingest_year(spark, tables.write(tmp_path), out_dir)

    assert read_published_files(spark, out_dir)[1, CURRENT.format(2027)].endswith(
        "1,newest usable,2027\n"
    )
    assert len(output(spark, out_dir, "store").versions()) == 1
    reported_drops = output(spark, out_dir, "reports/unusable_drops").history()
    assert to_multiset(reported_drops, "drop_id", "status") == Counter(
        [(invalid_drop_id, "missing_columns")]
    )


def test_raw_history_preserves_all_fields_and_lists_malformed_reports(
    spark, tables, tmp_path, out_dir
):
    tables.drop("extra,Application_ID", '"a,b",NA')
    malformed_drop_id = tables.drop(HEADER, "1,2,3")
    rollbook.stream_ingest_once(spark, tables.write(tmp_path), out_dir)

    history = output(spark, out_dir, "raw_history")
    (row,) = (
        history.history()
        .join(history.history("files").select("file_id", "names"), "file_id")
        .collect()
    )
    assert dict(zip(row.names, row.fields)) == {"extra": "a,b", "Application_ID": "NA"}
    assert row.application_id is None
    assert to_multiset(history.history("broken"), "file_id") == Counter(
        [(malformed_drop_id,)]
    )


def test_waiting_runs_persist_across_restarts_and_new_runs_match_earlier_drops(
    spark, tables, tmp_path, out_dir
):
    def collect_outcomes(now):
        result = rollbook.stream_wait_for_drop(
            spark, tables.write(tmp_path), out_dir, now=now
        )
        return {row.run_id: (row.status, row.attempts) for row in result.collect()}

    delivered_id = tables.run(day(0))
    timed_out_id = tables.run(day(0), network=2)
    assert collect_outcomes(day(0, seconds=10)) == {
        delivered_id: ("waiting", None),
        timed_out_id: ("waiting", None),
    }

    tables.drop(arrived=day(0, seconds=31))
    assert collect_outcomes(day(0, seconds=60)) == {
        delivered_id: ("delivered", 3),
        timed_out_id: ("waiting", None),
    }

    late_run_id = tables.run(day(0, seconds=1))
    assert collect_outcomes(day(1)) == {
        delivered_id: ("delivered", 3),
        timed_out_id: ("timed_out", 60),
        late_run_id: ("delivered", 2),
    }


def test_later_runs_archive_file_once_then_expire_it(spark, tables, tmp_path, out_dir):
    def collect_lifecycle_state():
        (row,) = rollbook.stream_archive_consumed(
            spark, tables.write(tmp_path), out_dir
        ).collect()
        return row.state, row.archived_run_id, row.expired_run_id

    tables.drop(modified=day(0))
    assert collect_lifecycle_state() == ("landing", None, None)
    archiving_run_id = tables.run(day(60))
    assert collect_lifecycle_state() == ("archived", archiving_run_id, None)
    tables.run(day(1))
    expiring_run_id = tables.run(day(60, microseconds=1))
    assert collect_lifecycle_state() == ("expired", archiving_run_id, expiring_run_id)


def test_polling_writes_timeouts_and_new_runs_without_new_drops(
    spark, tables, tmp_path, out_dir, configure
):
    configure({"spark.rollbook.poll_seconds": "1800"})
    run_id = tables.run(day(0))
    clock = [day(0, seconds=10)]
    snapshots = []

    def fake_sleep(seconds):
        table = KeyedTable(output(spark, out_dir, "run_outcomes"), ["run_id"])
        snapshots.append(dict(table.read().select("run_id", "status").collect()))
        clock[0] += timedelta(seconds=seconds)
        if len(snapshots) == 2:
            tables.run(clock[0])
            tables.write(tmp_path)
        if len(snapshots) == 3:
            raise KeyboardInterrupt

    with (
        mock.patch.object(follow, "sleep", fake_sleep),
        mock.patch(
            "rollbook.streaming.waiting.datetime",
            **{"now.side_effect": lambda _: clock[0]},
        ),
        pytest.raises(KeyboardInterrupt),
    ):
        rollbook.stream_wait_for_drop(spark, tables.write(tmp_path), out_dir)
    assert snapshots == [
        {run_id: "waiting"},
        {run_id: "timed_out"},
        {run_id: "timed_out", run_id + 1: "waiting"},
    ]


@pytest.mark.parametrize("table", ["run_outcomes", "file_lifecycle", "drift_alerts"])
def test_batch_writes_only_changed_rows(spark, tables, tmp_path, out_dir, table):
    for network_id in range(20):
        tables.run(day(1), network=network_id)
        tables.drop(f"{HEADER},extra", network=network_id)
    STREAMS[table](spark, tables.write(tmp_path), out_dir)
    tables.drop(f"{HEADER},extra", network=3, arrived=day(1, seconds=5))
    for _ in range(2):
        result = STREAMS[table](spark, tables.write(tmp_path), out_dir)

    state = output(spark, out_dir, table)
    assert (len(state.versions()), state.latest().count()) == (2, 1)
    assert to_multiset(result) == expected_rows(STREAMS[table], str(tmp_path))
