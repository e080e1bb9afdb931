import json
from collections import Counter
from pathlib import Path

import pytest

import rollbook
from rollbook.sources.external_table import read_external_table
from rollbook.workspace import Workspace
from tests.support.outputs import (
    to_multiset,
    expected_rows,
    output,
    read_published_files,
    stopped_at_commit,
)
from tests.support.plain_csv import written
from tests.support.tables import CURRENT, HISTORY, day

TARGET = "a,b,school_year_4_digit"
OLD = HISTORY.format(2025)
OLDER = HISTORY.format(2024)
SWAP_PAIRS = [("a", "b"), ("b", "a")]


def get_document_paths(spark, out_dir, name):
    return {
        row.network_id: row.path
        for row in output(spark, out_dir, name).latest("documents").collect()
    }


def test_alignment_preserves_text_reports_column_changes_and_is_idempotent(
    spark, tables, tmp_path, out_dir
):
    tables.stored(CURRENT.format(2027), TARGET)
    tables.stored(OLD, "gone,b", "x,02134", "y,NA", " ", "z")
    tables.stored(OLDER, "a", "1,2")
    data_dir = tables.write(tmp_path)

    with stopped_at_commit("store"):
        rollbook.align_history(spark, data_dir, out_dir)
    assert read_published_files(spark, out_dir) == {}

    result = to_multiset(rollbook.align_history(spark, data_dir, out_dir))
    assert read_published_files(spark, out_dir) == {
        (1, OLD): f"{TARGET}\n,02134,\n,,\n,,\n"
    }
    report = {
        row.object_path: row
        for row in output(spark, out_dir, "reports/align_history").latest().collect()
    }
    assert (report[OLD].added_columns, report[OLD].removed_columns) == (
        ["a", "school_year_4_digit"],
        ["gone"],
    )
    assert report[OLDER].action == "broken"

    assert to_multiset(rollbook.align_history(spark, data_dir, out_dir)) == result
    assert len(output(spark, out_dir, "store").versions()) == 1
    assert rollbook.external_table_mismatches(spark, data_dir, out_dir).isEmpty()


def test_resume_rewrites_only_unaligned_files(spark, tables, tmp_path, out_dir):
    tables.stored(CURRENT.format(2027), TARGET)
    tables.stored(OLD, '"a",b,school_year_4_digit', "NA")
    tables.stored(OLDER, "b,a,school_year_4_digit", "2,1,2024")
    data_dir = tables.write(tmp_path)

    first_result = rollbook.resume_history_alignment(spark, data_dir, out_dir)
    assert to_multiset(first_result, "action") == Counter(
        [("already_aligned",), ("rewritten",)]
    )
    assert to_multiset(
        rollbook.resume_history_alignment(spark, data_dir, out_dir), "action"
    ) == {("already_aligned",): 2}
    assert read_published_files(spark, out_dir) == {(1, OLDER): f"{TARGET}\n1,2,2024\n"}


def test_restarted_column_swap_is_applied_once_per_file(
    spark, tables, tmp_path, out_dir, configure
):
    configure({"spark.rollbook.commit_waves": "2"})
    paths = [HISTORY.format(year) for year in range(2018, 2026)]
    for path in paths:
        tables.stored(path, "a,b", "1,2")
    tables.run(renames=SWAP_PAIRS)
    data_dir = tables.write(tmp_path)

    with stopped_at_commit("store", after=1):
        rollbook.rename_history_columns(spark, data_dir, out_dir)
    assert 0 < len(read_published_files(spark, out_dir)) < len(paths)

    result = rollbook.rename_history_columns(spark, data_dir, out_dir)
    assert to_multiset(result, "record_text") == {("b,a",): 8, ("1,2",): 8}
    assert read_published_files(spark, out_dir) == {
        (1, path): "b,a\n1,2\n" for path in paths
    }


def test_rename_request_is_not_reapplied_after_later_rewrites(
    spark, tables, tmp_path, out_dir
):
    tables.stored(CURRENT.format(2027), TARGET)
    tables.stored(OLD, "a,b", "1,2")
    tables.run(renames=SWAP_PAIRS)
    data_dir = tables.write(tmp_path)
    for job in (
        rollbook.rename_history_columns,
        rollbook.align_history,
        rollbook.migrate_history,
    ):
        job(spark, data_dir, out_dir)
    assert read_published_files(spark, out_dir) == {(1, OLD): f"{TARGET}\n2,1,\n"}


def test_explicit_renames_are_idempotent_and_reject_collisions(
    spark, tables, tmp_path, out_dir
):
    tables.stored(OLD, "a,b", "1")
    tables.stored(OLDER, "b,c", "1")
    data_dir = tables.write(tmp_path)

    assert rollbook.rename_history_columns(spark, data_dir, out_dir, pairs={}).isEmpty()
    for _ in range(2):
        result = rollbook.rename_history_columns(
            spark, data_dir, out_dir, pairs={"a": "b", "b": "c"}
        )
        assert to_multiset(result, "record_text") == Counter([("b,c",), ("1,",)])
        report = output(spark, out_dir, "reports/rename_history_columns").latest()
        assert to_multiset(report, "object_path", "outcome") == Counter(
            [(OLD, "renamed"), (OLDER, "name_collision")]
        )
    assert read_published_files(spark, out_dir) == {(1, OLD): "b,c\n1,\n"}


def test_rewrite_preserves_empty_rows_in_single_column_file(
    spark, tables, tmp_path, out_dir
):
    tables.stored(OLD, "a", "NA", '" "', "1")
    data_dir = tables.write(tmp_path)
    result = rollbook.rename_history_columns(spark, data_dir, out_dir, pairs={"a": "b"})
    assert to_multiset(result, "record_text") == Counter(
        [("b",), ("",), (" ",), ("1",)]
    )
    assert read_published_files(spark, out_dir) == {(1, OLD): 'b\n""\n" "\n1\n'}


def test_migrated_history_is_readable_as_one_external_table(
    spark, tables, tmp_path, out_dir
):
    special_chars = ' say "hi",\r\nback\\slash '
    tables.stored(CURRENT.format(2027), TARGET, "never,rewritten,2027")
    tables.stored(OLD, "school_year_4_digit,was_a", written(["2025", special_chars]))
    tables.stored(OLDER, "b,gone,a", "02134,x,1")
    tables.stored(HISTORY.format(2023), "a,was_a", "1,2")
    tables.run(renames=[("was_a", "a")])
    data_dir = tables.write(tmp_path)
    rollbook.migrate_history(spark, data_dir, out_dir)
    assert ("name_collision",) in to_multiset(
        output(spark, out_dir, "reports/migrate_history").latest(), "action"
    )

    rollbook.read_all_years(spark, data_dir, out_dir)
    table = read_external_table(Workspace(spark, data_dir, out_dir, network_id=1))
    assert table.columns == TARGET.split(",")
    assert to_multiset(table) == Counter(
        [
            ("never", "rewritten", "2027"),
            (special_chars, None, "2025"),
            ("1", "02134", None),
            ("1", None, None),
        ]
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_external_table(Workspace(spark, data_dir, out_dir, network_id=2))


def test_replay_applies_requests_skipped_by_single_rename(
    spark, tables, tmp_path, out_dir
):
    file_id = tables.stored(OLD, "a,b,c", "1,2,3")
    skipped_run_id = tables.run(renames=[("c", "d")])
    tables.run(renames=SWAP_PAIRS)
    data_dir = tables.write(tmp_path)
    rollbook.rename_history_columns(spark, data_dir, out_dir)
    assert rollbook.replay_rename_runs(spark, data_dir, out_dir).collect() == [
        (file_id, 3, "c", "d", 1, skipped_run_id)
    ]
    assert read_published_files(spark, out_dir) == {(1, OLD): "b,a,d\n1,2,3\n"}


def test_backlog_is_replayed_in_order_and_resumes_incrementally(
    spark, tables, tmp_path, out_dir
):
    file_id = tables.stored(OLD, "a,b,c", "1,2,3")
    tables.run(renames=SWAP_PAIRS)
    colliding_run_id = tables.run(renames=[("a", "c"), ("b", "never")])
    tables.run(renames=[("b", "d")])
    data_dir = tables.write(tmp_path)

    rollbook.replay_rename_runs(spark, data_dir, out_dir)
    assert read_published_files(spark, out_dir) == {(1, OLD): "d,a,c\n1,2,3\n"}
    assert output(spark, out_dir, "reports/skipped_rename_runs").latest().collect() == [
        (file_id, [colliding_run_id])
    ]

    later_run_id = tables.run(renames=[("c", "e")])
    changes = rollbook.replay_rename_runs(spark, tables.write(tmp_path), out_dir)
    assert to_multiset(changes) == Counter([(file_id, 3, "c", "e", 1, later_run_id)])
    assert read_published_files(spark, out_dir) == {(1, OLD): "d,a,e\n1,2,3\n"}


def test_requests_exceeding_batch_size_are_applied_in_order(
    spark, tables, tmp_path, configure
):
    configure({"spark.rollbook.task_rows": "2"})
    noop_pairs = [(f"unknown {i}", "unused") for i in range(3)]
    tables.stored(OLD, "a,b,c")
    tables.stored(OLDER, "c,d")
    for pairs in (
        [("a", "x")],
        [*noop_pairs, ("x", "b"), ("b", "x")],
        [*noop_pairs, ("c", "d")],
        [("x", "y")],
        noop_pairs,
    ):
        tables.run(renames=pairs)
    data_dir = tables.write(tmp_path)
    assert to_multiset(rollbook.replay_rename_runs(spark, data_dir)) == expected_rows(
        rollbook.replay_rename_runs, data_dir
    )


def test_interrupted_year_rollover_recovers_without_data_loss(
    spark, tables, tmp_path, out_dir
):
    current_file_id = tables.stored(CURRENT.format(2027), TARGET)
    prior_file_id = tables.stored(CURRENT.format(2026), "b,gone", "1,x", "2,y")
    tables.stored(HISTORY.format(2026), "stale", "0")
    data_dir = tables.write(tmp_path)

    with stopped_at_commit("store"):
        rollbook.roll_over_year(spark, data_dir, out_dir)
    for _ in range(2):
        assert to_multiset(
            rollbook.roll_over_year(spark, data_dir, out_dir)
        ) == Counter(
            [
                (1, CURRENT.format(2027), current_file_id, False, TARGET, 0),
                (1, HISTORY.format(2026), prior_file_id, True, TARGET, 2),
            ]
        )
    assert read_published_files(spark, out_dir) == {
        (1, HISTORY.format(2026)): f"{TARGET}\n,1,\n,2,\n"
    }
    assert len(output(spark, out_dir, "store").versions()) == 1


def test_schema_documents_are_indented_json_in_column_order(
    spark, tables, tmp_path, out_dir
):
    names = ["z", 'say "100%"', "two\nlines\\", "", *(f"c{i}" for i in range(9))]
    tables.stored(CURRENT.format(2027), "replaced", updated=day(-1))
    tables.stored(CURRENT.format(2027), written(names))
    tables.stored(OLD, "retired,z")
    tables.stored(CURRENT.format(2027), "a,a", network=2)
    tables.stored(OLD, "año", network=3)
    data_dir = tables.write(tmp_path)

    def build_schema_json(columns):
        string_field = {
            "mode": "NULLABLE",
            "type": "STRING",
            "description": "",
            "fields": [],
        }
        fields = [{"name": name, **string_field} for name in columns]
        return json.dumps(fields, indent=2, ensure_ascii=False) + "\n"

    def read_documents(name):
        return {
            network: Path(path).read_text("utf-8")
            for network, path in get_document_paths(spark, out_dir, name).items()
        }

    rollbook.generate_table_schema(spark, data_dir, out_dir)
    assert read_documents("table_schemas") == {1: build_schema_json(names)}
    assert get_document_paths(spark, out_dir, "table_schemas")[1].endswith(
        "/1/schema.json"
    )
    failures = output(spark, out_dir, "reports/generate_table_schema").latest()
    assert to_multiset(failures) == Counter([(2, "bad_header"), (3, "no_current_file")])

    rollbook.union_table_schema(spark, data_dir, out_dir)
    assert read_documents("union_schemas") == {
        1: build_schema_json(["replaced", *names, "retired"]),
        3: build_schema_json(["año"]),
    }
