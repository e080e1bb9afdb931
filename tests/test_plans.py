"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

import rollbook
from rollbook.operators.files import FileSet
from rollbook.operators.rewrite import identity_projection, rewrite_files
from rollbook.sinks.store import Store
from rollbook.sinks.versions import VersionedFolder
from rollbook.storage import materialize_step
from rollbook.workspace import Workspace
from tests.support.outputs import to_multiset


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_large_file_rewrite_avoids_shuffles_and_python_udfs(spark, odd_dir, capsys):
    workspace = Workspace(spark, odd_dir)
    stored = replace(workspace.stored(), splits=100_000)
    files = stored.sound_files().withColumns(
        {"new_names": col("names"), "picks": identity_projection("names")}
    )
    plan = get_query_plan(rewrite_files(stored, files, workspace.tokens), capsys)
    assert "BroadcastHashJoin" in plan
    assert (
        plan.count("regexp_extract_all") == 2
    ), "once for files that keep their order, once for the others"
    assert not re.search(r"\bExchange\b|Python|Arrow", plan)


def test_header_audit_pushes_down_filters_and_parses_once(spark, odd_dir, capsys):
    plan = get_query_plan(rollbook.header_versions(spark, odd_dir), capsys)
    assert "EqualTo(record_no,0)" in plan
    assert "StringContains(file_name" in plan
    assert plan.count("regexp_extract_all") == 1


def test_single_network_run_pushes_down_file_id_filter(spark, odd_dir, capsys):
    plan = get_query_plan(
        Workspace(spark, odd_dir, network_id=2).stored().records, capsys
    )
    assert "PushedFilters: [In(file_id" in plan


def test_store_lookup_pushes_down_network_filter(spark, out_dir, capsys):
    store = Store(VersionedFolder(spark, out_dir))
    files = spark.range(5, numPartitions=1).selectExpr(
        "id AS file_id", "id AS network_id", "'a.csv' AS object_path"
    )
    for _ in range(8):
        with store.folder.new_version(logs=["entries"]) as version:
            version.write(files.withColumn("version", lit(version.name)), "entries")

    entries = store.entries(concerning=files.where("network_id = 3"))
    assert [tuple(entry) for entry in entries.collect()] == [
        (3, 3, "a.csv", version.name)
    ]
    assert re.search(
        r"PushedFilters: .*EqualTo\(network_id,3\)", get_query_plan(entries, capsys)
    )
    compacted = [
        pq.read_table(part)["network_id"].to_pylist()
        for part in Path(out_dir).glob("*/folded/*/*.parquet")
    ]
    assert sum(map(len, compacted)) == 5 * 8
    assert all(network_ids == sorted(network_ids) for network_ids in compacted)


def test_size_estimates_do_not_grow_across_iterations(spark, capsys):
    state = spark.range(1000)
    for _ in range(3):
        state = materialize_step(state.join(state, "id"))
    state.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


def test_profile_parses_only_listed_files_without_shuffling_data_records(
    spark, odd_dir, capsys
):
    plan = get_query_plan(Workspace(spark, odd_dir).history().profile(), capsys)
    assert (
        plan.count("record_text:string>") == 2
    ), "once for the headers, once for the other records"
    assert re.search(r"PushedFilters: .*In\(file_id", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(record_no,0\)", plan)
    assert "SortAggregate" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs
    assert not any("record_text" in columns for columns in shuffle_inputs)
    assert not any(
        "header" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput.*", plan)
    )


def test_profile_without_names_scans_once_and_matches_full_profile(
    spark, odd_dir, capsys
):
    stored = Workspace(spark, odd_dir).imported()
    # Synthetic edge cases: null file IDs, record numbers and text, duplicate rows, and a file without a header.
    records = [
        (None, 0, "a"),
        (-1, 0, None),
        (-1, 1, "1"),
        (-2, 0, "a"),
        (-2, None, "1,2"),
        (-2, 1, None),
        (-3, 1, ""),
    ]
    records += [(-4, 0, "a,b"), (-4, 1, "1")] * 2
    listing = spark.createDataFrame(
        zip([None, -1, -2, -2, -3, -4, -5]), "file_id bigint"
    )
    files = FileSet(
        stored.listing.select("file_id").union(listing),
        stored.records.union(spark.createDataFrame(records, stored.records.schema)),
    )

    profile_df = files.profile(names=False, count_records=True)
    plan = get_query_plan(profile_df, capsys)
    assert plan.count("record_text:string>") == 1
    assert not any(
        re.search("record_text|header", columns)
        for columns in re.findall(r"Exchange\nInput.*", plan)
    )
    assert to_multiset(profile_df) == to_multiset(
        files.profile(count_records=True).drop("names")
    )
    assert to_multiset(
        profile_df.where("file_id = -4"), "row_count", "width", "sound"
    ) == {(2, 2, True): 2}
