"""Tests that outputs are committed atomically."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql.functions import col

from rollbook import storage
from rollbook.functions.paths import sanitize_path
from rollbook.sinks import text_files
from rollbook.sinks.store import Store
from rollbook.sinks.versions import ConcurrentWriteError
from tests.support.outputs import (
    to_multiset,
    output,
    read_published_files,
    stopped_at_commit,
)


@pytest.fixture
def store(spark, out_dir):
    return Store(output(spark, out_dir, "store"))


def publish(store, contents, origin="first", lose=None, gap=1):
    """Publish a mapping of paths to records, dropping any record equal to `lose` to simulate data loss."""
    spark = store.folder.spark
    files = spark.createDataFrame(
        [
            (file_id, 1, path, len(records) - 1, origin)
            for file_id, (path, records) in enumerate(contents.items())
        ],
        "file_id bigint, network_id bigint, object_path string, row_count bigint, origin string",
    )
    records = spark.createDataFrame(
        [
            (file_id, *record)
            for file_id, records in enumerate(contents.values())
            for record in enumerate(records)
        ],
        "file_id bigint, record_no bigint, record_text string",
    ).where(~col("record_text").eqNullSafe(lose))
    records = records.withColumn("record_no", col("record_no") * gap)
    return store.publish(
        files, lambda pending_files: records.join(pending_files, "file_id", "left_semi")
    )


def test_row_count_mismatch_aborts_overwrite(spark, store, out_dir):
    publish(store, {"a.csv": ["h", "old"]})
    with pytest.raises(
        Exception,
        match="row count check failed for a.csv of network 1: expected 2, wrote 1",
    ):
        publish(
            store,
            {"a.csv": ["h", "new", "lost"], "b.csv": ["h"]},
            origin="second",
            lose="lost",
        )
    assert read_published_files(spark, out_dir) == {(1, "a.csv"): "h\nold\n"}


def test_restart_writes_only_uncommitted_batches(spark, store, out_dir, configure):
    configure({"spark.rollbook.commit_waves": "2"})
    contents = {f"{i}.csv": ["h", str(i)] for i in range(8)}
    with stopped_at_commit("store", after=1):
        publish(store, contents)
    first_batch = to_multiset(store.entries(), "object_path", "version")
    assert 0 < len(first_batch) < 8

    assert publish(store, contents).records.count() == 16
    assert first_batch < to_multiset(store.entries(), "object_path", "version")
    assert read_published_files(spark, out_dir) == {
        (1, path): f"h\n{records[1]}\n" for path, records in contents.items()
    }
    assert len(store.folder.versions()) == 2
    assert len(store.unused_folders()) == 1


@pytest.mark.parametrize("gap", [1, 1_000_000])
def test_large_file_is_split_into_ordered_parts_with_headers(
    spark, store, out_dir, configure, gap
):
    configure(
        {
            "spark.rollbook.task_rows": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    publish(store, {"a.csv": ["h", *"1234567"], "b.csv": ["h", *"12"]}, gap=gap)
    files = read_published_files(spark, out_dir)
    assert (files[1, "a.csv"].split(), files[1, "b.csv"].split()) == (
        list("h12h345h67"),
        list("h12"),
    )


def test_object_store_write_skips_rename_for_single_chunk(tmp_path):
    object_store = mock.Mock(wraps=LocalFileSystem(), type_name="s3")
    assert (
        text_files._write_file(object_store, str(tmp_path / "small"), iter([b"all"]))
        == 3
    )
    object_store.move.assert_not_called()
    assert (
        text_files._write_file(
            object_store, str(tmp_path / "large"), iter([b"in ", b"three ", b"runs"])
        )
        == 13
    )
    object_store.move.assert_called_once()
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "small": "all",
        "large": "in three runs",
    }


def test_task_failure_during_write_does_not_publish_partial_files(
    spark, store, out_dir
):
    write_file = text_files._write_file

    def fail_on_first_attempt(file_system, path, chunks):
        def yield_then_fail():
            yield next(chunks)
            yield b"and some more"
            raise OSError("executor lost")

        should_fail = TaskContext.get().attemptNumber() == 0 and "/b.csv/" in path
        return write_file(
            file_system, path, yield_then_fail() if should_fail else chunks
        )

    with mock.patch.object(text_files, "_write_file", fail_on_first_attempt):
        publish(store, {"a.csv": ["h", "1"], "b.csv": ["h", "2", "3"]})
    assert list(Path(out_dir).rglob(".*.unfinished"))
    assert read_published_files(spark, out_dir) == {
        (1, "a.csv"): "h\n1\n",
        (1, "b.csv"): "h\n2\n3\n",
    }


def test_untrusted_paths_stay_inside_store(spark, store, out_dir, tmp_path):
    paths = [
        "../../../../../up.csv",
        "/root.csv",
        "a//b.csv",
        "x" * 300 + ".csv",
        "per%20cent é.csv",
    ]
    publish(store, {path: ["h", str(i)] for i, path in enumerate(paths)})
    assert read_published_files(spark, out_dir) == {
        (1, path): f"h\n{i}\n" for i, path in enumerate(paths)
    }
    (network_folder,) = Path(out_dir).glob("store/*/csv/1")
    assert (
        len(list(network_folder.rglob("part-*.csv")))
        == len(list(tmp_path.rglob("part-*.csv")))
        == len(paths)
    )


def test_sanitized_paths_round_trip_and_long_names_keep_prefix_and_suffix(spark):
    paths = [
        "_old/.a: b\\c\n.csv",
        "../%/%41 100%//%:",
        "plain é.csv",
        "é" * 200 + ".csv",
    ]
    escaped = [
        path
        for (path,) in spark.createDataFrame(zip(paths), "path string")
        .select(sanitize_path("path"))
        .collect()
    ]
    assert escaped[:3] == [
        "%5Fold/%2Ea%3A b%5Cc%0A.csv",
        "%2E./%25/%2541 100%/%/%25%3A",
        "plain é.csv",
    ]
    assert [
        "/".join(unquote(part) * (part != "%") for part in path.split("/"))
        for path in escaped[:3]
    ] == paths[:3]
    assert re.fullmatch(r"é{40}~\w{32}~é+\.csv", escaped[3])


def test_log_compaction_reduces_folders_read(spark, out_dir):
    log = output(spark, out_dir, "log")
    with mock.patch("rollbook.sinks.versions._FOLD_VERSIONS", 3):
        for i in range(13):
            log.append_new(spark.range(i + 1), ["id"])
        assert to_multiset(log.history()) == Counter((i,) for i in range(13))
        assert (
            len({Path(file).parent for file in log.history().inputFiles()}) == 3
        ), "for 9, 3 and 1 versions"


def test_publish_supports_viewfs_mount_points(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./shared", tmp_path.as_uri()
    )
    publish(
        Store(output(spark, "viewfs://mounted/shared", "store")), {"a.csv": ["h", "1"]}
    )
    assert [part.read_text() for part in tmp_path.rglob("part-*.csv")] == ["h\n1\n"]


def test_uncommitted_version_is_not_visible_to_readers(spark, out_dir):
    table = output(spark, out_dir, "table")
    assert table.latest() is None
    table.commit(spark.range(1))
    with stopped_at_commit("table"):
        table.commit(spark.range(2))
    assert table.latest().count() == 1
    table.commit(table.latest().union(spark.range(3)))
    assert (table.latest().count(), table.history().count()) == (4, 5)


def test_concurrent_write_rejects_later_commit(spark, out_dir):
    table = output(spark, out_dir, "table")
    with pytest.raises(ConcurrentWriteError), table.new_version() as version:
        version.write(spark.range(1))
        table.commit(spark.range(2))
    assert table.latest().count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)

    cluster_session.conf.get.return_value = "hdfs://shared/work/"
    assert storage.new_scratch_path(cluster_session).startswith(
        "hdfs://shared/work/rollbook-"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/work/"
    )
