"""Helpers for inspecting job outputs and injecting mid-run failures."""

import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from rollbook import storage
from rollbook.sinks.store import Store
from rollbook.sinks.versions import VersionedFolder
from rollbook.sql_twins import get_equivalent_sql
from tests.support.tables import TABLE_NAMES

# Force the large-data code paths: no broadcast joins, salted keys, chunked windows and multi-part files.
LARGE_DATA_CONF = {
    "spark.rollbook.broadcast_bytes": "-1",
    "spark.rollbook.task_rows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_multiset(df, *columns):
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the input tables and return its column names and a multiset of its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return result.columns, Counter(result.fetchall())


def expected_rows(job, data_dir):
    """Return the rows produced by a job's equivalent SQL query."""
    return run_duckdb_query(get_equivalent_sql(job), data_dir)[1]


def output(spark, out_dir, name):
    return VersionedFolder(spark, f"{out_dir}/{name}")


def read_published_files(spark, out_dir):
    """Read each currently published CSV file from disk and return its text, keyed by network and path."""
    entries = Store(output(spark, out_dir, "store")).entries()
    files = [] if entries is None else entries.collect()
    return {
        (file.network_id, file.object_path): read_folder_text(file.csv_folder)
        for file in files
    }


def read_folder_text(folder):
    """Concatenate a folder's part files in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


@contextmanager
def counted_scans():
    """Count Parquet scans per dataset in the query plans of all actions run inside the context."""
    scans = Counter()

    def with_scan_counting(action):
        def wrapper(df, *args, **kwargs):
            with redirect_stdout(StringIO()) as plan:
                df.explain("formatted")
            scans.update(re.findall(r"Location: .*/(\w+)", plan.getvalue()))
            return action(df, *args, **kwargs)

        return wrapper

    actions = {
        name: with_scan_counting(getattr(DataFrame, name))
        for name in ("checkpoint", "collect", "count", "isEmpty")
    }
    with mock.patch.multiple(
        DataFrame, write=property(with_scan_counting(DataFrame.write.fget)), **actions
    ):
        yield scans


@contextmanager
def stopped_at_commit(folder_name, after=0):
    """Allow ``after`` commits to an output folder, then inject a failure before the next and expect the job to raise."""
    create_marker = storage.create_marker
    allowed_commits = iter(range(after))

    def create_marker_or_fail(spark, location):
        if (
            f"/{folder_name}/_committed/" in location
            and next(allowed_commits, None) is None
        ):
            raise RuntimeError("stopped for the test")
        create_marker(spark, location)

    with (
        mock.patch.object(storage, "create_marker", create_marker_or_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
