"""A versioned output folder with atomic commits.

``mode("overwrite")`` deletes before it writes, so a failure in between loses the table, and a job
cannot read the table it is replacing. Instead, a job writes all its outputs to a new sub-folder and
then creates an empty commit marker. Readers see only committed versions::

    <root>/00000007-3fa4c1d2e9b0/<dataset>/part-....parquet
    <root>/_committed/00000007-3fa4c1d2e9b0

Append-only datasets (*logs*) are compacted to keep reads fast: every 8th version also stores the
combined rows of the last 8 versions, every 64th those of the last 64, and so on. Both the number of
folders to read and the write amplification grow only logarithmically with the number of versions.

Nothing is ever deleted. Only one job may write to a folder at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollbook import storage

ROWS = "rows"
_COMPACTED = "folded"
_FOLD_VERSIONS = 8


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the folder while this one was writing. This job's version was not committed."""


@dataclass(frozen=True)
class Version:
    """An uncommitted version that is open for writing."""

    name: str
    folder: str

    def write(
        self, df: DataFrame, dataset: str = ROWS, partition_by: str | None = None
    ) -> DataFrame:
        """Write a dataset as Parquet and return a DataFrame backed by the written files."""
        path = f"{self.folder}/{dataset}"
        df.write.parquet(path, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class VersionedFolder:
    """Datasets committed together, as snapshots (see :meth:`latest`) or append-only logs (see :meth:`history`)."""

    spark: SparkSession
    root: str

    def versions(self) -> list[str]:
        """List the committed versions, oldest first."""
        return storage.list_child_names(self.spark, f"{self.root}/_committed")

    @contextmanager
    def new_version(self, logs: Sequence[str] = ()) -> Iterator[Version]:
        """Open a version and commit it if the block succeeds. Datasets in ``logs`` are compacted periodically."""
        committed = self.versions()
        number = int(committed[-1].partition("-")[0]) + 1 if committed else 1
        name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        version = Version(name, f"{self.root}/{name}")
        yield version
        span = _compaction_span(len(committed) + 1)
        for log in logs if span > 1 else ():
            folders = self._log_folders(log, committed, since=len(committed) + 1 - span)
            compacted = self.spark.read.parquet(f"{version.folder}/{log}", *folders)
            version.write(_cluster_by_network(compacted), f"{_COMPACTED}/{log}")
        if self.versions()[-1:] != committed[-1:]:
            raise ConcurrentWriteError(
                f"{self.root} changed while version {name} was being written"
            )
        storage.create_marker(self.spark, f"{self.root}/_committed/{name}")

    def commit(self, df: DataFrame) -> DataFrame:
        """Commit a version with a single dataset and return a DataFrame backed by the written files."""
        with self.new_version() as version:
            return version.write(df)

    def append_new(self, df: DataFrame, key_cols: list[str]) -> None:
        """Append the rows whose key is not already in :meth:`history`."""
        existing = self.history()
        if existing is not None:
            df = df.join(existing, key_cols, "left_anti")
        if existing is None or not df.isEmpty():
            with self.new_version(logs=[ROWS]) as version:
                version.write(df)

    def latest(self, dataset: str = ROWS) -> DataFrame | None:
        """Read a dataset from the latest version, or return ``None`` before the first commit."""
        return self.read(dataset, self.versions()[-1:])

    def history(self, dataset: str = ROWS) -> DataFrame | None:
        """Read a dataset's rows from all versions, or return ``None`` before the first commit."""
        folders = self._log_folders(dataset, self.versions())
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, dataset: str, versions: Sequence[str]) -> DataFrame | None:
        """Read a dataset's rows from the given versions, or return ``None`` if ``versions`` is empty."""
        if not versions:
            return None
        return self.spark.read.parquet(
            *(f"{self.root}/{version}/{dataset}" for version in versions)
        )

    def _log_folders(
        self, dataset: str, versions: Sequence[str], since: int = 0
    ) -> list[str]:
        """Return the fewest folders that cover a dataset's rows in ``versions[since:]``."""
        folders, count = [], len(versions)
        while count > since:
            folder = f"{self.root}/{versions[count - 1]}"
            is_compacted = _compaction_span(
                count
            ) > 1 and dataset in storage.list_child_names(
                self.spark, f"{folder}/{_COMPACTED}"
            )
            folders.append(
                f"{folder}/{_COMPACTED}/{dataset}"
                if is_compacted
                else f"{folder}/{dataset}"
            )
            count -= _compaction_span(count) if is_compacted else 1
        return folders


def _cluster_by_network(log: DataFrame) -> DataFrame:
    """Sort each partition by ``network_id``, if present, so scans filtered by network can skip Parquet pages."""
    return (
        log.sortWithinPartitions("network_id") if "network_id" in log.columns else log
    )


def _compaction_span(position: int) -> int:
    """Return how many versions to compact at 1-based ``position``: the largest power of the base that divides it."""
    return (
        1
        if position % _FOLD_VERSIONS
        else _FOLD_VERSIONS * _compaction_span(position // _FOLD_VERSIONS)
    )
