"""Store for the published yearly files, with atomic upserts of individual files.

Each commit is one version of a :class:`~rollbook.sinks.versions.VersionedFolder`::

    <version>/csv/<network_id>/<object_path>/part-....csv   CSV output for the warehouse
    <version>/records/                                      the same records, for downstream jobs
    <version>/entries/                                      one log entry per file written

An entry is active until a later entry with the same path or ``file_id`` supersedes it, and it shadows
any imported file with that path or id. Updates are therefore atomic: readers see the old files until
the version is committed, and publishing a file under a new path removes the old path in the same commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    expr,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook import storage
from rollbook.functions.paths import sanitize_path
from rollbook.functions.times import to_utc_ntz
from rollbook.operators.files import FileSet, is_header
from rollbook.operators.lookup import lookup, prune_by_ids
from rollbook.settings import Settings
from rollbook.sinks.catalog import write_manifests
from rollbook.sinks.csv_parts import write_csv_parts
from rollbook.sinks.versions import VersionedFolder

PATH_KEY = ["network_id", "object_path"]
# The ``origin`` value of files written by :meth:`Store.adopt`.
IMPORTED = "import"
_CSV = "csv"
_ENTRIES = "entries"
_RECORDS = "records"

# Optional per-file metadata columns that a job can set for later runs, with their SQL defaults.
_METADATA_DEFAULTS = {
    "drop_id": "bigint(NULL)",
    "drop_modified_at": "cast(NULL AS timestamp_ntz)",
    "rename_run_id": "bigint(NULL)",
    "replayed_through": "bigint(NULL)",
    "sound": "true",
}


@dataclass(frozen=True)
class Store:
    """Versioned store of published files.

    Attributes:
        catalog: Path of the :mod:`~rollbook.sinks.catalog` folder, which is kept up to date if it exists.
    """

    folder: VersionedFolder
    catalog: str | None = None

    def entries(self, concerning: DataFrame | None = None) -> DataFrame | None:
        """Return one row per active file, including its ``csv_folder``, or ``None`` if nothing has been published.

        Networks that are not in ``concerning`` may be pruned from the log scan. This is safe because
        files never move between networks.
        """
        log = self.folder.history(_ENTRIES)
        if log is None:
            return None
        if concerning is not None:
            log = prune_by_ids(
                log, concerning.select("network_id").distinct(), "network_id"
            )
        latest_version = greatest(
            *(
                F.max("version").over(Window.partitionBy(*key))
                for key in (PATH_KEY, ["file_id"])
            )
        )
        return (
            log.withColumn("_newest", latest_version)
            .where(col("version") == col("_newest"))
            .drop("_newest")
        )

    def rename_progress(self) -> DataFrame | None:
        """Return the renames applied per ``file_id``: all up to ``renamed_through``, plus those in ``renamed_by``."""
        log = self.folder.history(_ENTRIES)
        if log is None:
            return None
        rename_run_ids = sort_array(collect_set("rename_run_id")).alias("renamed_by")
        return log.groupBy("file_id").agg(
            F.max("replayed_through").alias("renamed_through"), rename_run_ids
        )

    def read(self, entries: DataFrame) -> FileSet:
        """Read the files for a subset of :meth:`entries`, scanning only the versions that contain them."""
        entries = storage.materialize(entries)
        records = self.folder.read(
            _RECORDS, _collect_versions(entries) or self.folder.versions()[-1:]
        )
        join_keys = ["file_id", "version"]
        active_records = lookup(
            records,
            entries.select(*join_keys),
            join_keys,
            spread_by=["record_no"],
            how="left_semi",
        )
        return FileSet(entries, active_records.drop("version"))

    def over(self, imported: FileSet) -> FileSet:
        """Return the current snapshot: the published files plus the imported files that have not been replaced."""
        log = self.folder.history(_ENTRIES)
        if log is None:
            return imported
        published = self.read(self.entries())
        listing = _filter_unreplaced(imported.listing, log)
        records = lookup(
            imported.records,
            log.select("file_id"),
            ["file_id"],
            spread_by=["record_no"],
            how="left_anti",
        )
        return FileSet(
            listing.unionByName(published.listing.select(*listing.columns)),
            records.unionByName(published.records),
        )

    def publish(
        self,
        files: DataFrame,
        render: Callable[[DataFrame], DataFrame],
        *,
        read_back: bool = True,
    ) -> FileSet | None:
        """Upsert files and return their published state.

        A file is skipped if its path already holds one with the same ``origin``, so reruns are
        idempotent and a restart writes only the remaining files. If the number of rows written for any
        file differs from its ``row_count``, the job fails and that version is not committed.

        Args:
            files: ``file_id``, ``network_id``, ``object_path``, ``row_count``, and ``origin``, a string
                that identifies the file's inputs. Derive it from a materialized table.
            render: Takes a subset of ``files`` and returns all their records, including headers.
            read_back: If false, return ``None``, which saves a scan of the store's log.
        """
        num_batches = Settings.of(files.sparkSession).commit_waves
        idempotency_key = [*PATH_KEY, "origin"]
        active_entries = self.entries(files)
        if active_entries is None and num_batches == 1:
            written = self._commit(files, render)
            return written if read_back else None
        pending = (
            files
            if active_entries is None
            else storage.materialize(
                files.join(active_entries, idempotency_key, "left_anti")
            )
        )
        for batch_index in range(num_batches):
            batch = pending.where(
                pmod(xxhash64(*PATH_KEY), lit(num_batches)) == batch_index
            )
            if not batch.isEmpty() or not self.folder.versions():
                self._commit(batch, render)
        self._update_catalog(files)
        return (
            self.read(self.entries(files).join(files, idempotency_key, "left_semi"))
            if read_back
            else None
        )

    def adopt(self, imported: FileSet) -> None:
        """Publish verbatim copies of the imported files that have not been replaced or moved."""
        log = self.folder.history(_ENTRIES)
        unreplaced = (
            imported
            if log is None
            else imported.listed(_filter_unreplaced(imported.listing, log))
        )
        files = _prepare_verbatim_copies(unreplaced, lit(IMPORTED))
        if log is None or not files.isEmpty():
            self._commit(files, imported.records_of)
        self._update_catalog(imported.listing)

    def take_over(self, external: FileSet, copy_id: Column | None = None) -> None:
        """Publish verbatim copies of external files that have their own ids, skipping those already copied.

        Args:
            copy_id: The :func:`new_file_id` expression to use for the copies, so the caller can look them up later.
        """
        copy_id = new_file_id() if copy_id is None else copy_id
        files = _prepare_verbatim_copies(external, copy_origin())
        log = self.folder.history(_ENTRIES)
        new_files = (
            files
            if log is None
            else files.join(log, [*PATH_KEY, "origin"], "left_anti")
        )
        pending = storage.materialize(
            new_files.withColumns({"source_id": col("file_id"), "file_id": copy_id})
        )

        def render(copies: DataFrame) -> DataFrame:
            records = external.records.withColumnRenamed("file_id", "source_id")
            id_mapping = copies.select("source_id", "file_id")
            return lookup(
                records, id_mapping, ["source_id"], spread_by=["record_no"]
            ).select(*external.records.columns)

        if not pending.isEmpty():
            self._commit(pending, render)
        self._update_catalog(files)

    def unused_folders(self) -> list[str]:
        """List version folders with no active files. Their ``csv`` and ``records`` are safe to delete."""
        entries = self.entries()
        used = [] if entries is None else _collect_versions(entries)
        names = storage.list_child_names(self.folder.spark, self.folder.root)
        return [
            f"{self.folder.root}/{name}"
            for name in names
            if name not in used and not name.startswith("_")
        ]

    def _update_catalog(self, files: DataFrame) -> None:
        """Refresh the manifests. Called even if nothing was written, to recover from a crash right after a commit."""
        if self.catalog and storage.exists(self.folder.spark, self.catalog):
            entries = self.entries(files).join(files, "network_id", "left_semi")
            write_manifests(storage.materialize(entries), self.catalog)

    def _commit(
        self, files: DataFrame, render: Callable[[DataFrame], DataFrame]
    ) -> FileSet:
        metadata_cols = [
            name if name in files.columns else expr(default).alias(name)
            for name, default in _METADATA_DEFAULTS.items()
        ]
        location = concat_ws(
            "/", col("network_id").cast("string"), sanitize_path("object_path")
        )
        listing = files.select(
            "file_id",
            *PATH_KEY,
            "origin",
            "row_count",
            *metadata_cols,
            location.alias("location"),
        )
        with self.folder.new_version(logs=[_ENTRIES]) as version:
            records = version.write(
                render(files).withColumn("version", lit(version.name)), _RECORDS
            ).drop("version")
            csv_root = f"{version.folder}/{_CSV}"
            entries = write_csv_parts(listing, records, csv_root).withColumns(
                {
                    "row_count": _checked_row_count(),
                    "version": lit(version.name),
                    "csv_folder": concat(lit(f"{csv_root}/"), "location"),
                    "updated_at": to_utc_ntz(current_timestamp()),
                }
            )
            return FileSet(
                version.write(entries.drop("location", "line_count"), _ENTRIES), records
            )


def new_file_id() -> Column:
    """Generate a unique id for a new file at ``network_id`` and ``object_path``."""
    return xxhash64(lit(uuid.uuid4().hex), *PATH_KEY)


def copy_origin() -> Column:
    """Return the ``origin`` that :meth:`Store.take_over` assigns to its copy of the file with ``file_id``."""
    return format_string("copy of file %d", "file_id")


def as_rows(files: FileSet, *columns: str) -> DataFrame:
    """Return every record in ``files`` with the given listing columns, ``is_header`` and ``record_text``."""
    rows = files.records
    listing_cols = [name for name in columns if name != "file_id"]
    if listing_cols:
        rows = lookup(
            rows,
            files.listing.select("file_id", *listing_cols),
            ["file_id"],
            spread_by=["record_no"],
        )
    return rows.select(*columns, is_header().alias("is_header"), "record_text")


def _prepare_verbatim_copies(files: FileSet, origin: Column) -> DataFrame:
    """Build the metadata needed to commit verbatim copies of ``files``, including blank records.

    Records are scanned only if the listing lacks ``sound`` or ``record_count``.
    """
    listing = files.listing
    if "sound" not in listing.columns:
        listing = files.listed(storage.materialize(listing)).profile(
            names=False, count_records=True
        )
    if "record_count" not in listing.columns:
        counts = files.records.groupBy("file_id").agg(
            count_if(~is_header()).alias("record_count")
        )
        listing = listing.join(counts, "file_id", "left")
    row_count = zeroifnull("record_count").alias("row_count")
    return storage.materialize(
        listing.select("file_id", *PATH_KEY, "sound", origin.alias("origin"), row_count)
    )


def _filter_unreplaced(imported: DataFrame, log: DataFrame) -> DataFrame:
    return imported.join(log, "file_id", "left_anti").join(log, PATH_KEY, "left_anti")


def _collect_versions(entries: DataFrame) -> list[str]:
    return sorted(row.version for row in entries.select("version").distinct().collect())


def _checked_row_count() -> Column:
    message = format_string(
        "row count check failed for %s of network %d: expected %d, wrote %d",
        "object_path",
        "network_id",
        "row_count",
        "line_count",
    )
    return when(col("line_count") == col("row_count"), col("row_count")).otherwise(
        raise_error(message)
    )
