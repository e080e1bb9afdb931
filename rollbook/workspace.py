"""Access to a job's input tables and output directories."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from rollbook import storage
from rollbook.contract import Contract, NullTokens
from rollbook.functions import paths
from rollbook.operators.files import FileSet
from rollbook.settings import ARCHIVE_FOLDER, Settings
from rollbook.sinks.store import Store
from rollbook.sinks.versions import VersionedFolder
from rollbook.sources.tables import read_table

logger = logging.getLogger(__name__)

ROTATION = "landing_rotation"
MOVES = "moves"
HELD_BACK = "held_back"


class Workspace:
    """Provides access to the input tables in ``data_dir`` and the outputs in ``out_dir``.

    Jobs with the same ``out_dir`` share state: they see previously published and archived
    files, and resume from where an interrupted run stopped. Without an ``out_dir``, a job starts
    from the input tables alone and writes to a new directory under ``spark.checkpoint.dir``. If
    ``network_id`` is set, only that network's files and runs are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        network_id: int | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.network_id = network_id
        self.settings = Settings.of(spark)
        self._given_out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        """The root directory for all outputs."""
        if self._given_out_dir is None:
            return storage.new_scratch_path(self.spark)
        return str(self._given_out_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return self.scoped(read_table(self.spark, self.data_dir, name))

    def scoped(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this workspace's ``network_id``, if one is set and the column exists."""
        if self.network_id is None or "network_id" not in df.columns:
            return df
        return df.where(col("network_id") == self.network_id)

    @cached_property
    def contract(self) -> Contract:
        """The expected report columns."""
        return Contract.from_table(self.table("column_map"))

    @cached_property
    def tokens(self) -> NullTokens:
        """The strings that are treated as null."""
        return NullTokens.from_table(self.table("null_tokens"))

    def landing(self) -> FileSet:
        """Return all files in the landing directories, with ``drop_id`` renamed to ``file_id``."""
        records = self.table("landing_records").withColumnRenamed("drop_id", "file_id")
        return self._scoped_files(
            FileSet(self.landing_listing(), records, records.rdd.getNumPartitions())
        )

    def landing_listing(self) -> DataFrame:
        """Return the listing of :meth:`landing`. ``folder`` reflects past rotations and is null for expired files."""
        files = self.table("landing_files")
        moves = self.output(ROTATION).history(MOVES) if self._given_out_dir else None
        if moves is not None:
            expired_flags = moves.groupBy("drop_id").agg(
                bool_or(col("new_folder").isNull()).alias("expired")
            )
            current_folder = when(col("expired").isNull(), col("folder")).when(
                ~col("expired"), ARCHIVE_FOLDER
            )
            files = (
                files.join(expired_flags, "drop_id", "left")
                .withColumn("folder", current_folder)
                .drop("expired")
            )
        return files.withColumnRenamed("drop_id", "file_id")

    def drops(self) -> FileSet:
        """Return the delivered reports from all landing directories."""
        return self.landing().where(paths.is_report_drop(self.settings))

    def drop_listing(self) -> DataFrame:
        """Return the listing of :meth:`drops`, for jobs that do not need file contents."""
        return self.landing_listing().where(paths.is_report_drop(self.settings))

    def imported(self) -> FileSet:
        """Return the yearly files as originally imported, before any job ran."""
        records = self.table("stored_records")
        return FileSet(
            self.table("stored_files"), records, records.rdd.getNumPartitions()
        )

    def republished(self) -> FileSet:
        """Return the yearly files that another tool has republished since the import."""
        records = self.table("republished_records")
        return FileSet(
            self.table("republished_files"), records, records.rdd.getNumPartitions()
        )

    def stored(self) -> FileSet:
        """Return the current version of the yearly files."""
        return self._scoped_files(self.store.over(self.imported()))

    def history(self) -> FileSet:
        """Return the current version of the history files."""
        return self.stored().where(paths.is_history_file(self.settings))

    @cached_property
    def store(self) -> Store:
        """The store of files that jobs have published."""
        return Store(self.output("store"), self.catalog)

    @property
    def catalog(self) -> str:
        """The catalog directory, which gives each network a stable path."""
        return f"{self.out_dir}/catalog"

    def held_back(self) -> DataFrame:
        """Return the reports quarantined by the latest ``detect_abnormal_drops`` run. Raises if it has never run."""
        quarantined = self.output(HELD_BACK).latest()
        if quarantined is None:
            raise FileNotFoundError(
                f"run detect_abnormal_drops on {self.out_dir} before asking to hold reports back"
            )
        return quarantined

    def output(self, name: str) -> VersionedFolder:
        """Return the versioned output directory with the given name."""
        return VersionedFolder(self.spark, f"{self.out_dir}/{name}")

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Write a job's report to ``reports/<name>``. Reports contain names and counts, never cell values."""
        folder = self.output(f"reports/{name}")
        committed_df = folder.commit(findings)
        logger.info("wrote the report %s", folder.root)
        return committed_df

    def _scoped_files(self, files: FileSet) -> FileSet:
        return (
            files if self.network_id is None else files.only(self.scoped(files.listing))
        )
