"""A table of per-network rows, partitioned by school year, where updates rewrite only the affected partitions.

Almost all updates target the open year, while closed years make up most of the table. Each version
therefore stores only the ``year=`` partitions that changed, and reads use the latest version of each.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rollbook import storage
from rollbook.functions.paths import is_year
from rollbook.operators.exports import YEAR_KEY
from rollbook.operators.lookup import lookup
from rollbook.sinks.versions import ROWS, Version, VersionedFolder

_PARTITION = "year"
# A zero-row dataset that preserves the schema even when the table is empty.
_COLUMNS = "columns"


@dataclass(frozen=True)
class YearlyTable:
    """A versioned table with ``network_id`` and ``school_year`` columns, partitioned by year.

    Attributes:
        spread_by: Columns that vary within a network and year, used to reduce join skew.
    """

    folder: VersionedFolder
    spread_by: Sequence[str] = ("application_id",)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folder.versions())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``year=`` partitions."""
        spark = self.folder.spark
        root = self.folder.root
        versions = self.folder.versions()
        if not versions:
            raise FileNotFoundError(f"there is no table in {root}")
        latest_paths = {
            name: f"{root}/{version}/{ROWS}/{name}"
            for version in versions
            for name in storage.list_child_names(spark, f"{root}/{version}/{ROWS}")
            if name.startswith(f"{_PARTITION}=")
            and (partitions is None or name in partitions)
        }
        return spark.read.parquet(
            f"{root}/{versions[-1]}/{_COLUMNS}", *latest_paths.values()
        )

    def rows_of(self, year_keys: DataFrame) -> DataFrame:
        """Return the rows for the (network, school year) pairs in ``year_keys``, which must be materialized."""
        return self._matching(
            self.read(_collect_partitions(year_keys)), year_keys, "left_semi"
        )

    def replace(self, version: Version, year_keys: DataFrame, df: DataFrame) -> None:
        """Overwrite the (network, school year) pairs in ``year_keys`` with ``df``, writing to ``version``."""
        affected_partitions = []
        if self.exists():
            affected_partitions = _collect_partitions(year_keys)
            df = df.unionByName(
                self._matching(self.read(affected_partitions), year_keys, "left_anti")
            )
        version.write(
            df.withColumn(_PARTITION, _partition_value()), partition_by=_PARTITION
        )
        version.write(df.limit(0), _COLUMNS)
        # An emptied partition still needs a folder, or reads would fall back to its previous version.
        for name in affected_partitions:
            storage.create_marker(
                self.folder.spark, f"{version.folder}/{ROWS}/{name}/_replaced"
            )

    def _matching(self, df: DataFrame, year_keys: DataFrame, how: str) -> DataFrame:
        return lookup(
            df, year_keys.select(*YEAR_KEY), YEAR_KEY, spread_by=self.spread_by, how=how
        )


def _partition_value() -> Column:
    """Map ``school_year`` to a partition value. Invalid years share one partition to bound the partition count."""
    year = col("school_year")
    return when(is_year(year), year).otherwise("other")


def _collect_partitions(year_keys: DataFrame) -> list[str]:
    return [
        f"{_PARTITION}={value}"
        for (value,) in year_keys.select(_partition_value()).distinct().collect()
    ]
