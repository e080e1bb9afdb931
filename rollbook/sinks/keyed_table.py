"""A keyed, merge-on-read table in which each version stores only the changed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from rollbook.operators.lookup import prune_by_ids
from rollbook.sinks.versions import ROWS, VersionedFolder
from rollbook.storage import materialize

_VERSION = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table that resolves each ``key`` to its latest row. Rows must have a ``network_id``."""

    folder: VersionedFolder
    key: Sequence[str]

    def read(self, concerning: DataFrame | None = None) -> DataFrame | None:
        """Read the table, possibly pruned to the networks in ``concerning``; return ``None`` before the first commit."""
        changelog = self.folder.history()
        if changelog is None:
            return None
        if concerning is not None:
            changelog = prune_by_ids(
                changelog, concerning.select("network_id").distinct(), "network_id"
            )
        value_columns = changelog.drop(*self.key, _VERSION).columns
        return (
            changelog.groupBy(*self.key)
            .agg(max_by(struct(*value_columns), _VERSION).alias("row"))
            .select(*self.key, "row.*")
        )

    def upsert(
        self,
        updates: DataFrame,
        *,
        append: Mapping[str, DataFrame] | None = None,
        keep: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Commit ``updates`` with any other datasets; skip if the table exists and there is nothing to upsert or append.

        Args:
            append: Rows to append to the folder's ``history``, by dataset name.
            keep: Snapshots to store as the folder's ``latest``, by dataset name.
        """
        logs = {ROWS: updates, **(append or {})}
        if self.folder.versions():
            logs = {name: materialize(df) for name, df in logs.items()}
            if all(df.isEmpty() for df in logs.values()):
                return
        with self.folder.new_version(logs=list(logs)) as version:
            for name, df in {**logs, **(keep or {})}.items():
                version.write(
                    df.withColumn(_VERSION, lit(version.name)) if name == ROWS else df,
                    name,
                )
