"""Intermediate tables that survive executor loss and are cleaned up when an operator finishes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import configured
from rollbook.storage import TemporaryFolder, materialize

_WRITE_CONF = {
    # Split skewed partitions in every shuffle join, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A table's shuffle files are no longer needed once it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class ScratchSpace(TemporaryFolder):
    """Context manager for an operator's intermediate tables. Only :meth:`result` output is readable after exit."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        self._numbers = count()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary Parquet table in shared storage."""
        path = f"{self.location}/{next(self._numbers)}"
        with configured(self.spark, _WRITE_CONF):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a checkpoint that is retained as long as it is referenced."""
        with configured(self.spark, _WRITE_CONF):
            return materialize(df.select("*"))
