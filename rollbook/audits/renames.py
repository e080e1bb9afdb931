"""Dry run of the requested column renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rollbook.operators.lookup import lookup
from rollbook.plans.collisions import NAME, PAIR_KEY, count_collisions
from rollbook.plans.renames import deduplicate_pairs
from rollbook.storage import materialize
from rollbook.workspace import Workspace


def rename_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each rename pair, count the history files where the column is absent, would collide or would be renamed.

    Each request is evaluated independently against the stored headers. To avoid joining requests to files,
    absences are derived from per-name counts, and only new names with two possible sources can collide.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    pairs = materialize(deduplicate_pairs(workspace.table("rename_pairs")))
    files = materialize(
        workspace.history().valid_headers().select("file_id", "network_id", "names")
    )
    file_counts_by_name, collisions = count_collisions(files, pairs)
    file_counts_by_network = files.groupBy("network_id").agg(count("*").alias("total"))
    return (
        lookup(
            pairs,
            file_counts_by_network,
            ["network_id"],
            spread_by=["run_id", "old_name"],
            how="left",
        )
        .transform(lookup, file_counts_by_name, NAME, spread_by=["run_id"], how="left")
        .join(collisions, PAIR_KEY, "left")
        .fillna(0, ["total", "holders", "collision_files"])
        .select(
            *PAIR_KEY,
            "new_name",
            (col("total") - col("holders")).alias("absent_files"),
            "collision_files",
            (col("holders") - col("collision_files")).alias("renamed_files"),
        )
    )
