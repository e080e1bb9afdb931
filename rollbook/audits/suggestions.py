"""Detect likely column renames by comparing the values of historical and current columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
)

from rollbook.contract import NullTokens
from rollbook.functions import csv_text, paths
from rollbook.functions.arrays import find_ordinals, select_by_ordinals
from rollbook.operators.files import FileSet
from rollbook.operators.lookup import lookup
from rollbook.plans.alignment import get_current_files, with_targets
from rollbook.settings import DEFAULT_YEAR
from rollbook.storage import materialize
from rollbook.workspace import Workspace

# Columns below this cardinality, such as yes/no flags, cannot be distinguished by their values.
_MIN_DISTINCT_VALUES = 3


def suggest_column_renames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: str = DEFAULT_YEAR,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Suggest current column names for the history columns that schema alignment would drop.

    Each candidate pairs a column found only in a history file with one found only in the current file.
    ``similarity`` is the exact Jaccard index of their distinct values. Candidates are generated by
    joining on value, so columns with no overlap are never compared.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stored = workspace.stored()
    null_tokens = workspace.tokens
    profiles = materialize(stored.profile())
    current = materialize(
        get_current_files(profiles, workspace.settings, year).where("sound")
    )
    drifted = _find_drifted_files(
        profiles.where(col("sound") & paths.is_history_file(workspace.settings)),
        current,
    )

    added_columns = drifted.select(
        "file_id", "network_id", explode("gained").alias("new_name")
    )
    added_by_network = added_columns.groupBy("network_id").agg(
        collect_set("new_name").alias("gained")
    )
    old_values = _get_distinct_values(
        stored, drifted, "lost", null_tokens
    ).withColumnRenamed("name", "old_name")
    new_values = _get_distinct_values(
        stored,
        materialize(current.join(added_by_network, "network_id")),
        "gained",
        null_tokens,
    )
    return (
        _compute_jaccard_similarities(
            old_values, new_values.withColumnRenamed("name", "new_name").drop("file_id")
        )
        .where(col("similarity") >= min_similarity)
        .join(added_columns, ["file_id", "new_name"], "left_semi")
        .select("file_id", "old_name", "new_name", "similarity")
    )


def _find_drifted_files(history: DataFrame, current: DataFrame) -> DataFrame:
    """Return the history files where alignment would both drop (``lost``) and add (``gained``) columns."""
    schema_diffs = with_targets(
        history, current.select("network_id", col("names").alias("target"))
    ).select(
        "file_id",
        "network_id",
        "names",
        array_except("names", "target").alias("lost"),
        array_except("target", "names").alias("gained"),
    )
    return materialize(schema_diffs).where("size(lost) > 0 AND size(gained) > 0")


def _get_distinct_values(
    stored: FileSet, files: DataFrame, names_column: str, null_tokens: NullTokens
) -> DataFrame:
    """Return distinct ``(network_id, file_id, name, value)`` rows for the columns listed in ``names_column``."""
    file_ordinals = files.select(
        "file_id",
        "network_id",
        names_column,
        find_ordinals("names", names_column).alias("ordinals"),
    )
    values = select_by_ordinals(csv_text.fields(col("record_text")), "ordinals")
    cells = arrays_zip(col(names_column).alias("name"), values.alias("value"))
    exploded_cells = stored.rows(file_ordinals).select(
        "network_id", "file_id", inline(cells)
    )
    return materialize(
        exploded_cells.where(null_tokens.is_filled(col("value"))).distinct()
    )


def _compute_jaccard_similarities(
    old_values: DataFrame, new_values: DataFrame
) -> DataFrame:
    """Compute the Jaccard index for each pair of old and new columns that share a value.

    ``new_values`` covers one file per network, so join fan-out is bounded by that file's column count.
    """

    def get_eligible_cardinalities(
        values: DataFrame, key: list[str], alias: str
    ) -> DataFrame:
        return (
            values.groupBy(*key)
            .agg(count("*").alias(alias))
            .where(col(alias) >= _MIN_DISTINCT_VALUES)
        )

    old_key = ["file_id", "old_name"]
    new_key = ["network_id", "new_name"]
    overlaps = (
        lookup(old_values, new_values, ["network_id", "value"], spread_by=["file_id"])
        .groupBy(*old_key, *new_key)
        .agg(count("*").alias("shared"))
        .join(get_eligible_cardinalities(old_values, old_key, "old_size"), old_key)
        .transform(
            lookup,
            get_eligible_cardinalities(new_values, new_key, "new_size"),
            new_key,
            spread_by=["file_id"],
        )
    )
    return overlaps.withColumn(
        "similarity", expr("shared / (old_size + new_size - shared)")
    )
