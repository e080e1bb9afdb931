"""Resolve legacy column names in file headers to their published names."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    inline,
    max_by,
    min_by,
    struct,
    try_element_at,
)

from rollbook.functions.arrays import (
    collect_map,
    zip_with_ordinals,
    apply_renames,
    string_array_literal,
    string_map_literal,
)
from rollbook.operators.lookup import lookup
from rollbook.storage import materialize


def with_published_names(
    files: DataFrame,
    published_names: Collection[str],
    aliases: Mapping[str, str],
    rename_pairs: DataFrame,
) -> DataFrame:
    """Replace legacy names with published names in the ``names`` of materialized ``files``.

    A legacy name is not in ``published_names`` but is mapped to one by ``aliases`` or, as a fallback, by
    its network's latest request in ``rename_pairs``. It is replaced only in files that lack the
    published name. If several map to the same published name, only the first is replaced.
    """
    is_alias = array_contains(string_array_literal(published_names), col("new_name"))
    latest_renames = (
        rename_pairs.where(is_alias)
        .groupBy("network_id", col("old_name").alias("name"))
        .agg(max_by("new_name", struct("run_id", "pair_no")).alias("new_name"))
    )
    unrecognized_columns = files.select(
        "file_id",
        "network_id",
        array_except(string_array_literal(published_names), "names").alias("lacking"),
        inline(
            zip_with_ordinals(
                array_except("names", string_array_literal(published_names))
            )
        ),
    )
    renames = (
        lookup(
            unrecognized_columns,
            materialize(latest_renames),
            ["network_id", "name"],
            spread_by=["file_id"],
            how="left",
        )
        .withColumn(
            "new_name",
            coalesce(try_element_at(string_map_literal(aliases), "name"), "new_name"),
        )
        .where(array_contains("lacking", col("new_name")))
        .groupBy("file_id", "new_name")
        .agg(min_by("name", "ordinal").alias("name"))
        .groupBy("file_id")
        .agg(collect_map("name", "new_name").alias("renames"))
    )
    return (
        files.join(renames, "file_id", "left")
        .withColumn("names", apply_renames("names", "renames"))
        .drop("renames")
    )
