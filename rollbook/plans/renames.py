"""Plan how rename requests change the headers of a network's files.

A request is the set of rename pairs sharing a ``network_id`` and ``run_id``. Its pairs are applied
simultaneously, so two columns can swap names and renames do not chain.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    greatest,
    lit,
    max_by,
    when,
)

from rollbook.functions.arrays import (
    collect_map,
    has_duplicates,
    apply_renames,
    string_map_literal,
)
from rollbook.operators.files import explode_header_columns
from rollbook.operators.lookup import lookup
from rollbook.operators.rewrite import identity_projection
from rollbook.storage import materialize

REQUEST_KEY = ["network_id", "run_id"]

BROKEN = "broken"
NAME_COLLISION = "name_collision"
RENAMED = "renamed"


def deduplicate_pairs(rename_pairs: DataFrame) -> DataFrame:
    """Keep the last pair for each request and ``old_name``."""
    return rename_pairs.groupBy(*REQUEST_KEY, "old_name").agg(
        max_by("new_name", "pair_no").alias("new_name")
    )


def with_progress(files: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Add each file's processed requests: all up to ``renamed_through`` plus those in ``renamed_by`` (null if none)."""
    if progress is None:
        return files.selectExpr(
            "*",
            "bigint(NULL) AS renamed_through",
            "cast(NULL AS array<bigint>) AS renamed_by",
        )
    return files.join(progress, "file_id", "left")


def with_latest_request(
    files: DataFrame, rename_pairs: DataFrame, progress: DataFrame | None
) -> DataFrame:
    """Join each file to its network's latest rename request. ``files`` must be materialized.

    Adds ``rename_run_id`` (null if there is no request) and ``renames`` (the pairs that match the file's columns).
    For idempotency, ``renames`` is also null if the request was already applied: repeating a swap would revert it.
    """
    latest_runs = materialize(
        rename_pairs.groupBy("network_id").agg(F.max("run_id").alias("run_id"))
    )
    pairs = materialize(
        deduplicate_pairs(
            lookup(
                rename_pairs,
                latest_runs,
                REQUEST_KEY,
                spread_by=["pair_no"],
                how="left_semi",
            )
        )
    )
    columns = files.select("file_id", "network_id", explode("names").alias("old_name"))
    renames = (
        lookup(columns, pairs, ["network_id", "old_name"], spread_by=["file_id"])
        .groupBy("file_id")
        .agg(collect_map("old_name", "new_name").alias("renames"))
    )
    requests = latest_runs.withColumnRenamed("run_id", "rename_run_id")
    joined = lookup(
        files, requests, ["network_id"], spread_by=["file_id"], how="left"
    ).join(renames, "file_id", "left")
    last_applied = greatest("renamed_through", array_max("renamed_by"))
    pending_renames = when(
        last_applied.isNull() | (last_applied < col("rename_run_id")), col("renames")
    )
    return (
        with_progress(joined, progress)
        .withColumn("renames", pending_renames)
        .drop("renamed_through", "renamed_by")
    )


def with_given_pairs(
    files: DataFrame, pairs: Mapping[str, str], processed_files: DataFrame | None
) -> DataFrame:
    """Set ``renames`` to ``pairs`` for every file that is not in ``processed_files``."""
    if processed_files is None:
        return files.withColumn("renames", string_map_literal(pairs))
    flagged = files.join(
        processed_files.select("file_id", lit(True).alias("done")), "file_id", "left"
    )
    return flagged.withColumn(
        "renames", when(col("done").isNull(), string_map_literal(pairs))
    ).drop("done")


def plan_renames(files: DataFrame) -> DataFrame:
    """Apply each profiled file's ``renames`` to its header, adding ``new_names``, ``picks`` and ``outcome``."""
    outcome = (
        when(~col("sound"), BROKEN)
        .when(has_duplicates("new_names"), NAME_COLLISION)
        .otherwise(RENAMED)
    )
    planned = files.withColumns(
        {
            "new_names": apply_renames("names", "renames"),
            "picks": identity_projection("names"),
        }
    )
    return planned.withColumn("outcome", outcome)


def get_referenced_columns(
    files: DataFrame, pairs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the header columns of ``files`` that appear as an old or new name in their network's rename pairs.

    Only these columns can be renamed or cause a name collision. Most files in a network share the same
    set of them, called a *layout*, so work can be done once per layout instead of once per file.
    """
    names = materialize(
        pairs.select(
            "network_id", explode(array("old_name", "new_name")).alias("name")
        ).distinct()
    )
    columns = explode_header_columns(files, "network_id", *extra_columns)
    return lookup(
        columns, names, ["network_id", "name"], spread_by=["file_id"], how="left_semi"
    )
