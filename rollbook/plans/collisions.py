"""Detect column name collisions caused by rename requests, without joining each request to each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rollbook.operators.lookup import lookup
from rollbook.plans.renames import REQUEST_KEY, get_referenced_columns
from rollbook.storage import materialize

NAME = ["network_id", "old_name"]
PAIR_KEY = [*REQUEST_KEY, "old_name"]


def count_collisions(files: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Evaluate each request in the effective rename ``pairs`` independently against the ``names`` of ``files``.

    Both inputs must be materialized.

    Returns:
        Two DataFrames. Per network and ``old_name``: ``holders``, the number of files with that column. Per
        request and ``old_name``: ``collision_files``, the number of files where it would collide, if non-zero.
    """
    layouts = materialize(_layout_columns(files, pairs))
    file_counts = materialize(
        layouts.groupBy(*NAME).agg(F.sum("files").alias("holders"))
    )
    return file_counts, _count_group_collisions(
        materialize(_find_merge_groups(pairs, file_counts)), layouts
    )


def _layout_columns(files: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per layout and ``old_name``, with the number of ``files`` that have that layout."""
    return (
        get_referenced_columns(files, pairs)
        .groupBy("file_id", "network_id")
        .agg(sort_array(collect_list("name")).alias("layout"))
        .groupBy("network_id", "layout")
        .agg(count("*").alias("files"), F.min("file_id").alias("layout_id"))
        .select("network_id", "layout_id", "files", explode("layout").alias("old_name"))
    )


def _find_merge_groups(pairs: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Find groups of existing names that a request would map to the same new name.

    ``merger`` is a fingerprint of the group's names, so a group shared by several requests is evaluated once.
    """
    identity_pairs = pairs.select(
        *REQUEST_KEY, col("new_name").alias("old_name"), "new_name"
    ).distinct()
    all_pairs = pairs.unionByName(identity_pairs.join(pairs, PAIR_KEY, "left_anti"))
    existing = materialize(
        lookup(all_pairs, file_counts, NAME, spread_by=["run_id"], how="left_semi")
    )
    fingerprint = struct(
        count("*").alias("size"), bit_xor(xxhash64("old_name")).alias("digest")
    )
    merge_groups = (
        existing.groupBy(*REQUEST_KEY, "new_name")
        .agg(fingerprint.alias("merger"))
        .where("merger.size > 1")
    )
    return lookup(
        existing,
        materialize(merge_groups),
        [*REQUEST_KEY, "new_name"],
        spread_by=["old_name"],
    )


def _count_group_collisions(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per request and ``old_name``, count the files that contain both it and another name in its merge group."""
    member_key = [*NAME, "merger"]
    collisions = (
        lookup(
            layouts,
            members.select(*member_key).distinct(),
            NAME,
            spread_by=["layout_id"],
        )
        .groupBy("network_id", "merger", "layout_id", "files")
        .agg(collect_list("old_name").alias("present"))
        .where(size("present") > 1)
        .withColumn("old_name", explode("present"))
        .groupBy(*member_key)
        .agg(F.sum("files").alias("collision_files"))
    )
    return lookup(
        members, materialize(collisions), member_key, spread_by=["run_id"]
    ).select(*PAIR_KEY, "collision_files")
