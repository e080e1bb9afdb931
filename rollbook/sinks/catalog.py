"""Maintain a stable catalog path per network, from which a warehouse discovers all its yearly files::

    catalog/<network_id>/manifest.jsonl     one line per CSV part of the live yearly files
    catalog/<network_id>/schema.json        their schema

Published files are immutable, and a manifest is replaced atomically after they are committed.
Readers therefore see every year exactly once, even if a job is interrupted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollbook.functions import paths
from rollbook.settings import Settings
from rollbook.sinks.csv_parts import part_path
from rollbook.sinks.text_files import write_text_files

MANIFEST = "manifest.jsonl"
MANIFEST_SCHEMA = (
    "network_id bigint, object_path string, path string, size_bytes bigint"
)


def with_exclusion_reason(entries: DataFrame) -> DataFrame:
    """Add the ``reason`` each store entry is excluded from the catalog, or null if it is included."""
    settings = Settings.of(entries.sparkSession)
    is_current = paths.is_current_file(settings)
    with_year = entries.withColumn("path_year", paths.path_year())
    open_years = with_year.where(is_current & col("sound")).select(
        "network_id", "path_year", lit(True).alias("open")
    )
    reason = (
        when(~paths.is_yearly_file(settings), "not_yearly")
        .when(~col("sound"), "broken")
        .when(col("open") & ~is_current, "year_is_current")
    )
    return (
        with_year.join(open_years, ["network_id", "path_year"], "left")
        .withColumn("reason", reason)
        .drop("open")
    )


def explode_parts(entries: DataFrame) -> DataFrame:
    """Explode store entries into one row per CSV part, with that part's ``part``, ``path`` and ``size_bytes``."""
    parts = entries.drop("size_bytes").select(
        "*", posexplode("part_sizes").alias("part", "size_bytes")
    )
    return (
        parts.withColumn("location", col("csv_folder"))
        .withColumn("path", part_path())
        .drop("location")
    )


def location_in_store() -> Column:
    """Extract a part's ``path`` from its version folder onward, regardless of how the store root was specified."""
    return regexp_extract("path", r"(?s)/([0-9]{8}-[0-9a-f]{12}/csv/.*)", 1).alias(
        "location"
    )


def write_manifests(entries: DataFrame, folder: str) -> None:
    """Overwrite the manifest of each network in ``entries``, which must be materialized and hold all its live entries."""
    part_key = col("network_id").alias("file_id"), lit(0).alias("part")
    manifests = entries.select(
        *part_key, format_string(f"%d/{MANIFEST}", "network_id").alias("path")
    ).distinct()
    json_line = to_json(
        struct("network_id", "object_path", "path", "size_bytes")
    ).alias("text")
    parts = explode_parts(with_exclusion_reason(entries).where(col("reason").isNull()))
    lines = parts.select(*part_key, xxhash64("path").alias("position"), json_line)
    write_text_files(manifests, lines, folder).write.format("noop").mode(
        "append"
    ).save()
