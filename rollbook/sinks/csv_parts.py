"""Write records as CSV files, split into parts by record rank so that no single task writes a whole large file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    format_string,
    lit,
    sequence,
    when,
    zeroifnull,
)

from rollbook.operators.files import is_header
from rollbook.operators.lookup import lookup
from rollbook.operators.ordered import with_rank
from rollbook.settings import Settings
from rollbook.sinks.text_files import write_text_files
from rollbook.storage import materialize


def write_csv_parts(
    files: DataFrame, records: DataFrame, folder: str, *, verbatim: bool = False
) -> DataFrame:
    """Lazily write ``files`` as CSV; the write runs when the result is evaluated.

    Each file is written as a folder of parts. Every part starts with the header so it can be read independently.

    Args:
        files: ``file_id``, ``row_count`` (excluding the header) and ``location`` (relative to ``folder``),
            plus ``modified_at`` if ``verbatim`` is set. Must be derived from a materialized table.
        records: The records of exactly those files. Record text is read once unless a file is split.
        verbatim: Write single-part files directly to ``location``. For multi-part files, concatenating
            the parts in name order reproduces the file byte for byte.

    Returns:
        ``files`` with the columns returned by :func:`~rollbook.sinks.text_files.write_text_files`.
    """
    rows_per_part = Settings.of(files.sparkSession).task_rows
    large_files = files.where(col("row_count") >= rows_per_part).select("file_id")
    if large_files.isEmpty():
        parts = files.withColumn("last_part", lit(0))
        lines = records.withColumn("part", lit(0))
    else:
        boundaries = materialize(
            _compute_part_boundaries(records, large_files, rows_per_part)
        )
        last_part = zeroifnull(array_size("cuts"))
        part_no = zeroifnull(
            array_size(F.filter("cuts", lambda boundary: boundary <= col("record_no")))
        )
        target_parts = sequence(
            part_no, when(is_header() & lit(not verbatim), last_part).otherwise(part_no)
        )
        parts = files.join(boundaries, "file_id", "left").withColumn(
            "last_part", last_part
        )
        with_boundaries = lookup(
            records, boundaries, ["file_id"], spread_by=["record_no"], how="left"
        )
        lines = with_boundaries.withColumn("part", explode(target_parts))

    is_single_file = lit(verbatim) & (col("last_part") == 0)
    path = when(is_single_file, col("location")).otherwise(part_path())
    parts = parts.withColumn("part", explode(sequence(lit(0), "last_part"))).withColumn(
        "path", path
    )
    lines = lines.withColumnsRenamed({"record_no": "position", "record_text": "text"})
    return files.join(write_text_files(parts, lines, folder), "file_id", "left")


def part_path() -> Column:
    """Build a part file's path from the ``location``, ``part`` and ``file_id`` columns."""
    return format_string("%s/part-%010d-file%d.csv", "location", "part", "file_id")


def _compute_part_boundaries(
    records: DataFrame, files: DataFrame, rows_per_part: int
) -> DataFrame:
    """Return, for each file, the starting record number of every part after the first."""
    record_numbers = lookup(
        records.select("file_id", "record_no"),
        files,
        ["file_id"],
        spread_by=["record_no"],
    )
    part_starts = with_rank(record_numbers, ["file_id"], ["record_no"], "rank").where(
        f"rank > 1 AND (rank - 1) % {rows_per_part} = 0"
    )
    return part_starts.groupBy("file_id").agg(collect_list("record_no").alias("cuts"))
