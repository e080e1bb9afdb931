"""Rewrite the records of many files with different schemas in one pass.

Adding, dropping, reordering and renaming columns are all expressed as a new header and a per-file
projection (``picks``) that maps each output column to a source field. Projections are stored as
data, so one query plan handles any number of schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from rollbook.contract import NullTokens
from rollbook.functions import csv_text
from rollbook.functions.arrays import bind, find_ordinals
from rollbook.operators.files import FileSet
from rollbook.storage import materialize

# A projection entry is a 1-based source ordinal, null for an empty field, or this sentinel for the stamp.
_STAMP_INDEX = 0


def projection_by_name(
    source_names: Column | str, target_names: str, stamped: str | None = None
) -> Column:
    """Return the projection from the header ``source_names`` to the header ``target_names``.

    Columns missing from the source are empty. The column named by ``stamped`` is set to the file's
    ``stamp``, overriding any source value.
    """
    ordinals = find_ordinals(source_names, target_names)
    if stamped is None:
        return ordinals
    return zip_with(
        target_names,
        ordinals,
        lambda name, idx: when(name == stamped, _STAMP_INDEX).otherwise(idx),
    )


def identity_projection(names: Column | str) -> Column:
    """Return the projection that keeps every column of the header ``names`` in its original position."""
    return sequence(lit(1), size(names))


def rewrite_rows(
    source: FileSet, specs_df: DataFrame, null_tokens: NullTokens
) -> DataFrame:
    """Return the data records of the files in ``specs_df``, projected and serialized as CSV.

    Missing values become empty and every other value keeps its exact text. Most rewrites leave all
    source columns in place and at most append new ones, so they skip splitting records into fields.

    Args:
        specs_df: Per-file rewrite specs with ``file_id``, the header ``width``, ``picks``, ``stamp``,
            and any passthrough columns.
    """
    record = col("record_text")
    width = col("width")
    stamp = col("stamp")
    is_append_only = F.slice("picks", 1, width).eqNullSafe(sequence(lit(1), width))
    appended = transform(
        F.slice("picks", width + 1, size("picks")),
        lambda idx: when(idx == _STAMP_INDEX, stamp),
    )
    prepared_df = specs_df.withColumns(
        {
            "ending": when(
                is_append_only, array_join(array_prepend(appended, ""), ",", "")
            ),
            "picks": when(~is_append_only, col("picks")),
        }
    )

    extended_record = concat(
        csv_text.tidy_record(record, null_tokens.spellings, width), "ending"
    )
    projected_record = bind(
        concat(array(stamp), csv_text.tidy_fields(record, null_tokens.spellings)),
        lambda fields: array_join(
            transform("picks", lambda idx: get(fields, idx)), ",", ""
        ),
    )
    text = when(col("picks").isNull(), extended_record).otherwise(projected_record)
    return (
        source.rows(materialize(prepared_df))
        .withColumn("record_text", text)
        .drop("width", "picks", "stamp", "ending")
    )


def build_header_records(files_df: DataFrame) -> DataFrame:
    """Build each file's header (record 0) by serializing its ``new_names`` as CSV."""
    return files_df.select(
        "file_id",
        lit(0).cast("bigint").alias("record_no"),
        csv_text.to_csv_record("new_names").alias("record_text"),
    )


def rewrite_files(
    source: FileSet, files_df: DataFrame, null_tokens: NullTokens
) -> DataFrame:
    """Return all records of the profiled files in ``files_df``, rewritten using their ``new_names`` and ``picks``.

    In a single-column file, an empty value would produce a blank line, which readers skip. Such
    records are quoted to preserve the row.
    """
    specs_df = files_df.select("file_id", "width", "picks", lit("").alias("stamp"))
    records_df = build_header_records(files_df).unionByName(
        rewrite_rows(source, specs_df, null_tokens)
    )
    return records_df.withColumn(
        "record_text", csv_text.quote_if_blank(col("record_text"))
    )
