"""Skew-safe joins from a large table to a lookup table of files, exports or networks.

The lookup table grows with the data and a single key may account for a third of the rows, so neither
an unconditional broadcast nor a plain shuffle join is safe. The table is measured first. If it is small
it is broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted.

The lookup table is read more than once, so pass one that is materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rollbook.functions.arrays import identifier
from rollbook.settings import Settings
from rollbook.storage import materialize

_ROW_OVERHEAD_BYTES = 48
_MAX_FILTER_IDS = 1_000
_FIXED_FIELD_BYTES = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``.

    Args:
        spread_by: Columns of ``rows`` that vary within a join key, hashed to compute the salt.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return _salted_join(rows, table, list(keys), spread_by, how)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, *, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match ``keys`` and those that do not."""
    return (
        lookup(rows, keys, keys.columns, spread_by=spread_by, how="left_semi"),
        lookup(rows, keys, keys.columns, spread_by=spread_by, how="left_anti"),
    )


def prune_by_ids(rows: DataFrame, selected: DataFrame, id_column: str) -> DataFrame:
    """Drop the rows whose integer id is not in ``selected``, if that can be done without a shuffle.

    A short id list is pushed down as a filter, letting the scan skip other row groups. This is only an
    optimization: downstream code must produce the same result whether or not rows were dropped.
    """
    ids = selected.select(id_column)
    first_ids = [
        str(int(id_value))
        for (id_value,) in ids.orderBy(id_column).take(_MAX_FILTER_IDS + 1)
    ]
    if len(first_ids) <= _MAX_FILTER_IDS:
        return rows.where(f"{id_column} IN ({', '.join(first_ids) or 'NULL'})")
    if fits_broadcast(ids):
        return rows.join(broadcast(ids), id_column, "left_semi")
    return rows


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated uncompressed size is within ``broadcast_bytes``.

    Spark's own estimates use compressed sizes, and repeated headers compress to almost nothing.
    Only variable-length columns are read.
    """
    row_bytes = lit(_ROW_OVERHEAD_BYTES + _FIXED_FIELD_BYTES * len(table.columns))
    for field in table.schema:
        value = col(identifier(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(value))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += zeroifnull(octet_length(to_json(value)))
    (total_bytes,) = table.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= Settings.of(table.sparkSession).broadcast_bytes


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    task_rows = Settings.of(rows.sparkSession).task_rows
    hot_keys = materialize(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / task_rows).alias("_salts"))
        .where("_salts > 1")
    )
    # With too many hot keys to broadcast, use a shuffle join; adaptive execution splits its skewed partitions.
    salted_keys = (
        broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys.hint("merge")
    )
    salt_count = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salted_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
        )

    # Rows with a null key match nothing but would all go to one task, so their salt is unrestricted.
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    row_hash = xxhash64(*spread_by)
    salted_rows = add_salt(
        rows, when(has_null_key, row_hash).otherwise(pmod(row_hash, salt_count))
    )
    replicated_table = add_salt(table, explode(sequence(lit(0), salt_count - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
