"""Column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    explode,
    from_json,
    get,
    lit,
    sha2,
    split,
    substring,
    unhex,
    when,
    xxhash64,
)

from rollbook.operators.lookup import fits_broadcast


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def text_key(text: Column | str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256 as a join key. Null is treated as empty."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def split_at(text: Column | str, separator: str) -> Column:
    """Split on the regex ``separator`` and drop empty tokens. Null produces an empty array."""
    return array_remove(split(text_or_empty(text), separator), "")


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than ``value`` using binary search."""
    bounds_array = from_json(lit(json.dumps(list(bounds))), "array<bigint>")
    steps = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table's measured size allows it, otherwise a sort-merge join."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per ``key``, allowing hot keys to be split across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate is already
    partitioned by its key and would not be reshuffled, so the join key is recomputed to force a shuffle.
    """
    return df.join(lookup_df.withColumn(key, explode(array(key))), key, how)


def with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text`` to a materialized table that has one row per ``text_key``."""
    keyed_texts = texts.select(text_key().alias("text_key"), "text")
    matched_texts = keyed_texts.join(
        broadcast_if_small(df.select("text_key")), "text_key", "left_semi"
    )
    return matched_texts.dropDuplicates(["text_key"]).join(df, "text_key")


def sample_texts(df: DataFrame, max_texts: int) -> DataFrame:
    """Sample the rows of up to ``max_texts`` distinct texts, taking the smallest hashes for determinism."""
    text_hash = xxhash64("text")
    (max_hash,) = (
        df.select(text_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_texts)
        .agg(F.max("draw"))
        .first()
    )
    return df.where(text_hash <= lit(max_hash))
