"""Helpers for array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    equal_null,
    expr,
    from_json,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    struct,
    transform,
    try_element_at,
    when,
)


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Catalyst inlines a named column into the lambdas that use it, where it would be recomputed
    for every element. A lambda argument is never inlined.
    """
    return transform(F.array(value), func)[0]


def string_array_literal(strings: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that is a single plan node regardless of length."""
    return from_json(lit(json.dumps(list(strings))), "array<string>")


def string_map_literal(mapping: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal that is a single plan node regardless of size."""
    return map_from_arrays(
        string_array_literal(mapping.keys()), string_array_literal(mapping.values())
    )


def collect_map(key_col: str, value_col: str) -> Column:
    """Aggregate a group into a map. The group must be bounded, such as the columns of one file."""
    return map_from_entries(collect_list(struct(key_col, value_col)))


def zip_with_ordinals(names: Column | str) -> Column:
    """Pair each name with its 1-based position, as ``struct<ordinal, name>``."""
    return transform(
        names,
        lambda name, index: struct((index + 1).alias("ordinal"), name.alias("name")),
    )


def find_ordinals(names: Column | str, targets: Column | str) -> Column:
    """Return the 1-based position in ``names`` of each name in ``targets``, or null if it is absent.

    Neither array may contain duplicates. Names are matched by hashing rather than pairwise comparison.
    """

    def index_by_name(array: Column | str) -> Column:
        return map_from_entries(
            transform(array, lambda name, index: struct(name, index + 1))
        )

    matched = map_zip_with(
        index_by_name(targets), index_by_name(names), lambda name, _, ordinal: ordinal
    )
    identity = transform(targets, lambda _, index: index + 1)
    return when(equal_null(names, targets), identity).otherwise(
        F.slice(map_values(matched), 1, size(targets))
    )


def select_by_ordinals(
    values: Column,
    ordinals: Column | str,
    func: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Apply ``func`` to the values at the given 1-based ordinals. Null or out-of-range ordinals select null."""
    return bind(
        values,
        lambda array: transform(
            ordinals, lambda ordinal: func(try_element_at(array, ordinal))
        ),
    )


def apply_renames(names: Column | str, mapping: Column | str) -> Column:
    """Apply all renames in ``mapping`` simultaneously, so swaps work and renames do not chain."""
    return transform(names, lambda name: coalesce(try_element_at(mapping, name), name))


def has_duplicates(names: Column | str) -> Column:
    """Check whether the array contains duplicate names."""
    return size(array_distinct(names)) < size(names)


def identifier(name: str) -> str:
    """Quote a column name for SQL so that dots, hyphens and leading digits are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def pack_columns(names: Iterable[str]) -> Column:
    """Pack the named columns into an array, so that one expression in the plan can process them all."""
    return expr(f"array({', '.join(map(identifier, names))})")


def unpack_columns(df: DataFrame, array_col: str, names: Iterable[str]) -> DataFrame:
    """Expand ``array_col`` into one column per name. Inverse of :func:`pack_columns`."""
    other_cols = [identifier(name) for name in df.columns if name != array_col]
    return df.selectExpr(
        *other_cols,
        *(
            f"{array_col}[{index}] AS {identifier(name)}"
            for index, name in enumerate(names)
        ),
    )
