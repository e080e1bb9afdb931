"""The report schema contract: expected columns and the tokens treated as null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    element_at,
    lit,
    transform,
    when,
)

from rollbook.functions.arrays import (
    identifier,
    apply_renames,
    string_array_literal,
    string_map_literal,
)
from rollbook.functions.csv_text import may_have_value
from rollbook.settings import YEAR_COLUMN

# Both configuration tables are embedded in query plans as literals, so their size is capped.
_MAX_ENTRIES = 10_000

# Missing-value markers written by spreadsheets, databases and number formatters; pandas reads these as null.
_DEFAULT_NULL_TOKENS = frozenset(
    {
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)


@dataclass(frozen=True)
class Contract:
    """The expected columns of a report.

    Attributes:
        columns: Mapping of raw column names to canonical names, in contract order.
        ordinals: The ordinal of each column. Defaults to its 1-based position.
    """

    columns: Mapping[str, str]
    ordinals: Sequence[int] | None = None

    @classmethod
    def from_table(cls, column_map: DataFrame) -> Contract:
        """Load the contract from a table of ``raw_name``, ``ordinal`` and ``canonical_name``."""
        entries = sorted(
            _collect_entries(column_map),
            key=lambda entry: (entry.ordinal, entry.raw_name),
        )
        return cls(
            {entry.raw_name: entry.canonical_name for entry in entries},
            [entry.ordinal for entry in entries],
        )

    def raw_names(self) -> Column:
        """Return the column names expected in an incoming report."""
        return string_array_literal(self.columns)

    def canonical_names(self) -> Column:
        """Return the canonical column names, in contract order."""
        return string_array_literal(self.columns.values())

    def ordinal_at(self, position: Column) -> Column:
        """Return the ordinal of the column at a 1-based position."""
        if self.ordinals is None:
            return position
        return element_at(
            string_array_literal(map(str, self.ordinals)).cast("array<int>"), position
        )

    def rename(self, names: Column | str) -> Column:
        """Replace the raw names in a header with their canonical names."""
        return apply_renames(
            names,
            string_map_literal(
                {raw: new for raw, new in self.columns.items() if raw != new}
            ),
        )

    def published_names(self, names: Column | str) -> Column:
        """Build a report's published header: add the year column if missing, then apply the renames."""
        return self.rename(with_year_column(names))


def with_year_column(names: Column | str) -> Column:
    """Append the year column to a header unless it is already present."""
    return array_union(names, array(lit(YEAR_COLUMN)))


@dataclass(frozen=True)
class NullTokens:
    """Tokens that represent a missing value. Null and the empty string always count as missing."""

    spellings: frozenset[str] = _DEFAULT_NULL_TOKENS

    @classmethod
    def from_table(cls, null_tokens: DataFrame) -> NullTokens:
        """Load the null tokens from a table with a ``token`` column."""
        return cls(
            frozenset(entry.token for entry in _collect_entries(null_tokens)) - {""}
        )

    def is_token(self, value: Column) -> Column:
        """Check whether a value is a null token, as opposed to null or empty."""
        return value.isin(sorted(self.spellings))

    def may_occur_in(self, record: Column) -> Column:
        """Check whether a CSV record may have a null token as a field. Only false positives are possible."""
        return may_have_value(record, self.spellings)

    def is_filled(self, value: Column) -> Column:
        """Check that a value is neither empty nor a null token. Returns null for null input."""
        return ~value.isin("", *sorted(self.spellings))

    def clean(self, value: Column) -> Column:
        """Replace a missing value with null."""
        return when(self.is_filled(value), value)

    def clean_all(self, values: Column | str) -> Column:
        """Replace the missing values in an array with null."""
        return transform(values, self.clean)

    def clean_columns(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Replace the missing values in the named columns with null."""
        return df.withColumns(
            {name: self.clean(col(identifier(name))) for name in names}
        )

    def blank(self, value: Column) -> Column:
        """Replace a missing value with the empty string."""
        return when(self.is_filled(value), value).otherwise("")


def _collect_entries(table: DataFrame) -> list[Row]:
    entries = table.take(_MAX_ENTRIES + 1)
    if len(entries) > _MAX_ENTRIES:
        raise ValueError(
            f"the configuration table of {table.columns} has over {_MAX_ENTRIES} rows"
        )
    return entries
