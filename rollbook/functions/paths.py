"""Column expressions for classifying, parsing, building and sanitizing file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from rollbook.functions.arrays import bind
from rollbook.settings import YEAR_PATTERN, Settings

_MAX_SEGMENT_BYTES = 255
_KEPT_STEM, _KEPT_ENDING = 40, 12
# Characters a file system may reject, and percent signs that could be mistaken for an escape sequence.
_UNSAFE_CHARS_PATTERN = r"[\p{Cntrl}:\\]|%(?=\p{XDigit}{2})|\A%\z"


def is_report_drop(settings: Settings) -> Column:
    """Check whether ``file_name`` contains the report name (case-sensitive, with any extension)."""
    return col("file_name").contains(settings.report_name)


def is_current_file(settings: Settings) -> Column:
    """Check whether ``object_path`` is the current file of any year."""
    prefix = re.escape(f"{settings.current_folder}/{settings.base_name}_")
    return col("object_path").rlike(rf"\A{prefix}{YEAR_PATTERN}\.csv\z")


def is_under_history(settings: Settings) -> Column:
    """Check whether ``object_path`` is under the history prefix, at any depth."""
    return col("object_path").startswith(settings.history_folder)


def is_history_file(settings: Settings) -> Column:
    """Check whether ``object_path`` is a CSV file under the history prefix."""
    return is_under_history(settings) & col("object_path").endswith(".csv")


def is_yearly_file(settings: Settings) -> Column:
    """Check whether ``object_path`` is a current file or a history file."""
    return is_current_file(settings) | is_history_file(settings)


def is_year(text: Column) -> Column:
    """Check whether a string is exactly four ASCII digits. Returns false for null input."""
    return coalesce(text.rlike(rf"\A{YEAR_PATTERN}\z"), lit(False))


def path_year() -> Column:
    """Extract the year from an ``object_path`` ending in ``_YYYY.csv``. Returns null for other paths."""
    return nullif(
        regexp_extract("object_path", rf"_({YEAR_PATTERN})\.csv\z", 1), lit("")
    )


def resolve_row_year(row_year: Column) -> Column:
    """Return :func:`path_year`, falling back to ``row_year`` if that is four digits."""
    return coalesce(path_year(), when(is_year(row_year), row_year))


def current_path(settings: Settings, year: Column | str) -> Column:
    """Build the path of a year's current file."""
    return concat(
        lit(f"{settings.current_folder}/{settings.base_name}_"), lit(year), lit(".csv")
    )


def history_path(settings: Settings, year: str) -> Column:
    """Build the path of a closed year's history file."""
    return lit(f"{settings.history_folder}/{settings.base_name}_{year}.csv")


def sanitize_path(path: Column | str, *, keep_hidden: bool = False) -> Column:
    """Sanitize an untrusted relative path so it can be created under an output folder.

    Characters that allow path traversal, or that a file system would reject, are percent-encoded.
    Unless ``keep_hidden`` is set, so is a leading ``_`` or ``.``, which hides a file from most readers.
    An empty segment becomes ``%``, and the middle of an overlong segment is replaced with a hash.
    """

    def percent_encode(chunk: Column) -> Column:
        encoded = concat(lit("%"), F.hex(left(chunk, lit(1))), substr(chunk, lit(2)))
        return when(chunk.rlike(rf"\A(?:{_UNSAFE_CHARS_PATTERN})"), encoded).otherwise(
            chunk
        )

    def enforce_length(segment: Column) -> Column:
        parts = (
            left(segment, lit(_KEPT_STEM)),
            md5(segment),
            substring(segment, -_KEPT_ENDING, _KEPT_ENDING),
        )
        too_long = octet_length(segment) > _MAX_SEGMENT_BYTES
        return (
            when(segment == "", "%")
            .when(too_long, concat_ws("~", *parts))
            .otherwise(segment)
        )

    def sanitize_segment(segment: Column) -> Column:
        text = array_join(
            transform(split(segment, f"(?={_UNSAFE_CHARS_PATTERN})"), percent_encode),
            "",
        )
        text = regexp_replace(text, r"\A\.(?=\.?\z)" if keep_hidden else r"\A\.", "%2E")
        return bind(
            text if keep_hidden else regexp_replace(text, r"\A_", "%5F"), enforce_length
        )

    return array_join(transform(split(path, "/"), sanitize_segment), "/")
