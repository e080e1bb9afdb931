"""Column expressions for parsing and serializing individual CSV records.

Spark's CSV reader applies one schema to every file and tolerates malformed quoting. Here each file has
its own header and malformed records must be detected, so records are parsed by these rules:

* A field that starts with a quote ends at its closing quote, which must be followed by a comma or
  the end of the record. Quotes inside it are escaped by doubling.
* Any other field is literal up to the next comma. It may contain a quote, but not a line break.
* Backslashes are literal and whitespace is not trimmed.

The patterns split a record into *segments* rather than fields: one quoted field, one unquoted field
with an embedded quote, or a run of quote-free fields. A report record has only a few segments
for its hundred or so fields, and the runs are then split without the regex engine.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    concat,
    concat_ws,
    find_in_set,
    flatten,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from rollbook.functions.arrays import bind, has_duplicates

# The possessive quantifier keeps the JVM's regex engine from recursing once per escaped quote.
_QUOTED_PATTERN = r'(?:"[^"]*")++'
_UNQUOTED_PATTERN = r'[^"\r\n]*|[^",\r\n][^,\r\n]*'
_NEEDS_QUOTES_PATTERN = r'[,"\r\n]'


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or contains only spaces."""
    return ltrim(record) == ""


def quote_if_blank(record: Column) -> Column:
    """Quote a single-field record that would otherwise be read as a blank line."""
    return when(is_blank(record), _quote(record)).otherwise(record)


def unquote_if_blank(record: Column) -> Column:
    """Remove the quotes added by :func:`quote_if_blank`."""
    return when(
        record.startswith('"'), regexp_replace(record, r'\A"( *)"\z', "$1")
    ).otherwise(record)


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or -1 if its quoting is malformed.

    To avoid building an array, a line feed is appended as a sentinel field and quoted text is stripped,
    so the sentinel's position gives the count. Malformed quoting consumes the rest of the
    record, including the sentinel.
    """
    segment_pattern = rf"{_QUOTED_PATTERN}(,)|((?:{_UNQUOTED_PATTERN}),|\n\z)|(?s:.+)"
    stripped = regexp_replace(concat(record, lit(",\n")), segment_pattern, "$1$2")
    return find_in_set(lit("\n"), stripped) - 1


def fields(record: Column) -> Column:
    """Parse a record into unquoted fields, dropping the first malformed field and everything after it."""
    return _segments_to_fields(_split_segments(record))


def checked_fields(record: Column, width: Column) -> Column:
    """Return the :func:`fields` of a record, or null if it is malformed or has more than ``width`` fields."""

    def parse_if_valid(segments: Column) -> Column:
        return when(array_join(segments, ",") == record, _segments_to_fields(segments))

    return bind(
        bind(_split_segments(record), parse_if_valid),
        lambda values: when(array_size(values) <= width, values),
    )


def field_at(record: Column, ordinal: Column, width: Column) -> Column:
    """Return the unquoted field at a 1-based ordinal of a normalized record with exactly ``width`` fields.

    If there is no quote between the field and one end of the record, counting commas finds it without parsing.
    """

    def substring_index(text: Column, count: Column | int) -> Column:
        return call_function("substring_index", text, lit(","), lit(count))

    prefix = substring_index(record, ordinal)
    suffix = substring_index(record, ordinal - width - 1)
    return (
        when(~prefix.contains('"'), substring_index(prefix, -1))
        .when(~suffix.contains('"'), substring_index(suffix, 1))
        .when(ordinal.isNotNull(), try_element_at(fields(record), ordinal))
    )


def may_have_value(record: Column, values: Collection[str]) -> Column:
    """Cheaply check whether a field may equal one of the non-empty ``values``. Only false positives are possible."""
    variants = {*values, *(value.replace('"', '""') for value in values)}
    return concat(lit(","), record).rlike(
        rf',"?{_build_alternation_pattern(variants)}"?(?![^,])'
    )


def tidy_record(
    record: Column, blanked: Collection[str], width: Column | int = 0
) -> Column:
    """Normalize a record's quoting and empty the fields whose value is in ``blanked``.

    The record is padded to ``width`` with empty fields, without being parsed a second time.
    """

    def add_field_count(acc: Column, segment: Column) -> Column:
        # An unquoted segment contains no line feed, so the position of an appended one gives its field count.
        num_fields = find_in_set(lit("\n"), concat(segment, lit(",\n"))) - 1
        return acc + when(segment.startswith('"'), 1).otherwise(num_fields)

    def pad(segments: Column) -> Column:
        num_missing = width - aggregate(segments, lit(0), add_field_count)
        return concat(concat_ws(",", segments), repeat(lit(","), num_missing))

    return bind(_normalize_segments(record, blanked), pad)


def tidy_fields(record: Column, blanked: Collection[str]) -> Column:
    """Return the fields of :func:`tidy_record`, each still CSV-encoded."""

    def split_fields(segment: Column) -> Column:
        return when(segment.startswith('"'), array(segment)).otherwise(
            split(segment, ",")
        )

    return flatten(transform(_normalize_segments(record, blanked), split_fields))


def written_field(value: Column) -> Column:
    """Encode a value as a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    return when(value.rlike(_NEEDS_QUOTES_PATTERN), _quote(value)).otherwise(value)


def to_csv_record(values: Column | str) -> Column:
    """Serialize an array as a CSV record with no line terminator. Nulls become empty fields."""
    return array_join(transform(values, written_field), ",", "")


def header_names(record: Column) -> Column:
    """Return the column names in a file's first record, or null if it is not a valid header.

    A leading byte-order mark is stripped. A valid header is non-blank, correctly quoted and
    has no duplicate names.
    """

    def null_if_duplicates(names: Column) -> Column:
        return when(~has_duplicates(names), names)

    def parse(text: Column) -> Column:
        return when(
            ~is_blank(text) & (field_count(text) > 0),
            bind(fields(text), null_if_duplicates),
        )

    return bind(regexp_replace(record, r"\A\x{FEFF}", ""), parse)


def _split_segments(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_QUOTED_PATTERN}|{_UNQUOTED_PATTERN}),"), 1
    )


def _segments_to_fields(segments: Column) -> Column:
    def parse_segment(segment: Column) -> Column:
        return when(segment.startswith('"'), array(_unquote(segment))).otherwise(
            split(segment, ",")
        )

    return flatten(transform(segments, parse_segment))


def _normalize_segments(record: Column, blanked: Collection[str]) -> Column:
    def normalize_value(value: Column) -> Column:
        return when(value.isin(sorted(blanked)), "").otherwise(written_field(value))

    def normalize_segment(segment: Column) -> Column:
        value = when(segment.startswith('"'), _unquote(segment)).otherwise(segment)
        return when(segment.contains('"'), bind(value, normalize_value)).otherwise(
            _blank_unquoted_values(segment, blanked)
        )

    return transform(_split_segments(record), normalize_segment)


def _blank_unquoted_values(segment: Column, blanked: Collection[str]) -> Column:
    """Empty the fields of a quote-free segment whose value is in ``blanked``."""
    pattern = rf",{_build_alternation_pattern([text for text in blanked if ',' not in text])}(?![^,])"
    return substr(regexp_replace(concat(lit(","), segment), pattern, ","), lit(2))


def _build_alternation_pattern(strings: Collection[str]) -> str:
    """Build a regex matching any of the non-empty strings. A first-character lookahead skips most match attempts."""
    alternatives = sorted(filter(None, strings))
    if not alternatives:
        return "(?!)"
    first_chars = "".join(sorted({re.escape(text[0]) for text in alternatives}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, alternatives))})"


def _unquote(field: Column) -> Column:
    return replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))


def _quote(value: Column) -> Column:
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
