"""Parse byte ranges of CSV files into records on the executors.

A record ends at an LF or CRLF outside a quoted field, and a field is quoted only if it starts with a
quote. Whether a split starts inside quotes depends on all preceding bytes, so :func:`survey` scans it for
both initial states. Once the actual state is resolved, :func:`read_records` reads complete records only.
"""

from __future__ import annotations

import codecs
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BufferedReader

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING = "missing"
CHANGED = "changed"
NOT_UTF8 = "not_utf8"
RECORD_TOO_LONG = "record_too_long"

_SPLIT_STATS_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        **dict.fromkeys(["records", "first_end", "last_end", "longest"], pa.int64()),
    }
)
SPLIT_SCAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file_id", "size_bytes", "start", "end"], pa.int64()),
        **{
            "location": pa.string(),
            "problem": pa.string(),
            "outside": _SPLIT_STATS_TYPE,
            "inside": _SPLIT_STATS_TYPE,
        },
    }
)

# RE2 patterns for the remainder of a quoted field (plus any text after the closing quote) and for a full field.
_QUOTED_TAIL_PATTERN = r'(?:[^"]|"")*"(?:[^",][^,]*)?'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|[^",][^,]*|)'
_LF, _CR = b"\n\r"
# Compiling the patterns takes longer than matching a small file, so small chunks are matched in batches.
_GROUP_BYTES, _GROUP_STRETCHES = 1 << 20, 1_000


@dataclass(frozen=True)
class _Lines:
    """Complete lines of a file from byte offset ``start``, each classified for both initial quote states."""

    start: int
    data: bytes
    bounds: np.ndarray
    opens: np.ndarray
    stays_open: np.ndarray
    blank: np.ndarray

    @classmethod
    def of_each(cls, chunks: list[dict]) -> Iterator[_Lines]:
        """Yield the lines of each chunk. A chunk holds a file's ``data`` starting at byte ``offset``."""
        line_splits = [_split_lines(chunk["offset"], chunk["data"]) for chunk in chunks]
        lines = pa.concat_arrays([chunk_lines for _, chunk_lines in line_splits])

        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
                zero_copy_only=False
            )

        opens_quote = ~matches(f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*")
        stays_open = ~matches(f"{_QUOTED_TAIL_PATTERN}(?:,{_FIELD_PATTERN})*")
        is_blank = matches(r" *(?:\r?\n)?")
        span = slice(0)
        for chunk, (bounds, chunk_lines) in zip(chunks, line_splits):
            span = slice(span.stop, span.stop + len(chunk_lines))
            not_first = chunk["offset"] + bounds[:-1] > 0
            yield cls(
                chunk["offset"],
                chunk["data"],
                bounds,
                opens_quote[span],
                stays_open[span],
                is_blank[span] & not_first,
            )

    def states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether each line boundary in ``bounds`` is inside quotes.

        A line either preserves the quote state, toggles it, or resets it regardless of the previous state.
        Each state is therefore determined by the last reset (the anchor) and the number of toggles since.
        """
        if not (starts_in_quotes or self.opens.any()):
            return np.zeros(len(self.bounds), bool)
        toggles = np.append(0, np.cumsum(self.opens & ~self.stays_open))
        anchors = np.append(True, self.opens == self.stays_open) * np.arange(
            len(toggles)
        )
        parities = np.append(starts_in_quotes, self.opens) + toggles
        return (parities[np.maximum.accumulate(anchors)] + toggles) % 2 == 1

    def records(
        self, starts_in_quotes: bool, size_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end offset, quotes-closed flag and blank flag of each record that ends in these lines."""
        outside_quotes = ~self.states(starts_in_quotes)
        is_end = outside_quotes[1:] | (self.start + self.bounds[1:] == size_bytes)
        return (
            self.bounds[1:][is_end],
            outside_quotes[1:][is_end],
            (self.blank & outside_quotes[:-1])[is_end],
        )


def survey(
    uri: str, longest_record: int, splits: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add record stats to each split for both initial quote states (``outside``, ``inside``), or a ``problem``."""
    file_system, folder = FileSystem.from_uri(uri)
    for group in _group_ranges(
        split | _read_split(file_system, folder, split, longest_record)
        for split in _iter_rows(splits)
    ):
        for split, lines in zip(group, _Lines.of_each(group)):
            if "problem" not in split:
                size_bytes = split["size_bytes"]
                split |= {
                    "outside": _compute_split_stats(lines, False, size_bytes),
                    "inside": _compute_split_stats(lines, True, size_bytes),
                }
        yield pa.RecordBatch.from_pylist(group, SPLIT_SCAN_SCHEMA)


def read_records(
    uri: str, ranges: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the records from each range's ``start`` to its ``end``, numbered from ``first_no``, skipping blanks."""
    file_system, folder = FileSystem.from_uri(uri)
    for group in _group_ranges(
        byte_range | _read_range(file_system, folder, byte_range)
        for byte_range in _iter_rows(ranges)
    ):
        texts = [
            _extract_record_texts(lines, chunk["size_bytes"])
            for chunk, lines in zip(group, _Lines.of_each(group))
        ]
        counts = list(map(len, texts))
        file_ids = np.repeat([chunk["file_id"] for chunk in group], counts)
        record_nos = np.concatenate(
            [
                chunk["first_no"] + np.arange(count)
                for chunk, count in zip(group, counts)
            ]
        )
        yield pa.record_batch(
            {
                "file_id": file_ids,
                "record_no": record_nos,
                "record_text": pa.concat_arrays(texts),
            }
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _group_ranges(chunks: Iterable[dict]) -> Iterator[list[dict]]:
    group, size = [], 0
    for chunk in chunks:
        group.append(chunk)
        size += len(chunk["data"])
        if size >= _GROUP_BYTES or len(group) == _GROUP_STRETCHES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _split_lines(start: int, data: bytes) -> tuple[np.ndarray, pa.Array]:
    """Return the line boundary offsets and the lines, stripping the file's byte-order mark if present."""
    unterminated_end = np.full(int(data[-1:] not in (b"", b"\n")), len(data))
    bounds = np.concatenate(
        [
            [0],
            np.flatnonzero(np.frombuffer(data, np.uint8) == _LF) + 1,
            unterminated_end,
        ]
    )
    has_bom = start == 0 and data.startswith(codecs.BOM_UTF8)
    return bounds, _slice_buffer(
        data, np.maximum(bounds, has_bom * len(codecs.BOM_UTF8))
    )


def _extract_record_texts(lines: _Lines, size_bytes: int) -> pa.Array:
    (ends, quotes_closed, is_blank), data = lines.records(
        False, size_bytes
    ), np.frombuffer(lines.data, np.uint8)
    terminator_lengths = (quotes_closed & (data[ends - 1] == _LF)) * (
        1 + (data.take(ends - 2, mode="clip") == _CR)
    )
    # The slices alternate between record text and line terminator.
    slices = _slice_buffer(
        lines.data, np.append(0, np.column_stack([ends - terminator_lengths, ends]))
    )
    return slices.take(2 * np.flatnonzero(~is_blank)).cast(pa.string())


def _slice_buffer(data: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def _read_range(file_system: FileSystem, folder: str, byte_range: dict) -> dict:
    with file_system.open_input_file(f"{folder}/{byte_range['location']}") as source:
        if source.size() != byte_range["size_bytes"]:
            raise OSError(f"{byte_range['location']} changed while it was being read")
        return {
            "offset": byte_range["start"],
            "data": source.read_at(
                byte_range["end"] - byte_range["start"], byte_range["start"]
            ),
        }


def _read_split(
    file_system: FileSystem, folder: str, split: dict, longest_record: int
) -> dict:
    """Read the complete lines that start within the split, or return an empty chunk with a ``problem``."""
    empty_chunk = {"offset": 0, "data": b""}
    try:
        with file_system.open_input_file(
            f"{folder}/{split['location']}"
        ) as file, BufferedReader(file) as source:
            if file.size() != split["size_bytes"]:
                return empty_chunk | {"problem": CHANGED}
            if split["start"]:
                source.seek(split["start"] - 1)
                source.readline(split["end"] - split["start"] + 1)
            start = source.tell()
            data = source.read(split["end"] - start)
            line_remainder = (
                source.readline(longest_record) if data and data[-1] != _LF else b""
            )
        if len(line_remainder) == longest_record:
            return empty_chunk | {"problem": RECORD_TOO_LONG}
        data += line_remainder
        data.decode()
    except FileNotFoundError:
        return empty_chunk | {"problem": MISSING}
    except UnicodeDecodeError:
        return empty_chunk | {"problem": NOT_UTF8}
    return {"offset": start, "data": data}


def _compute_split_stats(
    lines: _Lines, starts_in_quotes: bool, size_bytes: int
) -> dict:
    ends, _, is_blank = lines.records(starts_in_quotes, size_bytes)
    stats = {
        "ends_inside": lines.states(starts_in_quotes)[-1],
        "records": (~is_blank).sum(),
    }
    if len(ends):
        first_end, last_end = lines.start + ends[[0, -1]]
        stats |= {
            "first_end": first_end,
            "last_end": last_end,
            "longest": np.diff(ends).max(initial=0),
        }
    return stats
