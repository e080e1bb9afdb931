"""Executor-side helpers that represent the words and n-grams of a batch of texts as flat numpy arrays.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Words and
n-grams are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15
# Maps each byte to its lowercase form, or to 0 if it is a word separator.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)]
    + [*range(128, 256)],
    np.uint8,
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` bytes of ``text``, to bound task memory."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        chunk_bounds = np.flatnonzero(
            np.diff(cumulative_bytes // chunk_bytes, prepend=-1, append=-1)
        )
        for start, end in pairwise(chunk_bounds):
            yield batch.slice(start, end - start)


def map_chunks(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``function`` to ``texts`` in chunks (see :func:`iter_chunks`). It must return one value per text."""
    return pa.concat_arrays(
        [
            function(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        ]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets: the start of each row, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]``, in constant time per span."""
    powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(_HASH_BASE, -len(values), 1 << 64)
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers
        + (ends - starts).astype(np.uint64)
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` holds ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
        bounds = sizes_to_bounds(sizes)
        return cls(
            np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
        )

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an ``array<bigint>`` column, reinterpreting its values as unsigned. Nulls become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy().view(np.uint64), sizes_to_bounds(sizes)
        )

    @classmethod
    def side_by_side(cls, *parts: RaggedArray) -> RaggedArray:
        """Concatenate the corresponding rows of ``parts``."""
        bounds = sum(part.bounds for part in parts)
        values = np.empty(bounds[-1], parts[0].values.dtype)
        starts = bounds[:-1]
        for part in parts:
            values[cls.ranges(starts, part.sizes).values] = part.values
            starts = starts + part.sizes
        return cls(values, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit values to an ``array<bigint>`` column."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        value_indices = RaggedArray.ranges(
            self.bounds[row_indices], self.sizes[row_indices]
        )
        return RaggedArray(self.values[value_indices.values], value_indices.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray(self.values[mask], sizes_to_bounds(mask)[self.bounds])

    def distinct(self) -> RaggedArray:
        """Deduplicate the values within each row."""
        return self.where(~pd.Index(self._in_rows()).duplicated())

    def is_in(self, other: RaggedArray) -> np.ndarray:
        """Return whether each value appears in the corresponding row of ``other``."""
        return pd.Index(self._in_rows()).isin(other._in_rows())

    def numbered_by(self, vocabulary: pd.Index) -> RaggedArray:
        """Map each value to its index in ``vocabulary``, dropping out-of-vocabulary values."""
        indices = vocabulary.get_indexer(self.values)
        return RaggedArray(indices, self.bounds).where(indices >= 0)

    def ngram_starts(self, n: int) -> RaggedArray:
        """Return the start offset in ``values`` of each n-gram. N-grams never cross row boundaries."""
        return RaggedArray.ranges(self.bounds[:-1], np.maximum(self.sizes - n + 1, 0))

    def ngrams(self, n: int) -> RaggedArray:
        """Return the hash of every n-gram in each row."""
        starts = self.ngram_starts(n)
        return RaggedArray(
            _hash_spans(self.values, starts.values, starts.values + n), starts.bounds
        )

    def shingles(self, n: int) -> RaggedArray:
        """Like :meth:`ngrams`, but a non-empty row with fewer than ``n`` values produces a single shingle."""
        widths = np.clip(self.sizes, 1, n)
        starts = RaggedArray.ranges(self.bounds[:-1], self.sizes - widths + 1)
        ends = starts.values + np.repeat(widths, starts.sizes)
        return RaggedArray(_hash_spans(self.values, starts.values, ends), starts.bounds)

    def _in_rows(self) -> np.ndarray:
        row_hashes = mix64(np.arange(len(self), dtype=np.uint64))
        return self.values.astype(np.uint64) + np.repeat(row_hashes, self.sizes)


def text_bytes(texts: pa.Array | pa.ChunkedArray, suffix: bytes = b"") -> RaggedArray:
    """Return the UTF-8 bytes of each text with ``suffix`` appended. Nulls are treated as empty strings."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty = pa.scalar(b"", pa.large_binary())
    suffixed = pc.binary_join_element_wise(
        texts.cast(empty.type).fill_null(empty), pa.scalar(suffix, empty.type), empty
    )
    _, offsets, data = suffixed.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(suffixed) + 1)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


@dataclass(frozen=True)
class Words:
    """Word offsets and hashes for a batch of texts.

    Attributes:
        text: The bytes of each text, with a newline appended.
        folded: The same bytes lowercased, with word separators replaced by 0.
        starts, ends: The start and end byte offsets of each word.
        hashes: The hash of each word, grouped by text.
    """

    text: RaggedArray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split ``texts`` into words."""
        text = text_bytes(texts, b"\n")
        folded = _CASE_FOLD_TABLE.take(text.values)
        starts, ends = (
            np.flatnonzero(np.diff(folded != 0, prepend=False)).reshape(-1, 2).T
        )
        hashes = RaggedArray(
            _hash_spans(folded, starts, ends), starts.searchsorted(text.bounds)
        )
        return cls(text, folded, starts, ends, hashes)

    def stems(self, length: int) -> RaggedArray:
        """Hash the first ``length`` bytes (at most 8) of each word, grouped by text. Shorter words are skipped."""
        starts = RaggedArray(self.starts, self.hashes.bounds).where(
            self.ends - self.starts >= length
        )
        packed = np.zeros(len(starts.values), np.uint64)
        for offset in range(length):
            packed = packed << np.uint64(8) | self.folded[starts.values + offset]
        return RaggedArray(mix64(packed), starts.bounds)
