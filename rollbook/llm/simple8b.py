"""Vectorized Simple-8b codec (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top four bits of a 64-bit word are a selector, which gives the count and bit width of the values
in the 60-bit payload. Selector 1 is an escape: it holds only the top four bits of the preceding
value, so that any unsigned 64-bit integer can be stored.

An encoded stream is a sequence of words: the value count; the offset of each block of ``BLOCK_VALUES``
values and the end offset, relative to the first packed word; and the packed words. Every block starts
on a word boundary, so any range of values can be decoded without decoding the whole stream.
"""

from __future__ import annotations

import numpy as np

from rollbook.llm.words import sizes_to_bounds

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
_COUNTS = np.array([240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
_MAX_VALUES = (np.uint64(1) << _WIDTHS) - np.uint64(1)
_ESCAPE, _WIDEST = 1, 15
_PAYLOAD_BITS = np.uint64(60)
_BLOCKS_PER_BATCH = 1024


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned ``values`` as a Simple-8b stream."""
    batch_size = _BLOCKS_PER_BATCH * BLOCK_VALUES
    batches = [
        _pack(values[start : start + batch_size].astype(np.uint64))
        for start in range(0, len(values), batch_size)
    ]
    offsets = sizes_to_bounds(
        np.concatenate([np.empty(0, np.int64), *(sizes for _, sizes in batches)])
    )
    return np.concatenate(
        [np.array([len(values), *offsets], np.uint64), *(words for words, _ in batches)]
    )


def decode(stream: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values at positions ``[start, stop)`` of the first encoded stream in ``stream``."""
    offsets, words = _parse_stream(stream)
    stop = int(stream[0]) if stop is None else stop
    block, start_in_block = divmod(start, BLOCK_VALUES)
    return _unpack(words[offsets[block] : offsets[-(-stop // BLOCK_VALUES)]])[
        start_in_block : start_in_block + stop - start
    ]


def skip_stream(stream: np.ndarray) -> np.ndarray:
    """Return the words that follow the first encoded stream in ``stream``."""
    offsets, words = _parse_stream(stream)
    return words[offsets[-1] :]


def _parse_stream(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    num_blocks = -(-int(stream[0]) // BLOCK_VALUES)
    return stream[1 : num_blocks + 2].astype(np.int64), stream[num_blocks + 2 :]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values without crossing a block boundary."""
    padded_selectors = np.full(
        -(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, _WIDEST, np.uint8
    )
    for max_value in _MAX_VALUES[:_WIDEST]:
        padded_selectors[: len(values)] -= (values <= max_value).view(np.uint8)
    # Sliding maximum: the selector required by the widest of the next ``window_size`` values.
    required = padded_selectors.reshape(-1, BLOCK_VALUES)
    window_size = 1
    # If a selector fits, so do all wider ones, so each fit steps down from the previous selector.
    best_selectors = np.full(required.shape, _WIDEST, np.uint8)
    prev_selector = _WIDEST
    for selector in np.flatnonzero(_COUNTS > 1)[::-1].tolist():
        while step := min(window_size, _COUNTS[selector] - window_size):
            required = np.maximum(required[:, :-step], required[:, step:])
            window_size = window_size + step
        best_selectors[:, : required.shape[1]] -= (required <= selector) * np.uint8(
            prev_selector - selector
        )
        prev_selector = selector
    return best_selectors.ravel()[: len(values)]


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed words and the word count of each block."""
    best_selectors = _choose_selectors(values)
    # Each word's start depends on the previous word, so vectorize across blocks.
    is_word_start = np.zeros(len(values), bool)
    positions = np.arange(0, len(values), BLOCK_VALUES)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + _COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(values))
        ]
    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions, shifts = _get_slot_layout(starts[word_indices], selector)
        words[word_indices] |= np.bitwise_or.reduce(values[positions] << shifts, axis=0)

    overflow_indices = np.flatnonzero(values[starts] > _MAX_VALUES[_WIDEST])
    escape_words = (
        np.uint64(_ESCAPE) << _PAYLOAD_BITS
        | values[starts[overflow_indices]] >> _PAYLOAD_BITS
    )
    return np.insert(words, overflow_indices + 1, escape_words), np.bincount(
        np.concatenate([starts, starts[overflow_indices]]) // BLOCK_VALUES
    )


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_bounds(_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        positions, shifts = _get_slot_layout(starts[word_indices], selector)
        values[positions] = words[word_indices] >> shifts & _MAX_VALUES[selector]
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[starts[escape_indices] - 1] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _get_slot_layout(
    starts: np.ndarray, selector: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot-by-word matrix of value positions and each slot's bit shift, for words using ``selector``."""
    slots = np.arange(_COUNTS[selector])[:, None]
    return starts + slots, slots.astype(np.uint64) * _WIDTHS[selector]
