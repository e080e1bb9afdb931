"""Tokenize texts with the ``tokenizers`` library, caching each word's token ids to avoid re-encoding it."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.words import RaggedArray, sizes_to_bounds, text_bytes

_REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 256
# Lookup table for the second-to-last byte of every multibyte UTF-8 whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def supports_wordwise_encoding(definition: str) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, where no token spans a word and the following space."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and all(
        "!" <= character <= "~" for character in token["content"]
    )


class TextEncoder:
    """Encodes each text in a single tokenizer call."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as ``uint32``. Texts must not be null."""
        encoded = [self._ids(text) for text in texts.to_pylist()]
        return RaggedArray(
            np.concatenate([np.empty(0, np.uint32), *encoded]),
            sizes_to_bounds([len(ids) for ids in encoded]),
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class WordEncoder(TextEncoder):
    """Caching encoder that produces the same ids as :class:`TextEncoder` several times faster.

    The tokenizer must satisfy :func:`supports_wordwise_encoding`. Texts are split into pieces wherever a
    space or newline follows a non-whitespace character. Pieces recur frequently in a corpus, so their
    token ids are cached, up to a size limit in bytes.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = RaggedArray(np.empty(0, np.uint32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as ``uint32``. Texts must not be null."""
        text = text_bytes(texts)
        is_boundary = np.zeros(len(text.values) + 1, bool)
        space_offsets = np.flatnonzero(_is_space(text.values))
        is_boundary[space_offsets[_follows_word(text.values, space_offsets)]] = (
            is_boundary[text.bounds]
        ) = True
        bounds = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(text.values)
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(ids.values, ids.bounds[bounds.searchsorted(text.bounds)])

    def _look_up(self, pieces: pa.Array) -> RaggedArray:
        """Look up the token ids of distinct ``pieces``, encoding any cache misses."""
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_rows = np.full(len(pieces), -1)
        cache_rows[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._pieces) + np.arange(len(misses))
        cached_ids = self._piece_ids
        new_ids = self._encode_pieces(pieces.take(misses))
        bounds = np.append(
            cached_ids.bounds, cached_ids.bounds[-1] + new_ids.bounds[1:]
        )
        ids = RaggedArray(np.append(cached_ids.values, new_ids.values), bounds)
        if (
            self._pieces.nbytes + cached_ids.values.nbytes + cached_ids.bounds.nbytes
            < _REMEMBERED_BYTES
        ):
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, pieces.take(misses)]),
                ids,
            )
        return ids.take(cache_rows)

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Encode consecutive pieces in one call, then split the token ids back into pieces by byte length.

        Pieces are concatenated only where the tokenizer would split them again.
        """
        text = text_bytes(pieces)
        starts = text.bounds[:-1]
        can_concat = _is_space(text.values[starts]) & _follows_word(text.values, starts)
        can_concat[::_PIECES_PER_CALL] = False
        spans = pairwise([*starts[~can_concat], len(text.values)])
        encoded = [
            self._ids(text.values[start:end].tobytes().decode()) for start, end in spans
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return RaggedArray(
            ids, sizes_to_bounds(self._token_bytes[ids]).searchsorted(text.bounds)
        )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset is guaranteed not to be whitespace."""
    last_byte, second_last_byte = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2)
    )
    return (last_byte > ord(" ")) & ~(
        (last_byte > 0x7F) & _IS_MULTIBYTE_SPACE_BYTE[second_last_byte]
    )
