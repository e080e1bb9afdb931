"""Text similarity settings, MinHash LSH banding for candidate generation, and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm.words import RaggedArray, Words, sizes_to_bounds, mix64

_MAX_CHUNK_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of word shingles have a Jaccard index of at least ``threshold``.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        recall: Probability that a pair exactly at the threshold shares a band. Higher for more similar pairs.
        max_hashes: Maximum MinHash signature length. Longer signatures give fewer false positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                f"need at least one word, a threshold in (0, 1] and a recall in (0, 1): {self}"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that achieve ``recall`` within ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows
            if miss_probability ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_probability))
                    if miss_probability
                    else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def band_keys(self, words: RaggedArray) -> RaggedArray:
        """Return one hash per band of each text's MinHash signature. Texts without words get no keys."""
        bands, rows = self.banding()
        shingles = words.shingles(self.shingle_words)
        has_shingles = shingles.sizes > 0
        starts = shingles.bounds[:-1][has_shingles]
        values = shingles.values.astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        signature = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        keys = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
        for row in signature.reshape(rows, bands, len(starts)):
            keys = mix64(keys) + row
        return RaggedArray(keys.T.ravel(), sizes_to_bounds(has_shingles * bands))

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return all distinct shingles of each text."""
        return Words.of(texts).hashes.shingles(self.shingle_words).distinct()

    def links(self, left: RaggedArray, right: RaggedArray) -> np.ndarray:
        """Return a boolean matrix marking which pairs of ``left`` and ``right`` sets meet the threshold."""
        intersection_sizes = _compute_intersection_sizes(left, right)
        return _meets_threshold(
            intersection_sizes,
            left.sizes[:, None] + right.sizes - intersection_sizes,
            self._exact_threshold(),
        )

    def close_to(self, sets: RaggedArray, centres: RaggedArray) -> np.ndarray:
        """Return whether each set is within half the maximum Jaccard distance of its centre.

        By the triangle inequality, all sets this close to the same centre are similar to each other.
        """
        intersection_sizes = sets.where(sets.is_in(centres)).sizes
        return _meets_threshold(
            intersection_sizes,
            sets.sizes + centres.sizes - intersection_sizes,
            (1 + self._exact_threshold()) / 2,
        )

    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def _meets_threshold(
    intersection_sizes: np.ndarray, union_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices over the values common to both sides."""
    common = pd.Index(pd.unique(left.values[pd.Index(left.values).isin(right.values)]))
    sides = left.numbered_by(common), right.numbered_by(common)
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(
        1, min(len(common), _MAX_CHUNK_CELLS // max(len(left), len(right)))
    )
    for start in range(0, len(common), chunk_width):
        indicators = [np.zeros((len(side), chunk_width), np.float32) for side in sides]
        for side, indicator in zip(sides, indicators):
            chunk = side.where(
                (side.values >= start) & (side.values < start + chunk_width)
            )
            indicator[chunk.owners, chunk.values - start] = 1
        intersection_sizes += (indicators[0] @ indicators[1].T).astype(np.int64)
    return intersection_sizes
