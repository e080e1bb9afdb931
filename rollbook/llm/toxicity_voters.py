"""Lexicon and regex labelling functions that vote on whether a text is toxic. Each is allowed to be noisy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.words import RaggedArray, Words

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin stupid dumb dumbass dimwit halfwit",
    "contempt": "loser losers pathetic worthless clown clowns jerk creep lowlife",
    "dehumanizing": "scum scumbag vermin filth subhuman parasites degenerate trash",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch",
    "disgust": "disgusting repulsive revolting despicable vile",
}

# Regex patterns (RE2 syntax) for phrases commonly associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|fool|loser|liar|pig|disgrace)\b",
    "threat": r"(?i)\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|go to hell|hope you die)\b",
    "silencing": r"(?i)\b(?:shut up|shut your mouth|get lost|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!{2,}",
}

_STEM_BYTES = (4, 5, 6)


def extract_terms(texts: pa.Array) -> RaggedArray:
    """Return hashes of each text's lowercased words and of their prefix stems, which match across inflections."""
    words = Words.of(pc.utf8_lower(texts))
    return RaggedArray.side_by_side(words.hashes, *map(words.stems, _STEM_BYTES))


@dataclass(frozen=True)
class Voters:
    """Labelling functions: a lexicon fires if the text contains any of its terms, and a pattern if it matches."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of(cls, lexicons: Mapping[str, str], patterns: Mapping[str, str]) -> Voters:
        """Build voters from regex patterns and lexicons given as space-separated whole words."""
        hashed_lexicons = {
            name: Words.of(pc.utf8_lower(pa.array([words]))).hashes.values
            for name, words in lexicons.items()
        }
        return cls(hashed_lexicons, dict(patterns))

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> np.ndarray:
        """The distinct term hashes across all lexicons."""
        return np.unique(
            np.concatenate([np.empty(0, np.uint64), *self.lexicons.values()])
        )

    def vote(self, texts: pa.Array, terms: RaggedArray) -> np.ndarray:
        """Return a boolean vote matrix with one row per text. ``terms`` is the output of :func:`extract_terms`."""
        matched_terms = terms.where(pd.Index(terms.values).isin(self.terms))
        lexicon_votes = [
            matched_terms.where(np.isin(matched_terms.values, lexicon)).sizes > 0
            for lexicon in self.lexicons.values()
        ]
        pattern_votes = [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack([*lexicon_votes, *pattern_votes])
