"""Small test corpora. All text is synthetic."""

import re
import string
from collections import defaultdict

# Edge cases: nulls, texts without words, a duplicate row, and two texts with the same ID.
ODD_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, "?!"),
    (None, "a row without an id"),
    (None, None),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "one text"),
    (9006, "another text, with É, 😀 and\r\na line break"),
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    *(
        "id",
        "row",
        "key",
        "text_key",
        "score",
        "words",
        "start",
        "size",
        "copies",
        "target",
        "col",
        "count",
    ),
    *(
        "version",
        "line",
        "hash",
        "shard",
        "rank",
        "findings",
        "fingerprint",
        "languages",
        "draw",
        "odd.na`me",
    ),
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, with an extra column for each name in ``CLASHING_COLUMNS``."""
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS
    )
    return spark.createDataFrame(rows, schema).selectExpr("*", *extra_columns)


def random_words(
    rng, count, syllables=("ka", "lo", "mi", "né", "ru", "ßa", "ti", "vo", "we", "zu")
):
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng, count, **options):
    return " ".join(random_words(rng, count, **options))


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.getrandbits(24)}"
    return " ".join(words)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def shingles_of(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def links_by_brute_force(texts):
    """Map each text's index to the indices of its exact duplicates and near-duplicates (Jaccard similarity >= 0.8)."""
    shingles = list(map(shingles_of, texts))
    adjacency = defaultdict(set)
    for i in range(len(texts)):
        for j in range(i):
            is_similar = shingles[i] and 5 * len(shingles[i] & shingles[j]) >= 4 * len(
                shingles[i] | shingles[j]
            )
            if is_similar or (texts[i] or "") == (texts[j] or ""):
                adjacency[i].add(j)
                adjacency[j].add(i)
    return adjacency


def find_component(adjacency, start):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = set().union(*(adjacency[node] for node in frontier)) - visited
    return visited
