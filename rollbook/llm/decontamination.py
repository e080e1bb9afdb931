"""Detect benchmark contamination in a corpus by winnowing, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each sliding window.
Texts that share a window-length span are guaranteed to share that fingerprint, although only about a
quarter of all positions produce one. Corpus fingerprints are joined to benchmark fingerprints, and
each match is extended to the full span and verified word by word, so the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.functions.arrays import bind
from rollbook.llm.frames import broadcast_if_small, split_at, text_key, with_texts
from rollbook.llm.scratch import ScratchSpace
from rollbook.operators.lookup import lookup

WINDOW_WORDS = 13
MIN_PERCENT = 5

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Pack a k-gram's window offset into the low bits of its hash, so a single minimum returns both.
_POSITION_MASK = 0xFF
# Longer windows are looked up by prefix, which keeps the column count low enough for codegen.
_MAX_SPAN = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Report which words of each document overlap the benchmark, and which items they match.

    A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a *hit* if it falls within an occurrence of a window.

    Null and empty texts have no words. Each row of ``docs`` is evaluated only on its full text, so
    duplicate rows and null ids are preserved. Duplicate item ids count once, and an item with a null
    id produces hits but is omitted from ``item_ids``. Other columns are ignored. An empty benchmark
    produces no hits, and empty ``docs`` produces an empty result.

    Args:
        benchmark: ``item_id`` and ``text``.
        min_percent: Minimum percentage of hit words for a document to be flagged as contaminated.

    Returns:
        One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` as sorted
        strings, the hit ``spans`` as zero-based, end-exclusive word offsets, and ``contaminated``.
    """
    hits = _find_hits(docs, benchmark, window_words, min_percent)
    keyed_docs = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        size(split_at("text", _SEPARATORS)).alias("n_words"),
    )
    return lookup(
        keyed_docs, hits, ["text_key"], spread_by=["doc_id"], how="left"
    ).select(
        "doc_id",
        col("n_words").cast("long"),
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        _find_hits(docs, benchmark, window_words, min_percent)
        .where("contaminated")
        .select("text_key")
    )
    keyed_docs = docs.select(
        "doc_id", text_key().alias("text_key"), struct("*").alias("row")
    )
    return lookup(
        keyed_docs,
        contaminated_keys,
        ["text_key"],
        spread_by=["doc_id"],
        how="left_anti",
    ).select("row.*")


def winnow(texts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Replace the ``words`` array with one row per ``fingerprint``, along with its k-gram's ``position``.

    For each length in ``spans``, two texts that share that many consecutive words get the same
    fingerprint at the same offset within the shared span.
    """
    passthrough_cols = [name for name in texts.columns if name != "words"]
    start, n_words = col("start"), size("words")
    # Explode to one row per window instead of using higher-order functions, so all hashing uses codegen.
    windows = texts.select(
        "*", explode(sequence(lit(0), greatest(n_words - 1, lit(0)))).alias("start")
    )
    # Offset 0 belongs to the previous window and is used to avoid emitting its fingerprint again.
    word_hashes = {
        f"word_{offset}": xxhash64(get("words", start + (offset - 1)))
        for offset in range(max(spans) + 1)
    }
    windows = windows.withColumns(word_hashes | {"remaining": n_words - start})

    fingerprint_exprs = []
    for span in spans:
        kgrams = _hash_kgrams_with_positions(list(word_hashes), span)
        min_hash, prev_min_hash = (
            least(names[0], *names) for names in (list(kgrams)[1:], list(kgrams)[:-1])
        )
        fingerprint_exprs.append(
            when(
                (col("remaining") >= span)
                & ((start == 0) | (min_hash != prev_min_hash)),
                min_hash,
            )
        )
        windows = windows.withColumns(kgrams)

    fingerprints = windows.select(
        *passthrough_cols, start, explode(array(*fingerprint_exprs)).alias("gram")
    ).dropna(subset="gram")
    return fingerprints.select(
        *passthrough_cols,
        col("gram").bitwiseAND(~_POSITION_MASK).alias("fingerprint"),
        (start + col("gram").bitwiseAND(_POSITION_MASK).cast("int") - 1).alias(
            "position"
        ),
    )


def _hash_kgrams_with_positions(
    word_cols: Sequence[str], span: int
) -> dict[str, Column]:
    """Hash the k-grams of the current and previous windows, packing in their offsets. k is half the span."""
    k = (span + 1) // 2
    hashes = (
        xxhash64(lit(span), *word_cols[offset : offset + k])
        for offset in range(span - k + 2)
    )
    return {
        f"gram_{span}_{offset}": hash_col.bitwiseAND(~_POSITION_MASK).bitwiseOR(offset)
        for offset, hash_col in enumerate(hashes)
    }


def _split_words(text_col: str) -> Column:
    return split_at(
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase), _SEPARATORS
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_percent: int
) -> DataFrame:
    """Return one row per distinct text with at least one hit."""
    if window_words < 1:
        raise ValueError(f"a window has at least one word; got {window_words}")
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.table(_build_benchmark_windows(benchmark, window_words))
        spans = sorted(
            span for (span,) in windows.select("span").distinct().collect()
        ) or [1]
        index = scratch.table(_with_fingerprints(windows, spans))

        doc_fingerprints = winnow(
            docs.select(
                text_key().alias("text_key"), _split_words("text").alias("words")
            ),
            spans,
        )
        benchmark_fingerprints = broadcast_if_small(
            scratch.table(index.select("fingerprint").distinct())
        )
        matches = doc_fingerprints.join(benchmark_fingerprints, "fingerprint")
        seeds = matches.groupBy("text_key").agg(
            collect_set(struct("fingerprint", "position")).alias("seeds")
        )

        occurrences = _extend_seed_matches(
            with_texts(scratch.table(seeds), docs), index, window_words
        )
        return scratch.result(_summarize_hits(occurrences, min_percent))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build each item's windows. Short windows are indexed by a prefix whose length, ``span``, is a power of two."""

    def build_sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    window = explode(bind(_split_words("text"), build_sliding_windows)).alias("window")
    max_span = min(window_words, _MAX_SPAN)
    span_lengths = [max_span, *(1 << power for power in range(max_span.bit_length()))]
    span = array_max(
        F.filter(lit(span_lengths), lambda length: length <= size("window"))
    )
    windows = benchmark.select(col("item_id").cast("string"), window).where(
        size("window") > 0
    )
    return windows.withColumn("span", span).distinct()


def _with_fingerprints(windows: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Add each window's single ``fingerprint`` and the ``offset`` of its k-gram."""
    prefixes = windows.withColumn("words", F.slice("window", 1, "span"))
    span_dfs = (winnow(prefixes.where(col("span") == span), [span]) for span in spans)
    return reduce(lambda acc, df: acc.union(df), span_dfs).withColumnRenamed(
        "position", "offset"
    )


def _extend_seed_matches(
    candidates: DataFrame, index: DataFrame, window_words: int
) -> DataFrame:
    """Verify each seed by comparing its surrounding words with the windows that share its fingerprint."""

    def add_context(seed: Column) -> Column:
        context_start = greatest(seed["position"] - window_words + 1, lit(0))
        context = F.slice("words", context_start + 1, 2 * window_words - 1)
        return seed.withField("origin", context_start).withField("context", context)

    seeds = (
        candidates.select("text_key", "seeds", _split_words("text").alias("words"))
        .select(
            "text_key",
            size("words").alias("n_words"),
            transform("seeds", add_context).alias("seeds"),
        )
        .select("text_key", "n_words", inline_outer("seeds"))
    )
    start = col("position") - col("offset")
    doc_window = when(
        start >= 0, F.slice("context", start - col("origin") + 1, size("window"))
    )
    return (
        seeds.join(broadcast_if_small(index), "fingerprint")
        .where(doc_window.eqNullSafe(col("window")))
        .select(
            "text_key",
            "n_words",
            "item_id",
            sequence(start, start + size("window") - 1).alias("hit"),
        )
    )


def _summarize_hits(occurrences: DataFrame, min_percent: int) -> DataFrame:
    hits_by_text = occurrences.groupBy("text_key", "n_words").agg(
        sort_array(array_distinct(flatten(collect_set("hit")))).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = size("hit").cast("long")
    next_positions = transform("hit", lambda position: position + 1)
    spans = arrays_zip(
        array_except("hit", next_positions).alias("start"),
        array_except(next_positions, "hit").alias("end"),
    )
    is_contaminated = 100 * n_hit >= min_percent * col("n_words").cast("long")
    return hits_by_text.select(
        "text_key",
        n_hit.alias("n_hit"),
        "item_ids",
        spans.alias("spans"),
        is_contaminated.alias("contaminated"),
    )
