"""Substring deduplication: remove long passages that already appear in an earlier document.

Paragraphs (the lines of a text) of any length are clustered by MinHash banding with exact verification.
A paragraph is a duplicate if it occurs outside its cluster's first document, and consecutive duplicates
form a passage. Paragraph-level matching misses passages that were pasted into the middle of a paragraph
or re-wrapped, so it is followed by an exact match on word n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, posexplode, split, struct, xxhash64

from rollbook.llm.banding import cluster_texts
from rollbook.llm.frames import skew_join
from rollbook.llm.minhash import Similarity
from rollbook.llm.scratch import ScratchSpace
from rollbook.llm.words import RaggedArray, Words, iter_chunks

# Use fewer bands for paragraphs, since a corpus has many more paragraphs than documents.
PARAGRAPH_SIMILARITY = Similarity(recall=0.999, max_hashes=96)

_OCCURRENCES_SCHEMA = "doc_id long, hash long"
_RESULT_SCHEMA = "doc_id long, text string, removed_paragraphs long, removed_words long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    similarity: Similarity = PARAGRAPH_SIMILARITY,
    *,
    min_words: int = 50,
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping shorter ones such as stock phrases.

    Two kinds of duplicate are removed:

    - Consecutive paragraphs (with their line breaks) totalling at least ``min_words`` words, where each
      is in the same similarity cluster as a paragraph from a document with a lower id. Lines without
      words are kept and do not split a passage.
    - Any run of ``min_words`` words that also appears in a document with a lower id.

    Text that repeats only within one document is kept, and rows sharing an id count as one document.
    Null or empty texts and rows with a null id are returned unchanged. Texts are searched in full, other
    columns are ignored, and empty input produces empty output.

    Returns:
        One row per row of ``docs``: ``doc_id``, the remaining ``text``, ``removed_paragraphs``,
        ``removed_words``, and the removed ``spans`` as end-exclusive code point offsets into the original.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    docs_with_id = docs.where(col("doc_id").isNotNull())
    annotated = docs.withColumn("version", xxhash64("text"))
    for duplicates in _find_duplicate_paragraphs(
        docs_with_id, similarity
    ), _find_duplicate_runs(docs_with_id, min_words):
        # Use a sort-merge join: these tables grow linearly with the corpus, so they are too large to broadcast.
        annotated = annotated.join(duplicates.hint("merge"), "doc_id", "left")
    lines = F.filter(
        "paragraphs", lambda paragraph: paragraph["version"] == col("version")
    )["line"].alias("lines")
    return annotated.select("doc_id", "text", lines, "runs").mapInArrow(
        partial(_remove_duplicate_spans, min_words), _RESULT_SCHEMA
    )


def _find_duplicate_paragraphs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Find duplicate ``paragraphs`` of any length per ``doc_id``. ``version`` distinguishes texts sharing an id."""
    paragraphs = (
        docs.withColumn("version", xxhash64("text"))
        .select(
            "doc_id", "version", posexplode(split("text", "\n")).alias("line", "text")
        )
        .where(col("text") != "")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicates = cluster_texts(paragraphs, similarity, scratch, min_words=1).where(
            "doc_id > class_id"
        )
        paragraph = struct("version", col("line").cast("long").alias("line"))
        return scratch.result(
            duplicates.groupBy("doc_id").agg(collect_set(paragraph).alias("paragraphs"))
        )


def _find_duplicate_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``doc_id``, the hashes of ``runs`` of ``min_words`` words that appear in an earlier document.

    Identical runs have the same seed (minimizer), and adjacent runs usually share one. The much smaller
    set of seeds is therefore shuffled first, and a run is shuffled only if another document has its seed.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        seeds = scratch.table(
            docs.mapInArrow(partial(_emit_seeds, min_words), _OCCURRENCES_SCHEMA)
        )
        shared_seeds = scratch.table(
            _filter_shared_hashes(seeds)
            .groupBy("doc_id")
            .agg(collect_set("hash").alias("seeds"))
        )
        candidates = docs.join(shared_seeds.hint("merge"), "doc_id")
        runs = scratch.table(
            candidates.mapInArrow(
                partial(_emit_run_hashes, min_words), _OCCURRENCES_SCHEMA
            )
        )
        duplicates = _filter_shared_hashes(runs).where("doc_id > first_id")
        return scratch.result(
            duplicates.groupBy("doc_id").agg(collect_set("hash").alias("runs"))
        )


def _filter_shared_hashes(occurrences: DataFrame) -> DataFrame:
    """Keep occurrences of hashes found in multiple documents, adding each hash's lowest id as ``first_id``."""
    id_ranges = occurrences.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return skew_join(occurrences, id_ranges.where("first_id < last_id"), "hash")


def _compute_seeds(words: RaggedArray, min_words: int) -> RaggedArray:
    """Compute the minimizer of each run of ``min_words`` words: the minimum hash of its shorter n-grams."""
    ngram_size = max(1, min_words // 3)
    min_hashes = (
        RaggedArray(words.values, words.bounds[[0, -1]]).ngrams(ngram_size).values
    )
    window_size = 1
    while step := min(window_size, min_words - ngram_size + 1 - window_size):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    starts = words.ngram_starts(min_words)
    return RaggedArray(min_hashes[starts.values], starts.bounds)


def _build_occurrence_batch(
    chunk: pa.RecordBatch, hashes: RaggedArray
) -> pa.RecordBatch:
    hashes = hashes.distinct()
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(hashes.owners),
            "hash": hashes.values.view(np.int64),
        }
    )


def _emit_seeds(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield _build_occurrence_batch(
            chunk, _compute_seeds(Words.of(chunk["text"]).hashes, min_words)
        )


def _emit_run_hashes(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"]).hashes
        has_shared_seed = _compute_seeds(words, min_words).is_in(
            RaggedArray.from_arrow(chunk["seeds"])
        )
        yield _build_occurrence_batch(
            chunk, words.ngrams(min_words).where(has_shared_seed)
        )


def _remove_duplicate_spans(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        lines = _filter_long_passages(
            words, RaggedArray.from_arrow(chunk["lines"]), min_words
        )
        removal_mask = _build_removal_mask(
            words, lines, RaggedArray.from_arrow(chunk["runs"]), min_words
        )
        keep_mask = ~removal_mask
        keep_mask[words.text.bounds[1:] - 1] = False
        deduplicated = words.text.where(keep_mask)
        buffers = pa.py_buffer(deduplicated.bounds.astype(np.int32)), pa.py_buffer(
            deduplicated.values
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.if_else(
                    chunk["text"].is_valid(),
                    pa.StringArray.from_buffers(len(deduplicated), *buffers),
                    None,
                ),
                "removed_paragraphs": lines.sizes,
                "removed_words": words.hashes.where(removal_mask[words.starts]).sizes,
                "spans": _mask_to_spans(words.text, removal_mask),
            }
        )


def _locate_lines(
    text: RaggedArray, lines: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of every line in the batch, and the batch-wide indices of the given ``lines``."""
    line_bounds = np.concatenate([[0], np.flatnonzero(text.values == ord("\n")) + 1])
    return line_bounds, line_bounds.searchsorted(text.bounds)[
        lines.owners
    ] + lines.values.astype(np.int64)


def _filter_long_passages(
    words: Words, lines: RaggedArray, min_words: int
) -> RaggedArray:
    """Return the duplicate ``lines`` that belong to a passage of at least ``min_words`` words."""
    line_bounds, line_indices = _locate_lines(words.text, lines)
    word_counts = np.diff(words.starts.searchsorted(line_bounds))
    # A new passage can begin at the start of each text and after each non-duplicate line that contains words.
    is_boundary = word_counts > 0
    is_boundary[line_indices] = False
    is_boundary[line_bounds.searchsorted(words.text.bounds[:-1])] = True
    passage_ids = is_boundary.cumsum()[line_indices]
    return lines.where(
        np.bincount(passage_ids, word_counts[line_indices])[passage_ids] >= min_words
    )


def _build_removal_mask(
    words: Words, lines: RaggedArray, runs: RaggedArray, min_words: int
) -> np.ndarray:
    """Build a byte mask covering the given lines and runs, excluding the newline that ``Words`` appends."""
    text = words.text
    line_bounds, line_indices = _locate_lines(text, lines)
    run_starts = words.hashes.ngram_starts(min_words).values[
        words.hashes.ngrams(min_words).is_in(runs)
    ]
    deltas = np.zeros(len(text.values) + 1, np.int32)
    np.add.at(
        deltas,
        np.concatenate([line_bounds[line_indices], words.starts[run_starts]]),
        np.int32(1),
    )
    np.add.at(
        deltas,
        np.concatenate(
            [line_bounds[line_indices + 1], words.ends[run_starts + min_words - 1]]
        ),
        np.int32(-1),
    )
    mask = deltas[:-1].cumsum(dtype=np.int32) > 0
    mask[text.bounds[1:] - 1] = False
    return mask


def _mask_to_spans(text: RaggedArray, mask: np.ndarray) -> pa.ListArray:
    """Convert a byte mask to a list of spans per text, as code point offsets."""
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    # UTF-8 continuation bytes have the form 10xxxxxx.
    continuation_offsets = np.flatnonzero(text.values & 0xC0 == 0x80)
    starts_by_text = RaggedArray(starts, starts.searchsorted(text.bounds))
    byte_offsets = starts, ends, text.bounds[starts_by_text.owners]
    start, end, text_start = (
        offsets - continuation_offsets.searchsorted(offsets) for offsets in byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start], ["start", "end"]
    )
    return pa.ListArray.from_arrays(starts_by_text.bounds.astype(np.int32), spans)
