"""Identify a document's languages and their proportions using a mixture model.

A document is modelled as words drawn from a mixture of languages, following Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014). A word's
likelihood in a language is computed from its byte n-grams. Expectation-maximization estimates the
proportions, and a language is added to a document only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from rollbook.llm.frames import text_or_empty
from rollbook.llm.logistic import softmax
from rollbook.llm.words import (
    RaggedArray,
    Words,
    sizes_to_bounds,
    iter_chunks,
    map_chunks,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_NUM_BUCKETS = 1 << 16
# Together with the bucket count, this caps the collected and broadcast model at 64 MiB.
_MAX_LANGUAGES = 256
_SMOOTHING = 0.1
# Cap on the likelihood ratio that a single word can contribute between two languages.
_MAX_LIKELIHOOD_RATIO = 1e4
_RANKING_STEPS, _FITTING_STEPS = 3, 8
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (share of the training text) and log probabilities of hashed n-grams."""

    languages: list[str]
    log_prior: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams in ``text`` for each ``lang``.

    Rows with a null in either column are skipped, duplicate rows count each time, and other columns
    are ignored. Without usable training data, the model has no languages.
    """
    train_df = (
        docs.select("lang", "text").dropna().withColumn("text", make_valid_utf8("text"))
    )
    languages = sorted(
        lang
        for (lang,) in docs.select("lang").dropna().distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {_MAX_LANGUAGES} different values"
        )
    partial_counts = train_df.mapInArrow(
        partial(_count_ngrams, languages), "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    lang_totals = counts[nonempty_rows].sum(axis=1, keepdims=True)
    # An unseen n-gram gets the same probability in every language, regardless of training set size.
    unseen_prob = _SMOOTHING / lang_totals.min(initial=np.inf)
    log_probabilities = np.log(
        counts[nonempty_rows] / lang_totals + min(unseen_prob, 1 / _NUM_BUCKETS)
    ).astype(np.float32)
    return LanguageModel(
        [languages[row] for row in nonempty_rows],
        np.log(lang_totals[:, 0] / lang_totals.sum()),
        log_probabilities,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 12.0
) -> DataFrame:
    """Add ``languages`` (each with its ``share`` of the words), the primary language ``lang_pred``, and ``score``.

    The score is the primary language's share times the total posterior probability of the listed
    languages. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with a score of 0 and an empty language list. Ties go to the language that sorts first.

    The result depends only on the full text. Each input row produces one output row regardless of
    its id, and existing columns with the same names as the output columns are overwritten.

    Args:
        penalty: Log-likelihood gain required to add another language, on top of half the log of the word count.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return map_chunks(
            partial(_identify_batch, LanguageModel(**broadcast_model.value), penalty),
            texts,
        )

    prediction = identify(make_valid_utf8(text_or_empty()))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "languages")}
    )


def _extract_char_ngrams(texts: pa.Array) -> tuple[RaggedArray, list[RaggedArray]]:
    """Return each text's word ids and, for each n-gram order, the hash buckets of each distinct word."""
    words = Words.of(pc.utf8_lower(texts))
    word_ids, vocabulary = pd.factorize(words.hashes.values)
    example_indices = np.empty(len(vocabulary), np.int64)
    example_indices[word_ids] = np.arange(len(word_ids))
    # Include the separator on each side so that n-grams capture word boundaries.
    byte_offsets = RaggedArray.ranges(
        words.starts[example_indices] - 1,
        (words.ends - words.starts)[example_indices] + 2,
    )
    word_bytes = RaggedArray(words.folded[byte_offsets.values], byte_offsets.bounds)
    ngrams = map(word_bytes.ngrams, _NGRAM_ORDERS)
    buckets = [
        RaggedArray(
            (hashes.values & np.uint64(_NUM_BUCKETS - 1)).view(np.int64), hashes.bounds
        )
        for hashes in ngrams
    ]
    return RaggedArray(word_ids, words.hashes.bounds), buckets


def _count_ngrams(
    languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    for chunk in iter_chunks(batches):
        for lang in chunk["lang"].unique():
            word_ids, buckets_by_order = _extract_char_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            word_freqs = np.bincount(word_ids.values)
            for buckets in buckets_by_order:
                counts[languages.index(lang.as_py())] += np.bincount(
                    buckets.values, word_freqs[buckets.owners], _NUM_BUCKETS
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


def _identify_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    # The last column represents "undetermined", the fallback for texts whose shares are all zero.
    shares = np.zeros((len(texts), len(model.languages) + 1))
    confidence = np.zeros(len(texts))
    rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
    if len(rows) and model.languages:
        shares[rows, :-1], confidence[rows] = _select_languages(
            model, penalty, *_compute_word_likelihoods(model, texts.take(rows))
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_detected = sorted_shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[is_detected]), sorted_shares[is_detected]], ["lang", "share"]
    )
    columns = {
        "lang_pred": labels.take(
            np.where(is_detected[:, 0], order[:, 0], len(model.languages))
        ),
        "score": np.clip(sorted_shares[:, 0] * confidence, 0, 1),
        "languages": pa.ListArray.from_arrays(
            sizes_to_bounds(is_detected.sum(axis=1)).astype(np.int32), entries
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_word_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's relative likelihood per language, and each text's word count."""
    word_ids, buckets_by_order = _extract_char_ngrams(texts)
    loglik = np.zeros((len(model.languages), len(buckets_by_order[0])))
    for buckets in buckets_by_order:
        ngram_word_ids = buckets.owners
        loglik += [
            np.bincount(ngram_word_ids, log_probs[buckets.values], len(buckets))
            for log_probs in model.log_probabilities
        ]
    # Every n-gram order covers the same characters, so average the log-likelihoods across orders.
    likelihoods = np.maximum(
        np.exp((loglik - loglik.max(axis=0)) / len(_NGRAM_ORDERS)),
        1 / _MAX_LIKELIHOOD_RATIO,
    )
    return likelihoods.astype(np.float32).take(word_ids.values, axis=1), word_ids.sizes


def _select_languages(
    model: LanguageModel,
    penalty: float,
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Start from each text's most likely language and greedily add more while the gain exceeds the penalty."""
    monolingual_loglik = _sum_per_text(np.log(likelihoods), word_counts).T
    posterior = softmax(monolingual_loglik + model.log_prior)
    rows = np.arange(len(word_counts))
    best_lang = posterior.argmax(axis=1)
    ranking_scores, _ = _fit_mixture(likelihoods, word_counts, _RANKING_STEPS)
    ranking_scores[rows, best_lang] = np.inf
    ranked_langs = np.argsort(-ranking_scores, axis=1, kind="stable")

    shares = np.eye(len(likelihoods))[best_lang]
    loglik = monolingual_loglik[rows, best_lang]
    starts = sizes_to_bounds(word_counts)
    for num_langs in range(2, len(likelihoods) + 1):
        candidate_langs = ranked_langs[rows, :num_langs]
        word_indices = RaggedArray.ranges(starts[rows], word_counts[rows])
        candidate_likelihoods = likelihoods[
            np.repeat(candidate_langs.T, word_counts[rows], axis=1), word_indices.values
        ]
        proportions, mixture_loglik = _fit_mixture(
            candidate_likelihoods, word_counts[rows], _FITTING_STEPS
        )
        improved = mixture_loglik - loglik > penalty + np.log(word_counts[rows]) / 2
        rows = rows[improved]
        loglik = mixture_loglik[improved]
        if not len(rows):
            break
        shares[rows[:, None], candidate_langs[improved]] = proportions[improved]
    return shares, (posterior * (shares > 0)).sum(axis=1)


def _fit_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized expectation-maximization and return each text's mixture proportions and log-likelihood."""
    joint = likelihoods
    for _ in range(num_steps):
        expected_counts = _sum_per_text(joint / joint.sum(axis=0), word_counts)
        proportions = expected_counts / expected_counts.sum(axis=0)
        joint = likelihoods * np.repeat(
            proportions.astype(np.float32), word_counts, axis=1
        )
    return proportions.T, _sum_per_text(np.log(joint.sum(axis=0)), word_counts)


def _sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Sum per-word values for each text. Every text must have at least one word."""
    return np.add.reduceat(values, sizes_to_bounds(word_counts)[:-1], axis=-1).astype(
        float
    )
