"""Scan a corpus for licence notices with a trained paragraph classifier.

A logistic regression over word unigrams and bigrams classifies each paragraph (one line of text) as
a licence family, ``unknown`` (a notice for an unrecognized licence) or ``none``. It is trained on
augmented known notices mixed with corpus paragraphs. A holdout set is used to calibrate the
probabilities and choose the confidence threshold for predicting a family. Each predicted family is
then verified against that family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    explode,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rollbook.llm.frames import sample_texts, text_or_empty
from rollbook.llm.license_notices import (
    CLAUSES,
    NOTICE_FORMATS,
    HARD_NEGATIVES,
    NAMES,
    OTHER_NAMES,
    VERSIONS,
)
from rollbook.llm.logistic import LinearModel, softmax
from rollbook.llm.words import RaggedArray, Words, map_chunks

NONE, UNKNOWN = "none", "unknown"
CLASSES = [NONE, UNKNOWN, *sorted({*NAMES, *CLAUSES})]

_FIRST_FAMILY_INDEX = 2
_TRAINING_VARIATIONS = 400
_HELD_OUT_VARIATIONS = 80
_HOLDOUT_INTERVAL = 4
_MAX_SAMPLED_BYTES = 4096
_L2_PENALTY = 0.05
# Tolerated fraction of held-out unknown-licence notices that are misclassified as a known family.
_FALSE_FAMILY_RATE = 0.05
_FINDINGS_SCHEMA = "array<struct<paragraph: long, family: string, probability: double, template_match: double>>"


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier with its confidence threshold and the n-grams and class of each template."""

    classifier: LinearModel
    min_probability: float
    templates: RaggedArray
    template_classes: np.ndarray


def train_license_model(docs: DataFrame, *, fit_paragraphs: int = 4000) -> LicenseModel:
    """Train the classifier, using paragraphs sampled from ``docs`` as negative examples.

    Only ``text`` is read. Null texts are ignored; if there is no text, the built-in examples suffice.

    Args:
        fit_paragraphs: Maximum number of distinct paragraphs, each up to 4 KiB, to collect to the driver.
    """
    templates = [
        (name, text)
        for name in CLASSES
        for text in [*NAMES.get(name, []), *CLAUSES.get(name, [])]
    ]
    template_ngrams = _extract_ngrams([text for _, text in templates]).distinct()

    paragraphs = docs.select(explode(split("text", "\n")).alias("text"))
    sample = sample_texts(
        paragraphs.where(octet_length("text") <= _MAX_SAMPLED_BYTES), fit_paragraphs
    )
    sampled_texts = sorted(
        text for (text,) in sample.select(make_valid_utf8("text")).distinct().collect()
    )
    may_be_notice = (
        _compute_template_matches(_extract_ngrams(sampled_texts), template_ngrams).max(
            axis=1
        )
        > 0.5
    )
    negatives = [
        text
        for text, flagged in zip(sampled_texts, may_be_notice)
        if not flagged and "licen" not in text.lower()
    ]

    rng = random.Random(0)
    (names, holdout_names), (negatives, holdout_negatives) = _split_holdout(
        OTHER_NAMES
    ), _split_holdout(negatives)
    features, labels = _build_examples(rng, names, negatives, _TRAINING_VARIATIONS)
    ngrams, counts = np.unique(
        _build_examples(rng, names, [], _TRAINING_VARIATIONS)[0].values,
        return_counts=True,
    )
    classifier = LinearModel.fit(
        features,
        np.eye(len(CLASSES))[labels],
        pd.Index(ngrams[counts > 2]),
        l2=_L2_PENALTY,
    )
    calibrated = _calibrate(
        classifier,
        *_build_examples(rng, holdout_names, holdout_negatives, _HELD_OUT_VARIATIONS),
    )
    return LicenseModel(
        *calibrated,
        template_ngrams,
        np.array([CLASSES.index(name) for name, _ in templates]),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, *, min_match: float = 0.8
) -> DataFrame:
    """Classify every paragraph of every document.

    The result depends only on the full text. Null ids and duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output. Null and empty texts have no findings.

    Args:
        min_match: Fraction of any one template's n-grams a paragraph must contain to confirm that family.

    Returns:
        One row per row of ``docs``: ``doc_id``; ``license``, the most probable confirmed family (ties go
        to the earlier paragraph), else ``unknown`` if there is any finding, else ``none``; all confirmed
        ``families``; and the ``findings``, each with its zero-based ``paragraph`` index, ``family``,
        ``probability``, ``template_match`` and ``confirmed``.
    """

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_notices(texts: pa.Array) -> pa.Array:
        return map_chunks(partial(_detect_licenses, model), texts)

    def sort_key(finding: Column) -> Column:
        return struct(
            -finding["probability"],
            finding["paragraph"],
            finding["family"].alias("family"),
        )

    findings = transform(
        "findings",
        lambda finding: finding.withField(
            "confirmed", finding["template_match"] >= min_match
        ),
    )
    confirmed = F.filter(findings, lambda finding: finding["confirmed"])
    top_family = array_min(transform(confirmed, sort_key))["family"]
    return docs.select(
        "doc_id", find_notices(text_or_empty()).alias("findings")
    ).select(
        "doc_id",
        coalesce(top_family, when(size("findings") > 0, UNKNOWN).otherwise(NONE)).alias(
            "license"
        ),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        findings.alias("findings"),
    )


def _extract_ngrams(paragraphs: pa.Array | Sequence[str]) -> RaggedArray:
    """Return the hashed word unigrams and bigrams of each paragraph."""
    word_hashes = Words.of(pa.array(paragraphs, pa.string())).hashes
    return RaggedArray.side_by_side(word_hashes, word_hashes.ngrams(2))


def _split_holdout(texts: Sequence[str]) -> tuple[Sequence[str], Sequence[str]]:
    return [
        text for index, text in enumerate(texts) if index % _HOLDOUT_INTERVAL
    ], texts[::_HOLDOUT_INTERVAL]


def _build_examples(
    rng: random.Random,
    other_names: Sequence[str],
    negatives: Sequence[str],
    variations: int,
) -> tuple[RaggedArray, np.ndarray]:
    """Return n-grams and labels for ``negatives`` and ``variations`` notices per class, some embedded in prose."""
    context_texts = [*negatives, *HARD_NEGATIVES]
    examples = [
        (text, CLASSES.index(NONE)) for text in [*negatives, *[""] * variations]
    ]
    for label, class_name in enumerate(CLASSES):
        for _ in range(variations):
            prefix, suffix = (
                rng.choice(context_texts) if rng.random() < 0.25 else ""
                for _ in range(2)
            )
            examples.append(
                (
                    f"{prefix} {_generate_notice(rng, class_name, other_names)}. {suffix}",
                    label,
                )
            )
    texts, labels = zip(*examples)
    return _extract_ngrams(texts), np.array(labels)


def _generate_notice(
    rng: random.Random, class_name: str, other_names: Sequence[str]
) -> str:
    """Generate a random notice for a class: a formatted licence name, or a clause randomly trimmed at either end."""
    names = other_names if class_name == UNKNOWN else NAMES.get(class_name, [])
    clauses = HARD_NEGATIVES if class_name == NONE else CLAUSES.get(class_name, [])
    phrase = rng.choice([*names, *clauses])
    if phrase in clauses:
        words = phrase.split()
        trim_start, trim_end = (rng.randint(0, len(words) // 6) for _ in range(2))
        return " ".join(words[trim_start : len(words) - trim_end])
    if class_name == UNKNOWN and rng.random() < 0.5:
        phrase = f"x{rng.getrandbits(32)} {rng.choice(['License', 'Public License', 'Licence'])}"
    version = rng.choice(VERSIONS) if rng.random() < 0.7 else ""
    return rng.choice(NOTICE_FORMATS).format(
        rng.choice(["", "the ", "a "]) + phrase + version
    )


def _calibrate(
    classifier: LinearModel, features: RaggedArray, labels: np.ndarray
) -> tuple[LinearModel, float]:
    """Fit temperature scaling on held-out examples and choose a threshold that rejects most unknown licences."""
    logits = classifier.logits(features)

    def log_likelihood(scale: float) -> float:
        return np.log(
            softmax(logits * scale)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    scale = max(np.geomspace(0.25, 2, 13), key=log_likelihood)
    false_family_scores = softmax(logits[labels == CLASSES.index(UNKNOWN)] * scale)[
        :, _FIRST_FAMILY_INDEX:
    ].max(axis=1)
    calibrated = replace(
        classifier, weights=classifier.weights * scale, bias=classifier.bias * scale
    )
    return calibrated, max(
        0.5, float(np.quantile(false_family_scores, 1 - _FALSE_FAMILY_RATE))
    )


def _compute_template_matches(
    paragraphs: RaggedArray, templates: RaggedArray
) -> np.ndarray:
    """Return a paragraph-by-template matrix of the fraction of template n-grams found in the paragraph."""
    vocabulary = pd.Index(np.unique(templates.values))
    paragraph_matrix, template_matrix = (
        np.zeros((len(rows), len(vocabulary)), np.float32)
        for rows in (paragraphs, templates)
    )
    for matrix, rows in (
        (paragraph_matrix, paragraphs.numbered_by(vocabulary)),
        (template_matrix, templates.numbered_by(vocabulary)),
    ):
        matrix[rows.owners, rows.values] = 1
    return paragraph_matrix @ template_matrix.T / templates.sizes


def _detect_licenses(model: LicenseModel, texts: pa.Array) -> pa.ListArray:
    paragraphs = pc.split_pattern(texts, "\n")
    features = _extract_ngrams(paragraphs.flatten())
    probabilities = softmax(model.classifier.logits(features))
    is_notice = probabilities[:, CLASSES.index(NONE)] < 0.5
    probabilities = probabilities[is_notice]

    top_family = (
        probabilities[:, _FIRST_FAMILY_INDEX:].argmax(axis=1) + _FIRST_FAMILY_INDEX
    )
    top_probability = probabilities[:, _FIRST_FAMILY_INDEX:].max(axis=1)
    is_confident = top_probability >= model.min_probability
    predictions = np.where(is_confident, top_family, CLASSES.index(UNKNOWN))
    matches = _compute_template_matches(
        features.take(np.flatnonzero(is_notice)), model.templates
    )

    paragraph_counts = paragraphs.value_lengths().to_numpy()
    notice_indices = RaggedArray.ranges(
        np.zeros(len(paragraph_counts), np.int64), paragraph_counts
    ).where(is_notice)
    columns = {
        "paragraph": notice_indices.values,
        "family": pa.array(CLASSES).take(predictions),
        "probability": np.where(
            is_confident, top_probability, 1 - probabilities[:, CLASSES.index(NONE)]
        ),
        "template_match": (
            matches * (model.template_classes == predictions[:, None])
        ).max(axis=1),
    }
    findings = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(notice_indices.bounds.astype(np.int32), findings)
